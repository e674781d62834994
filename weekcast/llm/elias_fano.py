"""Compressed sorted integers that are searched in place, in memory or in memory-mapped files."""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Mapping

import numpy as np
from pyarrow import fs

_LOW_TYPES = ((8, np.uint8), (16, np.uint16), (32, np.uint32), (44, np.uint64))


class EliasFano:
    """A set of sorted, distinct integers.

    The low bits of each value stand in an array; how many values share each high part is written in
    unary, a one for every value and a zero behind every part. ``zeros`` counts the zeros before each
    64-bit word, so that a part is found without reading those before it.
    """

    def __init__(self, parts: Mapping[str, np.ndarray]):
        self.low, self.high, self.zeros, self.first, self.shift = (parts[k] for k in ("low", "high", "zeros", "first", "shift"))

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        """The arrays that make up the set of ``values`` (unsigned, sorted, distinct)."""
        first = values[:1] if len(values) else np.zeros(1, np.uint64)
        values = values - first[0]
        span = int(values[-1]) if len(values) else 0
        bits, kind = min(_LOW_TYPES, key=lambda t: len(values) * np.dtype(t[1]).itemsize * 8 + (span >> t[0]))
        parts = (values >> np.uint64(bits)).astype(np.int64)
        size = len(values) + (span >> bits) + 1
        ones = np.zeros(-(-size // 64) * 64, np.uint8)
        ones[parts + np.arange(len(values))] = 1
        high = np.packbits(ones, bitorder="little").view("<u8")
        zeros = np.cumsum(64 - np.bitwise_count(high).astype(np.int64)) - (64 - np.bitwise_count(high).astype(np.int64))
        return {"low": (values & np.uint64((1 << bits) - 1)).astype(kind), "high": high, "zeros": zeros, "first": first, "shift": np.array([bits])}

    def _after_parts(self, k: np.ndarray) -> np.ndarray:
        """How many values have a high part of at most ``k``: the ones before the zero that ends part ``k``."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left = (k - self.zeros[word]).astype(np.uint64)
        bits, place = ~self.high[word], np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.uint64)
            skip = left >= inside
            left -= inside * skip
            step = skip * np.uint64(width)
            bits >>= step
            place += step
        return word * 64 + place.astype(np.int64) - k

    def search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, how many in the set are smaller, and whether the set holds it."""
        n = len(self.low)
        at, found = np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        if not n or not len(values):
            return at, found
        shift, first = np.uint64(self.shift[0]), self.first[0]
        beyond = values >= first
        moved = np.where(beyond, values - first, 0).astype(np.uint64)
        part = (moved >> shift).astype(np.int64)
        last = len(self.high) * 64 - n - 1
        over = part > last
        part = np.minimum(part, last)
        high = np.where(over, n, self._after_parts(part))
        low = np.where(part > 0, self._after_parts(np.maximum(part - 1, 0)), 0)
        low = np.where(over, n, low)
        end, wanted = high.copy(), (moved & ((np.uint64(1) << shift) - np.uint64(1))).astype(self.low.dtype)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self.low[middle] < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        found = (low < end) & (self.low[np.minimum(low, n - 1)] == wanted) & beyond
        return np.where(beyond, low, 0), found


def write_arrays(folder: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write each array to its own file under ``folder``, a path or URI of any store."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    for name, array in arrays.items():
        data = io.BytesIO()
        np.save(data, array)
        with store.open_output_stream(f"{path}/{name}.npy") as out:
            out.write(data.getbuffer())


def map_arrays(folder: str, names: list[str]) -> dict[str, np.ndarray]:
    """Memory-map arrays of ``folder``. From a remote store each is copied first, to a file that goes with its mapping."""
    store, path = fs.FileSystem.from_uri(folder)
    arrays = {}
    for name in names:
        local = f"{path}/{name}.npy"
        if not isinstance(store, fs.LocalFileSystem):
            handle, copy = tempfile.mkstemp(suffix=".npy")
            os.close(handle)
            fs.copy_files(local, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
            arrays[name] = np.load(copy, mmap_mode="r").view(np.ndarray)
            os.unlink(copy)
        else:
            arrays[name] = np.load(local, mmap_mode="r").view(np.ndarray)
    return arrays
