"""Vectorised text handling shared by the operators: row blocks, word splitting, 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from weekcast.session import ship_package
from weekcast.sources.tables import read_table

BLOCK_BYTES = 4 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, for jobs whose tasks run this package's functions."""
    return read_table(ship_package(spark), data_dir, name)


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """One contiguous array in which null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.string()), "")


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.StringArray]:
    """Consecutive slices of about ``limit`` bytes, so that working memory does not follow the batch size."""
    texts = plain(texts)
    ends = np.cumsum(np.asarray(pc.binary_length(texts)).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.StringArray]:
    """Words between ASCII white space: the first word's place for each text (and one past the last), and all words.

    ``lower`` turns A-Z into a-z and leaves other letters alone.
    """
    texts = plain(texts)
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = parts.values
    full = np.asarray(pc.binary_length(words)) > 0
    before = np.concatenate([[0], np.cumsum(full)])
    return before[np.asarray(parts.offsets)], words.filter(pa.array(full))


def encode(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Each word's number among the distinct words, and those words."""
    coded = words.dictionary_encode()
    return np.asarray(coded.indices).astype(np.int64), coded.dictionary


def hash_strings(values: pa.StringArray) -> np.ndarray:
    """Unsigned 64-bit XXH3 hashes of the UTF-8 bytes."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v) for v in values.to_pylist()), np.uint64, len(values))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
