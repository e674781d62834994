"""Byte-pair token ids for whole Arrow columns."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from weekcast.llm.text import encode, plain

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space before a blank: only there may a token reach across a blank's left side.
JOINED = "[\t-\r \x1c-\x1f\x85\xa0  -     　] "
#: Words that an encoder remembers before it starts anew.
KEPT_WORDS = 1 << 17


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain_bytes]
    return {chr(b): b for b in plain_bytes} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Ids of a byte-level BPE vocabulary, equal to those of the library that defines the file format.

    A token never spans the left side of a blank that follows another character than white space,
    so texts are cut there and each distinct word is encoded once and remembered. Texts that hold the
    string of an added token are encoded whole, and the string gets that token's id.
    """

    _shared: dict[int, "BytePairEncoder"] = {}

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._whole = "|".join([JOINED, *map(re.escape, special)])
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    @classmethod
    def shared(cls, vocabulary: bytes) -> "BytePairEncoder":
        """The worker process's encoder for this vocabulary."""
        key = hash(vocabulary)
        if key not in cls._shared:
            cls._shared[key] = cls(vocabulary)
        return cls._shared[key]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int32)

    def _learn(self, words: list[str], sizes: np.ndarray) -> None:
        """Encode new words, each with a blank before it, as one text and cut the ids at the words' ends."""
        ids = np.array(self._bpe.encode_ordinary(" " + " ".join(words)), np.int32)
        ends = np.searchsorted(np.cumsum(self._widths[ids]), np.cumsum(sizes + 1)) + 1
        n = len(self._known)
        used = int(self._ends[n])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while n + len(words) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used : used + len(ids)] = ids
        self._ends[n + 1 : n + 1 + len(words)] = used + ends
        self._known.update(zip(words, range(n, n + len(words))))

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Each word's place among the remembered ones, new words included."""
        if len(self._known) > KEPT_WORDS:
            self._forget()
        texts, get = words.to_pylist(), self._known.get
        places = np.array([get(w, -1) for w in texts], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            first = len(self._known)
            self._learn([texts[i] for i in new.tolist()], np.asarray(pc.binary_length(words)).astype(np.int64)[new])
            places[new] = np.arange(first, first + len(new))
        return places

    def encode(self, texts: pa.Array, separator: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text followed by ``separator``, and the place after each text's last id."""
        texts = plain(texts)
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        whole = np.asarray(pc.match_substring_regex(texts, self._whole))
        parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        codes, distinct = encode(parts.values)
        bounds = np.asarray(parts.offsets).astype(np.int64)
        places = self._places(distinct)
        starts = self._ends[places][codes]
        sizes = (self._ends[places + 1] - self._ends[places])[codes]
        openings = pc.if_else(pa.array(whole), texts, parts.values.take(pa.array(bounds[:-1])))
        heads = [np.array(self._bpe.encode(text, allowed_special="all"), np.int32) for text in openings.to_pylist()]  # no blank before these
        sizes[bounds[:-1]] = [len(head) for head in heads]
        sizes[bounds[1:] - 1] += 1
        after = np.cumsum(sizes, dtype=np.int64)
        source = np.repeat((starts - (after - sizes)).astype(np.int32), sizes)
        source += np.arange(len(source), dtype=np.int32)
        ids = self._ids.take(source, mode="clip")
        for begin, head in zip((after - sizes)[bounds[:-1]].tolist(), heads):
            ids[begin : begin + len(head)] = head
        ends = after[bounds[1:] - 1]
        ids[ends - 1] = separator
        return ids, ends
