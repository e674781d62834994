"""An n-gram language model in a trie of compressed, memory-mapped levels."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.elias_fano import EliasFano, map_arrays, write_arrays
from weekcast.llm.language import held_out
from weekcast.llm.text import blocks, corpus_table, encode, hash_strings, split_words
from weekcast.session import run_dir

DISCOUNT = 0.75
#: Hashes that stand for a text's beginning and end.
BEGIN, END = np.uint64(0), np.uint64(1)
#: Tokens for which a level gets one more shard, and n-grams that a task counts before it passes them on.
SHARD_TOKENS, COUNTED_AT_ONCE = 1 << 23, 1 << 22
_SET = ["low", "high", "zeros", "first", "shift"]
_OPEN: dict[str, dict[str, np.ndarray]] = {}
RESULT = "struct<n_tokens: long, n_known: long, base_score: double, score: double>"


def _quantise(share: np.ndarray) -> np.ndarray:
    """Shares of 1 as steps of 1/4000 of a decade, rounded down so that they never add up to more."""
    return np.minimum(np.ceil(-4000 * np.log10(np.maximum(share, 1e-16))), 65535).astype(np.uint16)


def _share(steps: np.ndarray) -> np.ndarray:
    return 10.0 ** (steps.astype(np.float64) / -4000)


@dataclass
class Level:
    """One level of the trie: its entries in shards by parent, and where each shard's numbers begin."""

    parents: int
    folders: list[str]
    before: list[int] = field(default_factory=list)

    def shard(self, parent: np.ndarray) -> np.ndarray:
        return (parent * len(self.folders)) // max(self.parents, 1)

    def look_up(self, parent: np.ndarray, key: np.ndarray, names: list[str]) -> tuple[np.ndarray, ...]:
        """For each key under a parent: its number (or that of its successor), whether it exists, and its values."""
        number, found = np.zeros(len(key), np.int64), np.zeros(len(key), bool)
        values = [np.zeros(len(key), np.int64) for _ in names]
        shard = self.shard(parent)
        order = np.argsort(shard, kind="stable") if len(self.folders) > 1 else np.arange(len(key))
        cuts = np.searchsorted(shard[order], np.arange(len(self.folders) + 1))
        for k, folder in enumerate(self.folders):
            rows = order[cuts[k] : cuts[k + 1]]
            if len(rows):
                arrays = _mapped(folder)
                at, there = EliasFano(arrays).search(key[rows])
                number[rows], found[rows] = at + self.before[k], there
                for name, value in zip(names, values):
                    if len(arrays[name]):
                        value[rows] = np.where(there, arrays[name][np.minimum(at, len(arrays[name]) - 1)], 0)
        return number, found, *values

    def rest(self, parent: np.ndarray) -> np.ndarray:
        """The share of a parent's probability that is left to shorter contexts."""
        out, shard = np.ones(len(parent)), self.shard(parent)
        for k in np.unique(shard):
            rows = np.flatnonzero(shard == k)
            first = -(-int(k) * self.parents // len(self.folders))
            out[rows] = _share(_mapped(self.folders[k])["rest"][parent[rows] - first])
        return out


def _mapped(folder: str) -> dict[str, np.ndarray]:
    if folder not in _OPEN:
        if len(_OPEN) > 4096:
            _OPEN.clear()
        _OPEN[folder] = map_arrays(folder, [*_SET, "count", "share", "rest"])
    return _OPEN[folder]


@dataclass
class NgramTrie:
    """Levels for one, two and three words. ``tokens`` and ``words`` count what was learned from; ``widest`` is the largest number of successors."""

    levels: list[Level]
    tokens: int = 0
    words: int = 0
    widest: int = 1

    def walk(self, texts: pa.Array, depth: int) -> dict[str, np.ndarray]:
        """Follow every text's tokens down the trie; arrays run over each text's beginning, words and end."""
        places, words = split_words(texts)
        codes, distinct = encode(words)
        hashes = np.append(_word_keys(distinct), [BEGIN, END])
        sizes = np.diff(places) + 2
        last = np.cumsum(sizes) - 1
        code = np.full(int(sizes.sum()), len(distinct))
        code[last] += 1
        inner = np.ones(len(code), bool)
        inner[last] = inner[last - sizes + 1] = False
        code[inner] = codes
        out = {"text": np.repeat(np.arange(len(sizes)), sizes), "target": np.ones(len(code), bool), "hash": hashes[code]}
        out["target"][last - sizes + 1] = False
        if depth < 1:
            return out
        vocabulary = self.levels[0]
        number, known, count = vocabulary.look_up((hashes >> np.uint64(40)).astype(np.int64), hashes, ["count"])
        out |= {"word": number[code], "known": known[code], "count": count[code]}
        if depth < 2:
            return out
        total = max(vocabulary.before[-1], 1)
        before = np.roll(np.arange(len(code)), 1)
        ready = out["target"] & out["known"] & out["known"][before]
        at = np.flatnonzero(ready)
        context = out["word"][at - 1]
        bigram, seen, count, share = self.levels[1].look_up(context, (context * total + out["word"][at]).astype(np.uint64), ["count", "share"])
        for name, value in (("bigram", bigram), ("seen", seen), ("pairs", count), ("pair_share", share)):
            out[name] = np.zeros(len(code), value.dtype)
            out[name][at] = value
        begins = self.levels[1].look_up(number, (number * total).astype(np.uint64), [])[0]  # of each distinct word's successors
        out["relative"] = out["bigram"] - begins[code][before]
        return out

    def triples(self, walked: dict[str, np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens whose pair and the pair before were both seen ``least`` times: their places, contexts and keys.

        A token is named by its place among its predecessor's successors, which needs fewer bits
        than its number in the vocabulary.
        """
        good = walked["seen"] & (walked["pairs"] >= least)
        at = np.flatnonzero(good[1:] & good[:-1]) + 1
        context = walked["bigram"][at - 1]
        return at, context, (context * self.widest + walked["relative"][at]).astype(np.uint64)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """For each text: tokens, known tokens, and log10 probability by single words and by the model."""
        results = []
        for block in blocks(texts):
            walked = self.walk(block, 2)
            single = (walked["count"] + 0.5) / (self.tokens + 0.5 * (self.words + 1))
            chance = single.copy()
            inside = np.flatnonzero(walked["target"])
            inside = inside[walked["known"][inside - 1]]
            chance[inside] *= self.levels[1].rest(walked["word"][inside - 1])
            chance += np.where(walked["seen"], _share(walked["pair_share"]), 0)
            good = walked["seen"] & (walked["pairs"] >= 2)
            at = np.flatnonzero(walked["target"][1:] & good[:-1]) + 1
            chance[at] *= self.levels[2].rest(walked["bigram"][at - 1])
            at, context, key = self.triples(walked, 2)
            _, seen, share = self.levels[2].look_up(context, key, ["share"])
            chance[at] += np.where(seen, _share(share), 0)
            target = walked["target"]
            sums = [np.bincount(walked["text"][target], v[target], len(block)) for v in (np.ones(len(single)), walked["count"] > 0, np.log10(single), np.log10(chance))]
            results.append([sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2], sums[3]])
        columns = [np.concatenate(x) for x in zip(*results)] if results else [np.zeros(0, t) for t in (np.int64, np.int64, float, float)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_tokens", "n_known", "base_score", "score"])


def _word_keys(words: pa.StringArray) -> np.ndarray:
    return np.maximum(hash_strings(words), np.uint64(2))


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _add_level(texts: DataFrame, trie: NgramTrie, parents: int, shards: int, grams: Callable, finish: Callable) -> tuple[Level, list]:
    """Count n-grams and write them as one more level.

    ``grams(trie, block)`` gives the parents and keys in a block of texts. Tasks count what they
    read and pass on sorted arrays, one for each shard, not rows; one task then adds up, encodes
    and writes each shard. A task that is repeated writes another folder; the one that counts is
    named in its result.
    """
    folder = run_dir(texts.sparkSession, "ngrams")
    level = Level(parents, [""] * shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def pack() -> pa.RecordBatch:
            keys, counts = _sum_equal(*(np.concatenate(x) for x in zip(*held)))
            cuts = np.searchsorted(level.shard(_parent(keys)), np.arange(shards + 1))
            parts = [(k, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])

        def _parent(keys: np.ndarray) -> np.ndarray:
            return (keys // np.uint64(scale)).astype(np.int64)

        scale = (1 << 64) // parents if not trie.levels else trie.levels[0].before[-1] if len(trie.levels) == 1 else trie.widest
        for batch in batches:
            for block in blocks(batch.column(0)):
                keys = grams(trie, block)
                if len(keys):
                    held.append(_sum_equal(keys, np.ones(len(keys), np.int64)))
                if sum(len(k) for k, _ in held) >= COUNTED_AT_ONCE:
                    yield pack()
                    held = []
        if held:
            yield pack()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def write(shard: int) -> pa.RecordBatch:
            keys, counts = _sum_equal(*(np.concatenate(x) for x in zip(*held.pop(shard))))
            first, end = -(-shard * parents // shards), -(-(shard + 1) * parents // shards)
            keys, arrays, facts = finish(trie, keys, counts, first, end)
            name = f"{folder}/{shard}-{uuid.uuid4().hex[:8]}"
            write_arrays(name, EliasFano.encode(keys) | arrays)
            return pa.record_batch([pa.array([shard]), pa.array([name]), pa.array([len(keys)]), pa.array([int(counts.sum())]), pa.array([facts])], ["shard", "folder", "n", "total", "widest"])

        for batch in batches:
            for shard, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                for full in [k for k in held if k != shard]:
                    yield write(full)
                held.setdefault(shard, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64)))
        for full in list(held):
            yield write(full)

    counted = texts.select("text").mapInArrow(count, "shard int, keys binary, counts binary")
    every = texts.sparkSession.range(shards).selectExpr("cast(id as int) as shard", "cast('' as binary) as keys", "cast('' as binary) as counts")
    dealt = counted.union(every).repartition(shards, "shard").sortWithinPartitions("shard")
    rows = sorted(dealt.mapInArrow(build, "shard long, folder string, n long, total long, widest long").collect(), key=lambda r: r["shard"])
    level.folders = [r["folder"] for r in rows]
    level.before = np.concatenate([[0], np.cumsum([r["n"] for r in rows])]).tolist()
    return level, rows


def _shares(keys: np.ndarray, counts: np.ndarray, context: np.ndarray, totals: np.ndarray) -> dict[str, np.ndarray]:
    """Discounted shares of n-grams in their context, and what each context leaves to shorter ones."""
    share = _quantise((counts - DISCOUNT) / totals[context])
    given = np.bincount(context, _share(share), len(totals))
    return {"count": np.minimum(counts, 0xFFFFFFFF).astype(np.uint32), "share": share, "rest": _quantise(1 - given)}


def _finish_words(trie, keys, counts, first, end):
    return keys, {"count": counts, "share": np.zeros(0, np.uint16), "rest": np.zeros(0, np.uint16)}, 0


def _finish_pairs(trie, keys, counts, first, end):
    context = (keys // np.uint64(trie.levels[0].before[-1])).astype(np.int64) - first
    totals = np.bincount(context, counts, end - first)
    return keys, _shares(keys, counts, context, totals), int(np.bincount(context, minlength=1).max())


def _finish_triples(trie, keys, counts, first, end):
    """Triples seen once tell no more than their pairs do and are left out; their share goes to the pairs."""
    context = (keys // np.uint64(trie.widest)).astype(np.int64) - first
    totals = np.zeros(end - first)
    for k, folder in enumerate(trie.levels[1].folders):
        a, b = trie.levels[1].before[k], trie.levels[1].before[k + 1]
        low, high = max(a, first), min(b, end)
        if low < high:
            totals[low - first : high - first] = _mapped(folder)["count"][low - a : high - a]
    kept = counts >= 2
    return keys[kept], _shares(keys[kept], counts[kept], context[kept], totals), 0


def fit(texts: DataFrame) -> NgramTrie:
    """Count all one-, two- and three-word sequences of ``texts(text)`` and build the trie in the shared folder.

    Words are what ASCII white space separates, A-Z lower-cased; every text ends in one more token.
    A null text is empty. All texts count, and the model grows with them; only the shards' names
    and sizes come to the driver.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, size // 6 // SHARD_TOKENS)
    trie = NgramTrie([])

    def words(trie: NgramTrie, block: pa.Array) -> np.ndarray:
        return trie.walk(block, 0)["hash"]

    vocabulary, rows = _add_level(texts, trie, 1 << 24, shards, words, _finish_words)
    begun = texts.count()
    trie.tokens, trie.words = sum(r["total"] for r in rows) - begun, max(vocabulary.before[-1] - 1, 0)
    trie.levels.append(vocabulary)

    def pairs(trie: NgramTrie, block: pa.Array) -> np.ndarray:
        walked = trie.walk(block, 1)
        at = np.flatnonzero(walked["target"])
        return (walked["word"][at - 1] * trie.levels[0].before[-1] + walked["word"][at]).astype(np.uint64)

    level, rows = _add_level(texts, trie, max(vocabulary.before[-1], 1), shards, pairs, _finish_pairs)
    trie.levels.append(level)
    trie.widest = max(1, *(r["widest"] for r in rows))
    level, _ = _add_level(texts, trie, max(level.before[-1], 1), shards, lambda trie, block: trie.triples(trie.walk(block, 2), 2)[2], _finish_triples)
    trie.levels.append(level)
    return trie


def log_probability(docs: DataFrame, trie: NgramTrie, text: str = "text") -> Column:
    """A column of each whole text's tokens, known tokens, and log10 probability by single words and by the model."""
    return arrow_udf(lambda texts: trie.score(texts), RESULT)(F.col(text))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each text of ``documents``, learned from four fifths of them."""
    docs = corpus_table(spark, data_dir, "documents")
    trie = fit(docs.where(~held_out("doc_id", 5, 1)))
    scored = docs.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), log_probability(docs, trie).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(trie.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score")
