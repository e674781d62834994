"""Finding passages of evaluation sets in documents by spaced-seed hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.text import blocks, corpus_table, encode, hash_strings, mix, split_words

#: Which neighbouring words a hash covers; any of the others may differ. Wherever a fifth of 13 or
#: more words is changed, first and last excepted, one of these masks fits between the changes.
MASKS = ("11110111", "11101001011", "110100011011", "1101010001011", "1100101111", "1111001000101")
#: Words of the evaluation set that one broadcast table holds.
WORDS_AT_ONCE = 1 << 20
OVERLAPS = "array<struct<item_id: long, start: long, words: long, equal: long>>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, without case and punctuation: the texts' bounds and all hashes."""
    places, words = split_words(texts)
    codes, distinct = encode(words)
    plain = pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\pL\pM\pN]+", ""))
    hashes = hash_strings(plain)[codes]
    full = (np.asarray(pc.binary_length(plain)) > 0)[codes]
    return np.concatenate([[0], np.cumsum(full)])[places], hashes[full]


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each place where the mask fits."""
    n = len(hashes) - len(mask) + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    seeds = np.full(n, len(mask), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(seeds)


def short_masks(n: int, changes: int) -> set[str]:
    """Masks over all of ``n`` words, one of which fits wherever ``changes`` words between the ends differ."""
    parts = changes + 2
    return {"1" + "".join("01"[i % parts not in gone] for i in range(n - 2)) + "1" for gone in combinations(range(parts), changes)}


class SpacedSeedIndex:
    """Masked hashes of evaluation items, to find texts that share a passage with them.

    An overlap is a stretch where a text and an item run in step, begins and ends with equal
    words, and has at least ``similarity`` of its words equal. It counts from ``least`` words on, or
    if it covers a shorter item. Items of fewer than five words say too little and are never found.
    """

    def __init__(self, item_ids: list[int], texts: pa.Array, least: int = 13, similarity: float = 0.8):
        self.least, self.similarity, self.ids = least, similarity, np.array(item_ids, np.int64)
        self.bounds, self.words = word_hashes(texts)
        item = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        self.tables = {}
        short = {int(n) for n in np.diff(self.bounds) if 5 <= n < least}
        for mask in sorted({*MASKS}.union(*(short_masks(n, int(n * (1 - similarity) + 1e-9)) for n in short))):
            seeds = _seeds(self.words, mask)
            place = np.arange(len(seeds))
            inside = item[place] == item[place + len(mask) - 1] if len(seeds) else np.zeros(0, bool)
            if mask not in MASKS:
                inside &= np.diff(self.bounds)[item[place]] == len(mask)
            order = np.argsort(seeds[inside], kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[seeds[inside] >> np.uint64(44)] = True
            self.tables[mask] = seeds[inside][order], place[inside][order], item, seen

    def overlaps(self, texts: pa.Array) -> list[list[dict]]:
        """For every text, its longest overlap with each item, by item."""
        out = []
        for block in blocks(texts):
            bounds, words = word_hashes(block)
            found: list[dict[int, dict]] = [{} for _ in range(len(block))]
            steps = set()
            for mask, (seeds, places, item, seen) in self.tables.items():
                own = _seeds(words, mask)
                hit = np.flatnonzero(seen[own >> np.uint64(44)])
                low, high = np.searchsorted(seeds, own[hit]), np.searchsorted(seeds, own[hit], side="right")
                hit, low, high = hit[high > low], low[high > low], high[high > low]
                doc = np.searchsorted(bounds, hit, side="right") - 1
                whole = hit + len(mask) <= bounds[doc + 1]
                for d, at, a, b in zip(doc[whole].tolist(), hit[whole].tolist(), low[whole].tolist(), high[whole].tolist()):
                    steps.update((d, int(item[p]), at - p) for p in places[a:b].tolist())
            for doc, item, step in steps:
                best = self._verify(words, bounds[doc], bounds[doc + 1], item, step)
                if best and best["words"] > found[doc].get(item, {"words": 0})["words"]:
                    found[doc][item] = best
            out += [sorted(f.values(), key=lambda x: (x["item_id"], x["start"])) for f in found]
        return out

    def _verify(self, words: np.ndarray, begin: int, end: int, item: int, step: int) -> dict | None:
        """The best stretch of a text's words ``[begin, end)`` in step with an item, if it is an overlap."""
        first, last = self.bounds[item], self.bounds[item + 1]
        a, b = max(begin, first + step), min(end, last + step)
        equal = words[a:b] == self.words[a - step : b - step]
        gain = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - self.similarity, -self.similarity))])
        lowest = np.minimum.accumulate(gain)
        ends = np.flatnonzero(equal) + 1
        starts = np.searchsorted(-lowest, -gain[ends] - 1e-9)  # the first place from which enough words are equal
        starts = ends[np.searchsorted(ends, starts, side="right")] - 1  # from there, the first equal word
        longest = int(np.argmax(ends - starts))
        start, stop = int(starts[longest]), int(ends[longest])
        if stop - start < min(self.least, last - first):
            return None
        return {"item_id": int(self.ids[item]), "start": int(a - begin + start), "words": stop - start, "equal": int(equal[start:stop].sum())}


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> Column:
    """A column that lists a text's overlaps with ``benchmark(item_id, text)``, empty for clean texts.

    The evaluation set is sent to the tasks in parts of about ``WORDS_AT_ONCE`` words, so that each
    has a bounded size however large the set is; every text meets every part. Null texts and null
    items are empty.
    """
    spark = docs.sparkSession
    items = benchmark.selectExpr("cast(item_id as long) as item_id", "coalesce(text, '') as text")
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    parts = int(words // WORDS_AT_ONCE) + 1
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        index = spark.sparkContext.broadcast(SpacedSeedIndex(rows["item_id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string())))
        found.append(arrow_udf(_finder(index), OVERLAPS)(F.col(text)))
    return F.concat(*found)


def _finder(index):
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "start", "words", "equal")]))
    return lambda texts: pa.array(index.value.overlaps(texts), kind)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passage of 13 words or more that ``documents`` share with ``benchmark``, up to a fifth of its words changed."""
    docs, benchmark = (corpus_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = docs.select("doc_id", F.explode(benchmark_overlaps(docs, benchmark)).alias("overlap"))
    return found.selectExpr("doc_id", "overlap.item_id", "overlap.start as start_word", "overlap.words as n_words", "overlap.equal as n_equal")
