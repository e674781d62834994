"""Near-duplicate documents by SimHash fingerprints and ball hashing that meets in the middle."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.graph import components, local_roots
from weekcast.llm.text import blocks, corpus_table, split_words
from weekcast.session import materialize

BITS = 64
#: Variants that one task holds at a time.
VARIANTS_AT_ONCE = 1 << 20


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text; see ``fingerprints``."""
    out = []
    for block in blocks(texts, 1 << 20):
        places, words = split_words(block)
        counts = np.diff(places)
        sizes = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
        prints = np.zeros(len(block), np.uint64)
        if sizes.sum():
            joined = " ".join(words.to_pylist()).encode()
            ends = np.cumsum(np.asarray(pc.binary_length(words)).astype(np.int64) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            first = np.arange(sizes.sum()) - np.repeat(firsts - places[:-1], sizes)
            last = first + np.repeat(np.minimum(counts, shingle), sizes) - 1
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
            some = sizes > 0
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, firsts[some], axis=0, dtype=np.int32)
            most = np.packbits(2 * ones > sizes[some][:, None], axis=1, bitorder="little")
            prints[some] = most.view("<u8").ravel()
        out.append(prints)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)``: the SimHash of each whole text over shingles of ``shingle`` words.

    Words are what ASCII white space separates, A-Z lower-cased; repeated shingles count again. A
    bit is set where more than half of the shingles' XXH64 hashes have it. A text with fewer words
    is one shingle; a null text or one without words has fingerprint 0. The 64 bits are returned
    as a signed long.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts, shingle).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _masks(width: int, weight: int) -> list[int]:
    """All numbers of ``width`` bits with exactly ``weight`` ones."""
    return [sum(1 << i for i in ones) for ones in combinations(range(width), weight)]


def _link_balls(batches: Iterator[pa.RecordBatch], prefix_bits: int, distance: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints whose variants meet, one prefix at a time; rows come sorted by prefix."""
    low_bits, reach = BITS - prefix_bits, (distance + 1) // 2
    masks = [np.array(_masks(low_bits, k), np.uint64) for k in range(reach + 1)]

    def link(rows: list[np.ndarray]) -> pa.RecordBatch:
        prefix, prints, node, flips = (np.concatenate(x) for x in zip(*rows))
        order = np.argsort(node, kind="stable")
        prints, node, flips = prints[order].view(np.uint64), node[order], flips[order]
        low = prints & np.uint64((1 << low_bits) - 1)
        total = sum(int((flips <= reach - k).sum()) * len(masks[k]) for k in range(reach + 1))
        passes = max(0, math.ceil(math.log2(max(1, total / VARIANTS_AT_ONCE))))
        heads, members = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in range(1 << passes):
            variants, owners, rims = [], [], []
            for k, mask in enumerate(masks):
                fitting = np.flatnonzero(flips <= reach - k)
                step = max(1, VARIANTS_AT_ONCE // len(mask))
                for own in (fitting[i : i + step] for i in range(0, len(fitting), step)):
                    made = low[own][:, None] ^ mask[None, :]
                    inside = slice(None) if not passes else (made >> np.uint64(low_bits - passes)) == part
                    variants.append(made[inside].ravel())
                    owners.append(np.broadcast_to(own[:, None], made.shape)[inside].ravel())
                    rims.append(np.broadcast_to((flips[own] + k > distance // 2)[:, None], made.shape)[inside].ravel())
            variants, owners, rims = np.concatenate(variants), np.concatenate(owners), np.concatenate(rims)
            ranked = np.sort(variants)
            met = ranked[1:][ranked[1:] == ranked[:-1]]
            if not len(met):
                continue
            met = met[np.append(True, met[1:] != met[:-1])]
            at = np.minimum(np.searchsorted(met, variants), len(met) - 1)
            hit = np.flatnonzero(met[at] == variants)
            hit = hit[np.lexsort((owners[hit], rims[hit], at[hit]))]
            first = np.append(True, at[hit][1:] != at[hit][:-1])
            head = hit[np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))]
            a, b = owners[head], owners[hit]
            near = (np.bitwise_count(prints[a] ^ prints[b]) <= distance) & (a != b) & ~rims[head]
            pairs = np.unique(a[near] * len(node) + b[near])
            heads.append(pairs // len(node))
            members.append(pairs % len(node))
        root = local_roots(len(node), np.concatenate(heads), np.concatenate(members))
        moved = root != np.arange(len(node))
        return pa.record_batch([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        rows = [np.asarray(c) for c in batch.columns]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(rows[0])) + 1, [len(rows[0])]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and held[-1][0][-1] != rows[0][a]:
                yield link(held)
                held = []
            held.append([c[a:b] for c in rows])
    if held:
        yield link(held)


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``distance`` bits apart.

    ``prints(fingerprint, node)`` holds each fingerprint once. Two fingerprints within the distance
    have a common variant at most half of it away from either. Every fingerprint is sent to the
    prefixes that its variants can begin with; there the variants are made, sorted and met. In one
    variant's ball all pairs are near, so a link to one member replaces the pairs, and each task
    returns a spanning forest: linked groups stay whole, and rows never grow with the square of a
    group. With an odd distance the balls have an outer rim, whose members link to inner ones only.
    """
    prefix_bits = min(24, max(6, math.ceil(math.log2(max(1, prints.count()) / 4096))))
    reach = (distance + 1) // 2
    flips = [(m << (BITS - prefix_bits), k) for k in range(reach + 1) for m in _masks(prefix_bits, k)]
    flips = [(m - (1 << BITS) if m >> (BITS - 1) else m, k) for m, k in flips]
    turned = F.explode(F.expr("array(" + ", ".join(f"struct({m}L as m, {k} as k)" if m > -(1 << 63) else f"struct((-9223372036854775807L - 1L) as m, {k} as k)" for m, k in flips) + ")")).alias("flip")
    sent = prints.select("fingerprint", "node", turned).select(
        F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("flip.m")), BITS - prefix_bits).alias("prefix"), "fingerprint", "node", F.col("flip.k").alias("flips")
    )
    by_prefix = sent.repartition(_tasks(sent.sparkSession, prefix_bits), "prefix").sortWithinPartitions("prefix")
    return by_prefix.mapInArrow(lambda batches: _link_balls(batches, prefix_bits, distance), "a long, b long")


def _tasks(spark: SparkSession, prefix_bits: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << max(0, prefix_bits - 3))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents linked through fingerprints ``distance`` bits apart or less.

    ``component_id`` is the smallest ``doc_id`` reachable over such links, the document's own
    included. Equal fingerprints, such as those of all empty texts, are linked. Each row of
    ``docs(doc_id, text)`` gives a row, repeated ones too; rows without a ``doc_id`` are left out.
    """
    prints = materialize(fingerprints(docs.where("doc_id is not null"), shingle), "fingerprints")
    kinds = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = components(link_fingerprints(kinds, distance))
    named = kinds.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 4-word shingles, fingerprints linked at 4 differing bits or fewer."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
