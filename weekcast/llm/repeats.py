"""Removing long byte strings that occur more than once, by sorting suffixes in buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.text import blocks, corpus_table, mix
from weekcast.session import materialize

#: Bytes of the strings whose smallest hash names a suffix's bucket.
GRAM = 24
#: A perfect difference set: for any two residues modulo 31, some shift takes both into the set.
COVER, PERIOD = (1, 5, 11, 24, 25, 27), 31
#: A bucket with more different surroundings than this is not sorted; hashes of its strings are counted.
WIDE = 2048
#: Bytes of candidate text that are sorted together.
SORTED_AT_ONCE = 1 << 19

_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class StringHashes:
    """Hashes of any substring of ``data`` in constant time, from one running sum."""

    def __init__(self, data: np.ndarray):
        self._powers = self._series(_BASE, len(data))
        self._back = self._series(_INVERSE, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._powers, out=self._sums[1:])

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _bucket_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For every text, its runs of neighbouring suffixes that fall into one bucket.

    A suffix's bucket is the ``GRAM``-byte string with the smallest hash among its first ``length``
    bytes, so suffixes that agree on these bytes share a bucket and their distance to its string.
    """
    place_bits = np.uint64((1 << 24) - 1)
    for batch in batches:
        done = 0
        for block in blocks(batch.column(2), 1 << 19):
            data, bounds = _bytes(block)
            rows = [np.zeros(0, np.int64)] * 6
            if len(data) >= length:
                hashes = StringHashes(data)
                grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
                found = []
                for low in range(0, len(data) - length + 1, 1 << 23):  # places within a stretch fit the low bits
                    part = grams[low : low + (1 << 23) + length - GRAM]
                    ranked = (part & ~place_bits) | np.arange(len(part), dtype=np.uint64)
                    found.append((_window_minimum(ranked, length - GRAM + 1) & place_bits).astype(np.int64)[: 1 << 23] + low)
                anchor = np.concatenate(found)
                sizes = np.diff(bounds)
                long = np.flatnonzero(sizes >= length)
                inside = np.zeros(len(data) + 1, np.int8)
                inside[bounds[long]] += 1
                inside[bounds[long + 1] - length + 1] -= 1
                inside = np.cumsum(inside, dtype=np.int8)[: len(anchor)] > 0
                opens = inside.copy()
                opens[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
                opens[bounds[long]] = True
                start = np.flatnonzero(opens)
                count = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))
                doc = np.searchsorted(bounds, start, side="right") - 1
                bucket = grams[anchor[start]].view(np.int64)
                around = hashes.of(start, start + count + length - 1).view(np.int64)
                rows = [doc, bucket, around, start - bounds[doc], anchor[start] - start, count]
            keys = [c.slice(done, len(block)).take(pa.array(rows[0])) for c in batch.columns[:2]]
            places = [pa.array(x, pa.int32()) for x in rows[3:]]
            yield pa.record_batch([*keys, *map(pa.array, rows[1:3]), *places], ["doc_id", "text_key", "bucket", "around", "first", "origin", "count"])
            done += len(block)


def _bytes(texts: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and the bounds of each text there."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    n = int(bounds[-1] - bounds[0])
    return np.frombuffer(texts.buffers()[2], np.uint8, n, bounds[0]) if n else np.zeros(0, np.uint8), bounds - bounds[0]


def _repeated(texts: pa.BinaryArray, origin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``texts`` that agree on ``length`` bytes with another one: text and place in it.

    Suffixes are told apart by their first ``PERIOD`` bytes; ties are resolved by the rank of the next
    sample place, and last by the bytes at the end. The sample holds the places whose distance from
    their text's ``origin`` is in the difference cover modulo ``PERIOD``: only these have ranks, each
    of a string ``PERIOD`` bytes shorter than ``length``. The texts of a bucket have their origins at
    the same string, so equal suffixes reach the sample by the same shift.
    """
    data, bounds = _bytes(texts)
    hashes = StringHashes(data)
    counts = np.diff(bounds) - length + 1
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = place + bounds[text]
    shift = np.array([min((c - r) % PERIOD for c in COVER) for r in range(PERIOD)])
    ahead = origin[text] - place  # of the bucket's string; equal suffixes have it at the same distance
    sample = suffix + shift[-ahead % PERIOD]
    used = np.zeros(len(data) + 1, bool)
    used[sample] = True
    places = np.flatnonzero(used)
    rank = np.zeros(len(data) + 1, np.uint32)
    rank[places] = np.unique(hashes.of(places, places + length - PERIOD), return_inverse=True)[1]
    name = hashes.of(suffix, suffix + PERIOD)
    ties = rank[sample].astype(np.uint64) << np.uint64(32) | ahead.astype(np.uint64)
    name = mix(name ^ mix(hashes.of(suffix + length - PERIOD, suffix + length) ^ mix(ties)))
    ranked = np.sort(name)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return text[:0], place[:0]
    hit = twice[np.minimum(np.searchsorted(twice, name), len(twice) - 1)] == name
    return text[hit], place[hit]


def _sort_buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated suffixes, from texts that come sorted by bucket; whole buckets are sorted at a time."""

    def sort(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        text, place = _repeated(table["piece"].chunk(0), np.asarray(table["origin"]), length)
        opens = np.append(True, (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1))[: len(text)]
        first = np.flatnonzero(opens)
        keys = table.select(["bucket", "around"]).take(pa.array(text[first])).combine_chunks()
        count = np.diff(np.append(first, len(text)))
        return pa.record_batch([*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], pa.int64()) for c in keys.columns), pa.array(place[first]), pa.array(count)], ["bucket", "around", "start", "count"])

    # Working memory is some hundred times what is held, so batches are taken in small parts.
    held, size = [], 0
    for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
        keys = np.asarray(batch["bucket"])
        if size >= SORTED_AT_ONCE:
            split = int(np.searchsorted(keys, held[-1]["bucket"][-1].as_py(), side="right"))
            if split < len(keys):
                yield sort([*held, batch.slice(0, split)])
                held, size, batch = [], 0, batch.slice(split)
        if len(batch):
            held.append(batch)
            size += int(np.diff(_bytes(batch["piece"])[1]).sum())
    if held:
        yield sort(held)


def _string_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A hash of every ``length``-byte string of each piece, and where in the piece it starts."""
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            data, bounds = _bytes(part["piece"])
            counts = np.diff(bounds) - length + 1
            piece = np.repeat(np.arange(len(counts)), counts)
            start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = bounds[piece] + start
            string = StringHashes(data).of(begin, begin + length).view(np.int64)
            keys = part.select(["bucket", "around"]).take(pa.array(piece))
            yield pa.record_batch([*keys.columns, pa.array(start), pa.array(string)], ["bucket", "around", "start", "string"])


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated suffixes in ``pieces(bucket, around, piece)``, however many share a string.

    Counts are added up before and after the shuffle, so no task holds all pieces of a bucket. They
    are written before the join, as Spark divides a frequent key only between unaggregated sides.
    """
    fields = "bucket long, around long, start long, string long"
    strings = materialize(pieces.mapInArrow(lambda batches: _string_hashes(batches, length), fields), "crowded-strings")
    repeated = materialize(strings.groupBy("bucket", "string").agg(F.count("*").alias("n")).where("n > 1"), "repeated-strings")
    starts = strings.join(repeated, ["bucket", "string"], "left_semi").groupBy("bucket", "around").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    first = "filter(starts, (s, i) -> i = 0 or get(starts, i - 1) < s - 1)"
    last = "filter(starts, (s, i) -> i = size(starts) - 1 or get(starts, i + 1) > s + 1)"
    runs = starts.selectExpr("bucket", "around", f"inline(arrays_zip({first}, {last})) as (first, last)")
    return runs.selectExpr("bucket", "around", "first as start", "last - first + 1 as count")


def _without(texts: pa.Array, spans: pa.Array, as_text: bool) -> pa.Array:
    """Each text's bytes outside its spans, how many bytes went, and in how many separate runs.

    As text, characters of which a cut left only a part are dropped.
    """
    kept, removed, runs = [], [], []
    for text, cuts in zip(texts, spans):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        parts, done, n = [], 0, 0
        for start, end in sorted((c["start"], c["end"]) for c in cuts.as_py() or ()):
            if start > done or not n:
                parts.append(data[done:start])
                n += 1
            done = max(done, end)
        parts.append(data[done:])
        kept.append(b"".join(parts))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n)
    left = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
    return pa.StructArray.from_arrays([left, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_key, spans)``: where texts hold ``length``-byte strings that also start elsewhere.

    Suffixes are put in buckets by a short string near their beginning (``_bucket_runs``), about one
    bucket for 190 neighbours. Only hashes are counted at first: runs alone in their bucket cannot
    repeat, and runs whose whole surroundings repeat are done. For the rest, one text of each kind
    goes to its bucket, where the suffixes are sorted (``_repeated``). In buckets with very many
    different surroundings, hashes of all strings are counted instead (``_counted_repeats``).
    """
    fields = "doc_id long, text_key long, bucket long, around long, first int, origin int, count int"
    keyed = docs.selectExpr("cast(doc_id as long) as doc_id", "xxhash64(text) as text_key", "text").where("text is not null")
    runs = materialize(keyed.mapInArrow(lambda batches: _bucket_runs(batches, length), fields), "suffix-runs")
    crowded = materialize(runs.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    runs = materialize(runs.join(crowded, "bucket", "left_semi"), "shared-suffix-runs")
    kinds = runs.groupBy("bucket", "around").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "first", "origin", "count")).alias("at"))
    kinds = materialize(kinds, "suffix-kinds")
    variants = materialize(kinds.groupBy("bucket").agg(F.count("*").alias("variants")).where("variants > 1"), "bucket-variants")
    wanted = kinds.join(variants, "bucket").groupBy("at.doc_id", "at.text_key").agg(F.collect_list(F.struct("bucket", "around", "at.first", "at.origin", "at.count", "variants")).alias("runs"))
    match = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_key"] == wanted["text_key"])
    pieces = keyed.join(wanted, match).select("text", F.explode("runs").alias("run")).select("text", "run.*")
    pieces = pieces.selectExpr("bucket", "around", "origin", f"substring(cast(text as binary), first + 1, count + {length - 1}) as piece", "variants")
    few = pieces.where(f"variants <= {WIDE}").drop("variants").repartition("bucket").sortWithinPartitions("bucket")
    found = few.mapInArrow(lambda batches: _sort_buckets(batches, length), "bucket long, around long, start long, count long")
    found = found.union(_counted_repeats(pieces.where(f"variants > {WIDE}"), length))
    marks = found.union(kinds.where("copies > 1").selectExpr("bucket", "around", "0L", "cast(at.count as long)"))
    marks = marks.withColumnRenamed("count", "n")
    return runs.join(marks, ["bucket", "around"]).groupBy("doc_id", "text_key").agg(F.collect_list(F.expr(f"struct(first + start as start, first + start + n + {length - 1} as end)")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """``(row, kept, n_removed, n_spans)``: texts without the bytes covered by repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in any text,
    the same one included; strings are judged on the input, so no copy stays. ``row`` holds the
    input columns, ``kept`` the bytes left, or with ``as_text`` their whole characters. Null texts
    are empty; repeated rows repeat each other.
    """
    rows = docs.select(F.struct("*").alias("row"))
    spans = repeated_spans(docs, length).withColumnRenamed("doc_id", "of")
    match = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("text_key"))
    kind = "string" if as_text else "binary"
    without = arrow_udf(lambda texts, cuts: _without(texts, cuts, as_text), f"struct<kept: {kind}, n_removed: long, n_spans: long>").asNondeterministic()  # evaluated once, also under a filter
    return rows.join(spans, match, "left").select("row", without("row.text", "spans").alias("cut")).select("row", "cut.*")


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of ``documents`` without its repeated 400-byte strings."""
    cut = remove_repeats(corpus_table(spark, data_dir, "documents"), 400)
    return cut.selectExpr("row.doc_id", "coalesce(octet_length(row.text), 0L) + 0L as n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
