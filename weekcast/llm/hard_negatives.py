"""Hard negatives: rows of other labels that are nearly, but not quite, as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import corpus_table
from weekcast.llm.vectors import EXACT, BestLists, gathered, query_blocks, ranked, sharded, usable, whole_numbers

#: Partial scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 22
#: Where thresholds stand between the highest and the lowest score that may matter, pass by pass.
LOWERED = (0.75, 0.5, 0.0)


class SuffixIndex:
    """Points by dimension, heaviest dimensions first, with the length of what is left after each.

    A join lists a point only under its leading dimensions: the others are left out from where
    their length alone is too small to reach any query's threshold.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.argsort(-np.square(points).sum(axis=0), kind="stable")
        self.points = points[:, self.order]
        self.rest = _rest(self.points)

    def join(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs whose inner product reaches the query's threshold, as query row, point row and score."""
        queries, width = queries[:, self.order], queries.shape[1]
        left = _rest(queries)
        need = np.min(thresholds / np.maximum(left[:, 0], 1e-300))
        need -= 1e-9 * abs(need)
        listed = (self.rest[:, :-1] >= need).sum(axis=1)
        order = np.argsort(-listed, kind="stable")
        listed, sums = listed[order], np.zeros((len(queries), len(order)))
        for start in range(0, width, 8):
            end, holds = min(start + 8, width), int(np.searchsorted(-listed, -start, side="left"))
            sums[:, :holds] += queries[:, start:end] @ self.points[order[:holds], start:end].T
        done = np.minimum(-(-listed // 8) * 8, width)
        open_ = left[:, done] * self.rest[order, done]
        query, point = np.nonzero(sums + open_ * (1 + 1e-9) >= thresholds[:, None])
        scores = sums[query, point]
        part = np.flatnonzero(done[point] < width)
        for low in range(0, len(part), 1 << 16):
            some = part[low : low + (1 << 16)]
            scores[some] = np.einsum("ij,ij->i", queries[query[some]], self.points[order[point[some]]])
        good = scores >= thresholds[query]
        return query[good], order[point[good]], scores[good]


def _rest(table: np.ndarray) -> np.ndarray:
    """The length of each row from every dimension on; zero after the last."""
    squares = np.cumsum(np.square(table)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(table), 1))], axis=1))


class Windows:
    """Score ranges to fill for each anchor, ``lows <= score <= highs``, with the best rows found for each.

    Both bounds are tables with a row for each anchor; a range that is not used starts at infinity.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, want: int):
        self.lows, self.highs = lows, highs
        self.best = BestLists(lows.size, want)

    def lowest(self) -> np.ndarray:
        """The lowest score that could still change any of an anchor's ranges."""
        return np.maximum(self.lows, self.best.bar.reshape(self.lows.shape)).min(axis=1, initial=np.inf)

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for column in range(self.lows.shape[1]):
            fits = (self.lows[anchors, column] <= scores) & (scores <= self.highs[anchors, column])
            self.best.offer(anchors[fits] * self.lows.shape[1] + column, ids[fits], scores[fits])


def fill(windows: Windows, anchors: np.ndarray, index: SuffixIndex, fits, ids: np.ndarray) -> None:
    """Lower the anchors' thresholds until their ranges are full or nothing below can matter.

    ``fits(anchor rows, point rows)`` says which pairs count.
    """
    lengths, longest = np.sqrt(np.square(anchors).sum(axis=1)), index.rest[:, 0].max(initial=0)
    size = max(1, SCORES_AT_ONCE // max(len(ids), 1))
    for low in range(0, len(anchors), size):
        rows = np.arange(low, min(low + size, len(anchors)))
        seen = np.full(len(anchors), np.inf)
        for share in LOWERED:
            lowest = np.maximum(windows.lowest()[rows], -lengths[rows] * longest - 1)
            top = np.minimum(windows.highs[rows].max(axis=1, initial=-np.inf), lengths[rows] * longest)
            open_ = (lowest < seen[rows]) & (lowest <= top + 1)
            rows, lowest, top = rows[open_], lowest[open_], top[open_]
            if not len(rows):
                break
            full = np.isfinite(windows.best.bar.reshape(windows.lows.shape)[rows]) | np.isinf(windows.lows[rows]) & (windows.lows[rows] > 0)
            thresholds = np.where(full.all(axis=1), lowest, np.floor(lowest + share * np.maximum(top - lowest, 0)))
            anchor, point, score = index.join(anchors[rows], thresholds)
            new = (score < seen[rows][anchor]) & fits(rows[anchor], point)
            windows.offer(rows[anchor[new]], ids[point[new]], score[new])
            seen[rows] = np.minimum(seen[rows], thresholds)


def _mine(points: DataFrame, anchors: tuple, lows: np.ndarray, highs: np.ndarray, same: bool, want: int, width: int) -> DataFrame:
    """Each task's best ``want`` rows for every range of one block of anchors."""
    shared = points.sparkSession.sparkContext.broadcast((*anchors, lows, highs))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, labels, table, lows, highs = shared.value
        windows = Windows(lows, highs, want)
        for block in gathered(batches, width):
            rows = whole_numbers(block["embedding"], width)
            short = np.square(rows).sum(axis=1) < EXACT
            ids, kinds = np.asarray(block["vec_id"])[short], np.asarray(block["label"])[short]

            def fits(anchor: np.ndarray, point: np.ndarray) -> np.ndarray:
                return ((labels[anchor] == kinds[point]) == same) & (names[anchor] != ids[point])

            fill(windows, table, SuffixIndex(rows[short]), fits, ids)
        place, found, score = windows.best.found()
        anchor, slot = np.divmod(place, max(lows.shape[1], 1))
        yield pa.record_batch([pa.array(names[anchor]), pa.array(slot), pa.array(found), pa.array(score.astype(np.int64))], ["anchor_id", "slot", "vec_id", "score"])

    return points.mapInArrow(task, "anchor_id long, slot long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The closest rows of another label that score ``low`` to ``high`` percent of a positive, for each anchor and positive.

    Both tables hold ``vec_id``, ``embedding`` and ``label``. A score is the inner product of
    components taken as ``floor(256 * x)``. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores. Result: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; equal scores go to the smaller id.

    Both searches are threshold joins: a high threshold finds the nearest rows, and is lowered for
    those anchors whose lists are not full. Lists go on from block to block within a task, so later
    blocks start with high thresholds.

    Rows without an id, label or vector, or with a missing or non-finite component, take no part,
    nor do vectors so long that a score could exceed 2**53. Shorter vectors count as filled with
    zeros, rows of one id as one row. Positives without such negatives have no rows.
    """
    label = F.col("label").cast("long").alias("label")
    points, width = sharded(usable(vectors, label).where("label is not null"))
    found = []
    for block in query_blocks(usable(anchors, label).where("label is not null").dropDuplicates(["vec_id"]), width):
        table = whole_numbers(block["embedding"], width)
        short = np.square(table).sum(axis=1) < EXACT
        names, labels, table = np.asarray(block["vec_id"])[short], np.asarray(block["label"])[short], table[short]
        order = np.argsort(names)
        part = names[order], labels[order], table[order]
        every = np.full((len(names), 1), np.inf)
        near = ranked(_mine(points, part, -every, every, True, positives, width), ["anchor_id"], "vec_id", positives).toArrow()
        row, slot = np.searchsorted(part[0], np.asarray(near["anchor_id"])), np.asarray(near["rank"]) - 1
        score = np.asarray(near["score"])
        lows, highs = np.full((len(names), positives), np.inf), np.full((len(names), positives), -np.inf)
        least, most = -(-low * score // 100), high * score // 100
        lows[row, slot], highs[row, slot] = np.where(least <= most, least, np.inf), most
        close = points.sparkSession.createDataFrame(near.select(["anchor_id", "rank", "vec_id", "score"]))
        close = close.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        far = ranked(_mine(points, part, lows, highs, False, negatives, width), ["anchor_id", "slot"], "vec_id", negatives)
        found.append(far.join(close, ["anchor_id", "slot"]))
    return reduce(DataFrame.union, found).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for each row whose ``vec_id`` is divisible by 50.

    Every seventh row takes the next label, so that close rows of other labels exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = corpus_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
