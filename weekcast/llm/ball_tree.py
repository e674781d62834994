"""Exact search for the highest inner products with ball trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import corpus_table
from weekcast.llm.vectors import EXACT, BestLists, gathered, query_blocks, ranked, sharded, usable, whole_numbers
from weekcast.session import materialize

#: One of so many rows is searched before the others, to start them with good bounds.
FIRST_SHARE = 32


class BallTree:
    """Points halved again and again, each half within a ball around its mean."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int, leaf: int = 256):
        """``k`` is the number of results a search may ask for; of more than ``k`` equal points the first ids are enough."""
        self.centre = points.mean(axis=0)
        self.radius = float(np.sqrt(np.square(points - self.centre).sum(axis=1).max()))
        self.parts: tuple[BallTree, ...] = ()
        if self.radius == 0 and len(ids) > k + 1:
            first = np.argpartition(ids, k)[: k + 1]
            ids, points = ids[first], points[first]
        if len(ids) > leaf:
            far = points[np.argmax(np.square(points - self.centre).sum(axis=1))]
            order = np.argsort(points @ (far - self.centre), kind="stable")
            halves = order[: len(ids) // 2], order[len(ids) // 2 :]
            self.parts = tuple(BallTree(ids[rows], points[rows], k, leaf) for rows in halves)
        else:
            self.ids, self.points = ids, points

    def bound(self, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No point of the ball has a higher inner product with a query; a little is added for rounding."""
        return (queries @ self.centre + lengths * self.radius) + 1e-9 * (1 + lengths * (self.radius + np.linalg.norm(self.centre)))

    def search(self, names: np.ndarray, queries: np.ndarray, lengths: np.ndarray, rows: np.ndarray, best: BestLists) -> None:
        """Improve the lists of the queries ``rows``, each going first into the half with the higher bound."""
        if not self.parts:
            scores = queries[rows] @ self.points.T
            row, point = np.nonzero((scores >= best.bar[rows, None]) & (names[rows, None] != self.ids))
            best.offer(rows[row], self.ids[point], scores[row, point])
            return
        bounds = np.stack([part.bound(queries[rows], lengths[rows]) for part in self.parts])
        first = np.argmax(bounds, axis=0)
        for turn in (0, 1):
            for part in (0, 1):
                open_ = (first == (part + turn) % 2) & (bounds[part] >= best.bar[rows])
                if open_.any():
                    self.parts[part].search(names, queries, lengths, rows[open_], best)


def _search(points: DataFrame, names: np.ndarray, queries: np.ndarray, width: int, k: int, least: np.ndarray) -> DataFrame:
    """Each task's best rows for one block of queries; bounds go on from tree to tree."""
    shared = points.sparkSession.sparkContext.broadcast((names, queries, least))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, least = shared.value
        best, lengths = BestLists(len(names), k, least), np.linalg.norm(queries, axis=1)
        for block in gathered(batches, width):
            table = whole_numbers(block["embedding"], width)
            short = np.square(table).sum(axis=1) < EXACT
            if short.any():
                tree = BallTree(np.asarray(block["vec_id"])[short], table[short], k)
                tree.search(names, queries, lengths, np.arange(len(names)), best)
        row, found, score = best.found()
        yield pa.record_batch([pa.array(names[row]), pa.array(found), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    return points.mapInArrow(task, "query_id long, vec_id long, score long")


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other rows with the highest inner products for each query.

    Both tables hold ``vec_id`` and ``embedding``; components count as ``floor(256 * x)``. Every
    task builds a ball tree of each block of its rows and searches it for all queries, leaving out
    balls that cannot reach a query's ``k``-th score so far. That score passes from block to
    block, and from a first share of all rows to every later task. Queries come in blocks of
    bounded size.

    Rows without an id or vector, or with a missing or non-finite component, take no part, nor do
    vectors so long that a score could exceed 2**53. Shorter vectors count as filled with zeros,
    rows of one id as one row. Equal scores go to the smaller ``vec_id``.
    """
    points, width = sharded(usable(vectors))
    asked = usable(queries).dropDuplicates(["vec_id"])
    early = F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_SHARE)) == 0
    found = []
    for block in query_blocks(asked, width):
        table = whole_numbers(block["embedding"], width)
        short = np.square(table).sum(axis=1) < EXACT
        names, table = np.asarray(block["vec_id"])[short], table[short]
        order = np.argsort(names)
        names, table, least = names[order], table[order], np.full(len(names), -np.inf)
        first = materialize(_search(points.where(early), names, table, width, k, least), "first-products")
        last = ranked(first, ["query_id"], "vec_id", k).where(F.col("rank") == k).select("query_id", "score").toArrow()
        least[np.searchsorted(names, np.asarray(last["query_id"]))] = np.asarray(last["score"])
        found += [first, _search(points.where(~early), names, table, width, k, least)]
    return ranked(reduce(DataFrame.union, found), ["query_id"], "vec_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 rows of ``embeddings`` with the highest inner products for each row whose ``vec_id`` is divisible by 50."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))
