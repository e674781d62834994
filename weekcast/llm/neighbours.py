"""Approximate nearest neighbours with a k-means tree searched best bin first."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import corpus_table
from weekcast.llm.vectors import BestLists, dense, gathered, query_blocks, ranked, usable
from weekcast.session import materialize

#: Vectors of one leaf that are stored together; fuller leaves are shared out.
LEAF_PART = 1 << 15


def unit_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has a direction, and their vectors scaled to length 1.

    Sums run over components in order, so equal vectors get equal results wherever they stand.
    """
    table = dense(vectors, width)
    squares = np.zeros(len(table))
    for column in table.T:
        squares += column * column
    good = np.flatnonzero(np.isfinite(squares) & (squares > 0))
    return good, table[good] / np.sqrt(squares[good])[:, None]


def nearest(names: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, points: np.ndarray, best: BestLists) -> None:
    """Offer all ``points`` to the queries ``rows``; cosines that matter are summed component by component."""
    size = max(1, (1 << 22) // max(len(ids), 1))
    for low in range(0, len(rows), size):
        some = rows[low : low + size]
        close = (queries[some] @ points.T >= best.bar[some, None] - 1e-9) & (names[some, None] != ids)
        row, point = np.nonzero(close)
        scores = np.zeros(len(row))
        for a, b in zip(queries[some].T, points.T):
            scores += a[row] * b[point]
        best.offer(some[row], ids[point], scores)


class KMeansTree:
    """Vectors split into ``branches`` clusters again and again, until at most ``leaf`` are left."""

    def __init__(self, sample: np.ndarray, branches: int, leaf: int, seed: int = 1):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # inner nodes by number, leaf k as -1 - k
        self.paths: list[list[np.ndarray]] = []  # for each leaf, the centres on the way to it
        self._random = np.random.default_rng(seed)
        self.root = self._grow(sample, branches, leaf, [])

    def _grow(self, rows: np.ndarray, branches: int, leaf: int, path: list[np.ndarray]) -> int:
        distinct = np.unique(rows, axis=0) if len(rows) > leaf else rows[:1]
        if len(distinct) > 1:
            centres = self._random.permutation(distinct)[: min(branches, 1 + len(rows) // leaf)]
            for _ in range(8):
                nearest = np.argmax(rows @ centres.T, axis=1)
                sums = np.stack([rows[nearest == k].sum(axis=0) for k in range(len(centres))])
                lengths = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
            nearest = np.argmax(rows @ centres.T, axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                node = len(self.centres)
                self.centres.append(centres[used])
                self.children.append([])
                self.children[node] = [self._grow(rows[nearest == k], branches, leaf, [*path, centres[k]]) for k in used]
                return node
        self.paths.append(path)
        return -len(self.paths)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out, waiting = np.zeros(len(vectors), np.int64), [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                nearest = np.argmax(vectors[rows] @ self.centres[node].T, axis=1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Leaves by rising distance, each with it: always on from the nearest branch seen so far.

        A branch is no nearer than the one it belongs to.
        """
        queue = [(-math.inf, self.root)]
        while queue:
            distance, node = heapq.heappop(queue)
            if node < 0:
                yield distance, -1 - node
            else:
                for own, child in zip((-(self.centres[node] @ query)).tolist(), self.children[node]):
                    heapq.heappush(queue, (max(distance, own), child))

    def distances(self, queries: np.ndarray, leaf: int) -> np.ndarray:
        """The distance at which each query comes to ``leaf``."""
        out = np.full(len(queries), -math.inf)
        for centre in self.paths[leaf]:
            out = np.maximum(out, -(queries @ centre))
        return out


class TreeIndex:
    """A tree over all rows of ``vectors(vec_id, embedding)``, fitted on a bounded sample and calibrated on other rows."""

    def __init__(self, vectors: DataFrame, k: int = 5, recall: float = 0.97, sample: int = 20_000, probes: int = 200, leaf: int = 200):
        """Fit on about ``sample`` rows, half of all at most, then measure how many leaves ``probes`` others need.

        The probes' true ``k`` nearest are found by one scan of all rows; ``visits`` is the least
        number of leaves at which a share of ``recall`` of them lies in a visited leaf.
        """
        usable_rows = usable(vectors).dropDuplicates(["vec_id"])
        size = usable_rows.agg(F.count("*").alias("n"), F.mode(F.size("embedding")).alias("width")).first()
        self.k, self.width, n = k, size["width"] or 0, max(size["n"], 1)
        self.vectors = usable_rows.where(F.size("embedding") == self.width)
        place, share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20), min(0.5, sample / n)
        rows = self.vectors.where(place < share).orderBy(F.xxhash64("vec_id"), "vec_id").toArrow()
        table = unit_vectors(rows["embedding"], self.width)[1]
        self.tree = KMeansTree(table, 16, max(8, leaf * len(table) // n))
        self._shared = vectors.sparkSession.sparkContext.broadcast(self.tree)
        self.placed = self._place()
        counts = self.placed.groupBy("leaf").count().collect()
        self.sizes = {r["leaf"]: r["count"] for r in counts}
        others = self.vectors.where((place >= share) & (place < share + probes / n)).toArrow()
        self.visits = self._calibrate(others, recall)

    def _place(self) -> DataFrame:
        """All rows beside those of their leaf, written once to the shared folder."""
        shared, width = self._shared, self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, points = unit_vectors(batch.column(1), width)
                kept = batch.take(pa.array(rows))
                yield pa.record_batch([*kept.columns, pa.array(shared.value.leaf_of(points))], ["vec_id", "embedding", "leaf"])

        placed = materialize(self.vectors.mapInArrow(place, "vec_id long, embedding array<double>, leaf long"), "leaves")
        full = {r["leaf"]: -(-r["count"] // LEAF_PART) for r in placed.groupBy("leaf").count().where(f"count > {LEAF_PART}").collect()}
        parts = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for p in full.items() for x in p]), "leaf"), F.lit(1)) if full else F.lit(1)
        dealt = placed.repartition(32, "leaf", F.pmod(F.xxhash64("vec_id"), parts)).sortWithinPartitions("leaf")
        return materialize(dealt, "leaves")

    def _calibrate(self, probes: pa.Table, recall: float) -> int:
        rows, table = unit_vectors(probes["embedding"], self.width)
        every = self._compare(np.asarray(probes["vec_id"])[rows], table, np.full(len(rows), math.inf))
        order = {int(i): {leaf: at for at, (_, leaf) in enumerate(self.tree.best_bins(p), 1)} for i, p in zip(np.asarray(probes["vec_id"])[rows], table)}
        needed = sorted(order[r["query_id"]][r["leaf"]] for r in ranked(every, ["query_id"], "vec_id", self.k).collect())
        return needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] if needed else 1

    def _reach(self, queries: DataFrame) -> DataFrame:
        """The queries, each with the distance at which its search ends."""
        shared, width, visits, sizes, k = self._shared, self.width, self.visits, self.sizes, self.k

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, points = unit_vectors(batch.column(1), width)
                ends = []
                for point in points:
                    held = 0
                    for seen, (distance, leaf) in enumerate(shared.value.best_bins(point), 1):
                        held += sizes.get(leaf, 0)
                        if seen >= visits and held > k:
                            break
                    ends.append(distance)
                kept = batch.take(pa.array(rows))
                yield pa.record_batch([*kept.columns, pa.array(ends, pa.float64())], ["vec_id", "embedding", "reach"])

        return queries.mapInArrow(search, "vec_id long, embedding array<double>, reach double")

    def _compare(self, names: np.ndarray, queries: np.ndarray, reach: np.ndarray) -> DataFrame:
        """Each task's nearest rows for one block of queries, from the leaves within their reach."""
        asked = self.placed.sparkSession.sparkContext.broadcast((names, queries, reach))
        shared, width, k = self._shared, self.width, self.k

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (names, queries, reach), tree = asked.value, shared.value
            best, home = BestLists(len(names), k), {}
            for block in gathered(batches, width):
                leaves, ids = np.asarray(block["leaf"]), np.asarray(block["vec_id"])
                points = unit_vectors(block["embedding"], width)[1]
                order = np.argsort(leaves, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
                    leaf = int(leaves[rows[0]])
                    near = np.flatnonzero(tree.distances(queries, leaf) <= reach + 1e-12)
                    nearest(names, queries, near, ids[rows], points[rows], best)
                home.update(zip(ids[np.isin(ids, best.ids)].tolist(), leaves[np.isin(ids, best.ids)].tolist()))
            row, found, score = best.found()
            yield pa.record_batch([pa.array(names[row]), pa.array(found), pa.array([home[i] for i in found.tolist()], pa.int64()), pa.array(score)], ["query_id", "vec_id", "leaf", "score"])

        return self.placed.mapInArrow(task, "query_id long, vec_id long, leaf long, score double")

    def search(self, queries: DataFrame) -> DataFrame:
        """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each row of ``queries``.

        A best-bin-first search finds how far each query has to look. Every task then compares the
        leaves it holds with the queries that reach them; these come in blocks of bounded size, so
        no query is copied for each leaf it visits. Equal cosines go to the smaller ``vec_id``. A
        query visits more leaves than calibrated if those hold too few rows.
        """
        asked = usable(queries).where(F.size("embedding") == self.width).dropDuplicates(["vec_id"])
        found = []
        for block in query_blocks(materialize(self._reach(asked), "reach"), self.width):
            table = unit_vectors(block["embedding"], self.width)[1]
            found.append(self._compare(np.asarray(block["vec_id"]), table, np.asarray(block["reach"])))
        return ranked(reduce(DataFrame.union, found), ["query_id"], "vec_id", self.k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for each row whose ``vec_id`` is divisible by 50."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return TreeIndex(vectors, k=5).search(vectors.where("vec_id % 50 = 0"))
