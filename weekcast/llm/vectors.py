"""What searches over vector tables share: usable rows, shards, bounded blocks of queries and best lists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import materialize, ship_package

#: Bytes of vectors that a task compares at a time, and that one block of queries may hold.
POINT_BYTES, QUERY_BYTES = 16 << 20, 8 << 20
#: Squared lengths up to which every inner product is an exact whole number in double precision.
EXACT = float(1 << 53)


def usable(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows that hold an id and only finite components.

    Rows with the same ``vec_id`` count as one.
    """
    ship_package(vectors.sparkSession)
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), *columns)
    return kept.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def sharded(vectors: DataFrame, shards: int = 32) -> tuple[DataFrame, int]:
    """The usable rows dealt by id to at least ``shards`` files in the shared folder, and the longest vector's length."""
    size = vectors.agg(F.sum(F.size("embedding")).alias("cells"), F.max(F.size("embedding")).alias("width")).first()
    files = max(shards, (size["cells"] or 0) * 8 // (256 << 20))
    return materialize(vectors.repartition(files, "vec_id").dropDuplicates(["vec_id"]), "vectors"), size["width"] or 0


def dense(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    table = np.zeros((len(vectors), width))
    table[np.arange(width) < np.asarray(vectors.value_lengths()).astype(np.int64)[:, None]] = np.asarray(vectors.flatten(), np.float64)
    return table


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """``floor(256 * x)`` of every component, shorter vectors filled with zeros."""
    return np.floor(256 * dense(vectors, width))


def query_blocks(queries: DataFrame, width: int) -> Iterator[pa.Table]:
    """All ``queries`` in blocks small enough for one broadcast, dealt by a hash of their id."""
    blocks = max(1, math.ceil(queries.count() * max(width, 1) * 8 / QUERY_BYTES))
    for block in range(blocks):
        yield queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()


def gathered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """A task's rows in blocks of about ``POINT_BYTES``."""
    rows, held = max(1, POINT_BYTES // (8 * max(width, 1))), []
    for batch in batches:
        for start in range(0, len(batch), rows):
            held.append(batch.slice(start, rows))
            if sum(map(len, held)) >= rows:
                yield pa.Table.from_batches(held)
                held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


class BestLists:
    """The ``k`` highest scores seen for each of ``n`` queries; equal scores go to the smaller id."""

    def __init__(self, n: int, k: int, least: np.ndarray | None = None):
        """``least`` holds scores that the lists' last entries are known to reach elsewhere."""
        self.k = k
        self.ids = np.full((n, k), np.iinfo(np.int64).max)
        self.scores = np.full((n, k), -np.inf)
        self.bar = np.full(n, -np.inf) if least is None else least.copy()

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in scored pairs; each pair may be offered once."""
        good = scores >= self.bar[queries]
        queries, ids, scores = queries[good], ids[good], scores[good]
        if len(queries):
            touched = np.unique(queries)
            queries = np.concatenate([queries, np.repeat(touched, self.k)])
            ids, scores = np.concatenate([ids, self.ids[touched].ravel()]), np.concatenate([scores, self.scores[touched].ravel()])
            order = np.lexsort((ids, -scores, queries))
            starts = np.searchsorted(queries[order], touched)
            best = order[starts[:, None] + np.arange(self.k)]
            self.ids[touched], self.scores[touched] = ids[best], scores[best]
            self.bar[touched] = np.maximum(self.bar[touched], scores[best[:, -1]])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All entries as query row, id and score."""
        row, column = np.nonzero(np.isfinite(self.scores))
        return row, self.ids[row, column], self.scores[row, column]


def ranked(found: DataFrame, queries: list[str], row: str, k: int) -> DataFrame:
    """Number each query's best ``k`` rows by falling ``score``, then by rising ``row``."""
    rank = F.row_number().over(Window.partitionBy(*queries).orderBy(F.desc("score"), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
