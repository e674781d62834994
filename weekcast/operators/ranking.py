"""Ranks and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import ensure_checkpoint_dir, materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, partition: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Rank rows 1.. by ``order`` within ``partition`` and keep the first ``k``.

    Without a partition this is meant for small aggregated tables (one row per
    feature, say), never for row-level data.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k) if k is not None else ranked


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "_rank") -> DataFrame:
    """0-based position of every row in a total order, computed in parallel.

    The rows are range-partitioned and sorted; each row gets an increasing id
    whose upper bits name its partition. Only the per-partition row counts (one
    number per partition) reach the driver, to turn them into offsets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_df.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["_p"]):
        offsets[r["_p"]] = running
        running += r["_n"]
    offset_map = F.create_map(*[F.lit(v) for kv in offsets.items() for v in kv]) if offsets else F.create_map()
    local = F.col("_mid") - F.shiftleft(part, 33)
    return sorted_df.withColumn(name, F.element_at(offset_map, part) + local).drop("_mid")


def equal_groups(rank: Column, n: int, groups: int) -> Column:
    """Group of a 0-based rank when n rows are cut into ``groups`` consecutive groups.

    Sizes differ by at most one and earlier groups are the larger ones.
    """
    q, rem = divmod(n, groups)
    big = rem * (q + 1)
    if q == 0:
        return rank.cast("int")
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(
        F.lit(rem) + F.floor((rank - big) / q)
    ).cast("int")
