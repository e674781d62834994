"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: Sequence[str], x: str, shares: dict[str, float],
                    accuracy: int = 10_000) -> DataFrame:
    """``n`` and one column per entry of ``shares`` for every group with a non-null ``x``.

    The quantile q of n sorted values, numbered from 0, lies at position q (n - 1), on a line between
    its neighbours. A mergeable sketch brackets the two ranks; equal values, and all values on either
    side of the bracket, are counted as one row before they move, so no task holds a whole group.
    """
    keys = list(keys)
    rows = rows.where(F.col(x).isNotNull())
    margin = 4.0 / accuracy
    edges = [F.lit(min(1.0, max(0.0, q + side * margin))) for q in shares.values() for side in (-1, 1)]
    bounds = rows.groupBy(*keys).agg(F.count(x).alias("_n"), F.percentile_approx(x, F.array(*edges), accuracy).alias("_edges"))
    counts = rows.groupBy(*keys, F.col(x).alias("_x")).agg(F.count("*").alias("_c")).join(bounds, keys)
    each = [
        F.struct(F.lit(name).alias("_name"), (F.lit(q) * (F.col("_n") - 1)).alias("_at"), F.get("_edges", F.lit(2 * i)).alias("_low"), F.get("_edges", F.lit(2 * i + 1)).alias("_high"))
        for i, (name, q) in enumerate(shares.items())
    ]
    near = counts.select(*keys, "_n", "_x", "_c", F.inline(F.array(*each)))
    side = F.when(F.col("_x") < F.col("_low"), -1).when(F.col("_x") > F.col("_high"), 1).otherwise(0)
    inside = F.when(side == 0, F.col("_x"))
    folded = near.groupBy(*keys, "_n", "_name", "_at", side.alias("_side"), inside.alias("_in")).agg(
        F.sum("_c").alias("_c"), F.min("_x").alias("_least"), F.max("_x").alias("_most")
    )
    order = Window.partitionBy(*keys, "_name").orderBy("_side", "_in")
    placed = folded.withColumn("_to", F.sum("_c").over(order)).withColumn("_from", F.col("_to") - F.col("_c"))

    def value(rank):
        """The value at ``rank``, numbered from 0; a folded side knows those next to the bracket."""
        here = (F.col("_from") <= rank) & (rank < F.col("_to"))
        return F.max(F.when(here, F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least"))))

    first = F.floor("_at")
    part = F.first(F.col("_at") - first)
    found = placed.groupBy(*keys, "_n", "_name").agg(
        (value(first) * (1 - part) + value(F.least(first + 1, F.col("_n") - 1)) * part).alias("_q")
    )
    return found.groupBy(*keys, F.col("_n").alias("n")).agg(*[F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name) for name in shares])
