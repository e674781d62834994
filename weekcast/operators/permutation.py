"""Permutation importance without a global sort.

Each (feature, repeat) needs its own random permutation of a column over all
rows. Rows are hashed into buckets of bounded size, one shuffle places every
bucket in one partition, and within a bucket the rows are ordered by a seeded
hash of (feature, repeat, row key); each row then takes the value of the next
row in that order, cyclically. A row therefore receives the value of a
uniformly chosen other row of its bucket, and buckets are random samples of
the table, so the expected fall in R-squared equals that of a full shuffle
while no task ever holds more than a bucket.

All 15 x 5 permutations reuse the single bucket shuffle: the window over
(bucket, feature, repeat) is satisfied by the bucket partitioning.
Partial sums are folded in a fixed order, so reruns give identical output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.trees import Ensemble, ensemble_expr, sql_name

BUCKET_ROWS = 1_000


def r2_parts(a: Column, p: Column) -> list[Column]:
    """Sums from which R-squared = 1 - sse / (sum_a2 - sum_a^2 / n)."""
    err = a - p
    return [
        F.sum(err * err).alias("_sse"),
        F.sum(a).alias("_sa"),
        F.sum(a * a).alias("_saa"),
        F.count(a).alias("_n"),
    ]


def r2_from_parts() -> Column:
    sst = F.col("_saa") - F.col("_sa") * F.col("_sa") / F.col("_n")
    return F.lit(1.0) - F.try_divide(F.col("_sse"), sst)


def permutation_importance(rows: DataFrame, ens: Ensemble, features: Sequence[str], label: str,
                           keys: Sequence[str], repeats: int = 5, seed: int = 42,
                           bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Mean and population std of the R-squared drop per feature over ``repeats``."""
    features = list(features)
    base = rows.select(*keys, label, *features)
    full = base.agg(*r2_parts(F.col(label), ensemble_expr(ens))).select(r2_from_parts().alias("r2_full"))

    used = sorted(ens.split_features() & set(features))
    n_rows = base.count()
    # The buckets follow from the data alone, so every cluster permutes alike.
    n_buckets = max(1, math.ceil(n_rows / bucket_rows))
    key_cols = [F.col(k) for k in keys]
    bucketed = base.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(n_buckets)))
    bucketed = bucketed.repartition("_bucket")

    if not used:
        return full.select(
            F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"), "r2_full",
            F.lit(0.0).alias("importance_mean"), F.lit(0.0).alias("importance_std"),
        )
    # One seeded order per repeat; each feature of a repeat is permuted by the
    # same cyclic shift of that order. Features are scored one at a time, so each
    # still sees a uniformly random cyclic permutation, and only `repeats` sorts
    # of the table are needed instead of one per feature and repeat.
    repeated = bucketed.withColumn("_p0", ensemble_expr(ens)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat")
    )
    repeated = repeated.withColumn("_order", F.xxhash64(F.lit(seed), F.col("repeat"), *key_cols))
    w = Window.partitionBy("_bucket", "repeat").orderBy("_order", *keys)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*[F.col(f).alias(f) for f in used])
    nxt = F.coalesce(F.lead(values, 1).over(w), F.first(values).over(whole))
    shifted = repeated.withColumn("_next", nxt)
    permuted = shifted.select("*", F.explode(F.array(*[F.lit(f) for f in used])).alias("feature"))

    def value_of(f: str) -> str:
        return f"CASE WHEN feature = '{f}' THEN _next.{sql_name(f)} ELSE {sql_name(f)} END" if f in used else sql_name(f)

    scored = permuted.withColumn("_p", ensemble_expr(ens, value_of))
    # Sums are taken per bucket first (each bucket sits in one task and is read
    # in a fixed order), then folded across buckets in bucket order, so reruns
    # add the same numbers in the same order and reproduce results exactly.
    a, p, p0 = F.col(label), F.col("_p"), F.col("_p0")
    per_bucket = scored.groupBy("feature", "repeat", "_bucket").agg(
        F.sum((a - p) * (a - p)).alias("sse"),
        F.sum((a - p0) * (a - p0)).alias("sse0"),
        F.sum(a).alias("sa"),
        F.sum(a * a).alias("saa"),
        F.count(a).alias("n"),
    )
    parts = per_bucket.groupBy("feature", "repeat").agg(
        F.sort_array(F.collect_list(F.struct("_bucket", "sse", "sse0", "sa", "saa", "n"))).alias("_parts")
    )

    def fold(field: str):
        return F.aggregate("_parts", F.lit(0.0), lambda acc, x: acc + x[field].cast("double"))

    totals = parts.select(
        "feature", "repeat", *[fold(c).alias(c) for c in ("sse", "sse0", "sa", "saa", "n")]
    )
    sst = F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), sst)
    r2_full_col = F.lit(1.0) - F.try_divide(F.col("sse0"), sst)
    drops = totals.select("feature", (r2_full_col - r2).alias("drop"))
    stats = drops.groupBy("feature").agg(
        F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std")
    )
    # Every (feature, repeat) group folds the same rows in the same order, so the
    # unpermuted R-squared of any group is the table's, reproducibly.
    exact_full = totals.filter((F.col("feature") == used[0]) & (F.col("repeat") == 1)).select(
        r2_full_col.alias("r2_full")
    )
    listed = exact_full.select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"), "r2_full")
    return listed.join(stats, "feature", "left").select(
        "feature",
        "r2_full",
        F.coalesce("importance_mean", F.lit(0.0)).alias("importance_mean"),
        F.coalesce("importance_std", F.lit(0.0)).alias("importance_std"),
    )
