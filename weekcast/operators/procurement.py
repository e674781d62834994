"""Purchase-order line helpers: equality filters, recipe features, group statistics.

These work on any flat fact table; the defaults name the procurement columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.exprs import ratio

# Helper sums that recipes and statistics use as operands.
HELPER_SUMS = {
    "sum_approvals": ("approvals_1", "approvals_2", "approvals_3"),
    "sum_months": ("order_month", "delivery_start_month", "third_month"),
    "sum_handlers": ("handlers_7", "handlers_15", "handlers_30"),
    "sum_date_changes": ("date_changes_7", "date_changes_15", "date_changes_30"),
}

# Pairwise recipes (left operand, operation, right operand) in ascending order of
# their published score; the six whose operands have no known formula are omitted.
RECIPES = [
    ("sum_approvals", "multiply", "arrival_diff"),
    ("sum_months", "multiply", "arrival_diff"),
    ("arrival_diff", "ratio", "delivery_start_month"),
    ("delivery_start_month", "ratio", "arrival_diff"),
    ("arrival_diff", "multiply", "approvals_2"),
    ("sum_handlers", "multiply", "arrival_diff"),
    ("sum_months", "ratio", "arrival_diff"),
    ("arrival_diff", "ratio", "sum_months"),
    ("arrival_diff", "multiply", "approval_cycles"),
    ("arrival_diff", "ratio", "sum_handlers"),
    ("arrival_diff", "multiply", "handlers_7"),
    ("arrival_diff", "ratio", "line_count"),
    ("line_count", "ratio", "arrival_diff"),
    ("duration_days", "diff", "days_to_delivery"),
    ("sum_handlers", "ratio", "arrival_diff"),
    ("arrival_diff", "multiply", "quantity"),
    ("arrival_diff", "ratio", "handlers_30"),
    ("handlers_30", "ratio", "arrival_diff"),
    ("arrival_diff", "ratio", "handlers_7"),
    ("order_month", "ratio", "arrival_diff"),
    ("handlers_7", "ratio", "arrival_diff"),
    ("arrival_diff", "ratio", "duration_days"),
    ("duration_days", "ratio", "arrival_diff"),
    ("arrival_diff", "ratio", "quantity"),
    ("quantity", "ratio", "arrival_diff"),
    ("arrival_diff", "multiply", "duration_days"),
    ("arrival_diff", "ratio", "handlers_15"),
    ("handlers_15", "ratio", "arrival_diff"),
    ("gap_days_5_6", "diff", "arrival_diff"),
    ("arrival_diff", "multiply", "handlers_15"),
    ("arrival_diff", "multiply", "handlers_30"),
    ("arrival_diff", "sum", "gap_days_6_7"),
    ("approval_cycles", "ratio", "arrival_diff"),
    ("arrival_diff", "ratio", "approval_cycles"),
]

COUNT_MEASURES = [
    "handlers_7", "handlers_15", "handlers_30", "approvals_1", "approvals_2", "approvals_3",
    "date_changes_7", "date_changes_15", "date_changes_30", "release_cancellations",
    "paper_date_changes", "delivery_date_changes", "approval_cycles", "changes_after_approval",
]
GAP_MEASURES = [f"gap_days_{i}_{i + 1}" for i in range(8)]
STAT_MEASURES = COUNT_MEASURES + GAP_MEASURES + ["arrival_diff", "sum_handlers", "sum_months",
                                                 "sum_approvals", "sum_date_changes"]


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its typed value (NULL never matches)."""
    cond = F.lit(True)
    for name, value in conditions.items():
        if name not in df.columns:
            raise KeyError(f"no column {name!r}")
        cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return df.filter(cond)


def with_helper_sums(df: DataFrame) -> DataFrame:
    sums = {}
    for name, parts in HELPER_SUMS.items():
        if all(p in df.columns for p in parts):
            total = F.col(parts[0]).cast("double")
            for p in parts[1:]:
                total = total + F.col(p).cast("double")
            sums[name] = total
    return df.withColumns(sums)


def recipe_column(a: str, op: str, b: str) -> Column:
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    if op == "ratio":
        return ratio(x, y)
    if op == "multiply":
        return x * y
    if op == "diff":
        return x - y
    if op == "sum":
        return x + y
    raise ValueError(f"unknown operation {op!r}")


def pairwise_features(df: DataFrame, recipes: Sequence[tuple[str, str, str]] = RECIPES,
                      keep: Sequence[str] = ("order_line_id",)) -> DataFrame:
    """``keep`` columns plus one ``{a}_{op}_{b}`` column per recipe, in one projection."""
    base = with_helper_sums(df)
    return base.select(*keep, *[recipe_column(a, op, b).alias(f"{a}_{op}_{b}") for a, op, b in recipes])


def monthly_counts(df: DataFrame, month: Column, flag: Column, names=("order_month", "failures", "n_lines"),
                   months: int = 12) -> DataFrame:
    """Sum of ``flag`` and row count per month 1..months, absent months as zeros."""
    m_name, f_name, n_name = names
    counts = df.groupBy(month.alias(m_name)).agg(
        F.sum(flag).alias(f_name), F.count(F.lit(1)).alias(n_name)
    )
    calendar = df.sparkSession.range(1, months + 1).select(F.col("id").cast("int").alias(m_name))
    return calendar.join(counts, m_name, "left").select(
        m_name,
        F.coalesce(F.col(f_name), F.lit(0)).cast("long").alias(f_name),
        F.coalesce(F.col(n_name), F.lit(0)).cast("long").alias(n_name),
    )


def unpivot_measures(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """(group_value, measure, x) for every row and measure; NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])
    return with_helper_sums(df).select(F.col(by).alias("group_value"), F.inline(pairs)).filter(F.col("x").isNotNull())


def exact_median(long: DataFrame, keys: Sequence[str], x: str = "x", accuracy: int = 10_000) -> DataFrame:
    """Exact median per group without bringing any whole group into one task.

    Equal values are counted before they move, so a value that fills half a group is
    one row. A mergeable quantile sketch brackets the middle ranks in a narrow band,
    four times as wide as the sketch can err; counts are accumulated inside it only.
    """
    keys = list(keys)
    eps = 4.0 / accuracy
    bounds = long.groupBy(*keys).agg(
        F.count(x).alias("_n"),
        F.percentile_approx(x, F.array(F.lit(0.5 - eps), F.lit(0.5 + eps)), accuracy).alias("_q"),
    )
    counts = long.groupBy(*keys, x).agg(F.count(F.lit(1)).alias("_c"))
    tagged = counts.join(bounds, keys)
    low, high = F.col("_q")[0], F.col("_q")[1]
    # Everything below the band counts as one row, so that ranks inside it are right.
    place = F.when(F.col(x) >= low, F.col(x))
    folded = tagged.filter(F.col(x) <= high).groupBy(*keys, "_n", place.alias("_x")).agg(F.sum("_c").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_x").asc_nulls_first()))
    ranked = folded.withColumn("_to", upto)

    def holds(rank: F.Column) -> F.Column:
        return ((F.col("_to") - F.col("_c") < rank) & (rank <= F.col("_to"))).cast("int")

    middle = holds(F.floor((F.col("_n") + 1) / 2)) + holds(F.floor(F.col("_n") / 2) + 1)
    mids = ranked.withColumn("_w", middle).filter("_w > 0")
    return mids.groupBy(*keys).agg((F.sum(F.col("_x") * F.col("_w")) / 2).alias("median"))


def group_stats(df: DataFrame, by: str, measures: Sequence[str] = STAT_MEASURES, approx: bool = False,
                accuracy: int = 1000) -> DataFrame:
    """n, median, sample std, min, max and mean per (group value, measure).

    NULL group values form their own group. ``approx`` uses a quantile sketch for
    the median, whose rank error is at most n / accuracy.
    """
    # NULL group values form their own group; joins use a non-NULL stand-in key
    # (the value or 0) plus a NULL flag so that the NULL group matches itself.
    long = unpivot_measures(df, by, measures)
    long = long.withColumns({"_gv": F.coalesce(F.col("group_value"), F.lit(0)), "_gnull": F.col("group_value").isNull()})
    keys = ["_gv", "_gnull", "measure"]
    stats = long.groupBy(*keys).agg(
        F.count("x").alias("n"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        *([F.percentile_approx("x", F.lit(0.5), accuracy).alias("median")] if approx else []),
    )
    if not approx:
        stats = stats.join(exact_median(long, keys), keys, "left")
    # Groups where a measure is never present still get a row with n = 0.
    present = df.select(F.col(by).alias("_g")).distinct().select(
        F.coalesce(F.col("_g"), F.lit(0)).alias("_gv"), F.col("_g").isNull().alias("_gnull")
    )
    listed = present.select("_gv", "_gnull", F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    out = listed.join(stats, keys, "left")
    return out.select(
        F.when(~F.col("_gnull"), F.col("_gv")).alias("group_value"),
        "measure",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("median").cast("double"),
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
        F.col("mean").cast("double"),
    )
