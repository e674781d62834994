"""Seasonal profiles: sums and counts by week number across all years.

A profile has at most 52 entries per series, so it is carried as one map per
series and joined back once; offsets then become map lookups instead of one
join per offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.exprs import ratio

WEEKS_PER_YEAR = 52


def seasonal_profile(panel: DataFrame, measures: Sequence[str] = ("sales", "illness"),
                     keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Sum (0 when all NULL) and non-NULL count of each measure by week number."""
    aggs = []
    for m in measures:
        aggs.append(F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_sum"))
        aggs.append(F.count(m).alias(f"{m}_count"))
    return panel.groupBy(*keys, "week_no").agg(*aggs)


def profile_maps(panel: DataFrame, measures: Sequence[str] = ("sales", "illness"),
                 keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """One row per series: ``{measure}_profile`` maps week_no -> struct(sum, count)."""
    prof = seasonal_profile(panel, measures, keys)
    aggs = [
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("week_no"),
                    F.struct(F.col(f"{m}_sum").alias("s"), F.col(f"{m}_count").alias("c")),
                )
            )
        ).alias(f"{m}_profile")
        for m in measures
    ]
    return prof.groupBy(*keys).agg(*aggs)


def with_profiles(panel: DataFrame, measures: Sequence[str] = ("sales", "illness"),
                  keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Attach the per-series profile maps to every panel row (one join on the key)."""
    return panel.join(profile_maps(panel, measures, keys), list(keys), "left")


def profile_entry(measure: str, week: Column) -> Column:
    """The (sum, count) struct of ``week`` in the attached profile, NULL if absent."""
    return F.try_element_at(F.col(f"{measure}_profile"), week)


def profile_mean(measure: str, week: Column, wrap: bool = False) -> Column:
    """All-years mean of ``measure`` at ``week``; NULL past week 52 unless wrapped."""
    if wrap:
        week = F.pmod(week - 1, F.lit(WEEKS_PER_YEAR)) + 1
    e = profile_entry(measure, week)
    mean = ratio(e["s"], e["c"])
    return mean if wrap else F.when(week <= WEEKS_PER_YEAR, mean)


def loo_mean(measure: str, fill_missing: bool = False) -> Column:
    """Leave-one-out mean of the row's week number: (S - x) / (C - 1).

    NULL when x is NULL, unless ``fill_missing``: then S / C is used for such rows.
    """
    e = profile_entry(measure, F.col("week_no"))
    x = F.col(measure)
    loo = F.when(x.isNotNull(), ratio(e["s"] - x, e["c"] - 1))
    if fill_missing:
        return F.when(x.isNull(), ratio(e["s"], e["c"])).otherwise(loo)
    return loo


def profile_arrays(measure: str, keys: Sequence[str] = ("series_id",)) -> tuple[Column, Column]:
    """Per-series sums and non-NULL counts of ``measure`` for weeks 1..52 as arrays.

    Built from unbounded window aggregates over the series, so they are computed
    in the same shuffle as the lag features instead of a separate aggregation and
    join. They also share the order of those features: rows are sorted while they
    are narrow, before each carries 104 profile values.
    """
    from pyspark.sql import Window

    whole = Window.partitionBy(*keys).orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    week = F.col("week_no")
    sums = F.array(*[F.sum(F.when(week == k, F.col(measure))).over(whole) for k in range(1, WEEKS_PER_YEAR + 1)])
    counts = F.array(*[F.count(F.when(week == k, F.col(measure))).over(whole) for k in range(1, WEEKS_PER_YEAR + 1)])
    return sums, counts


def with_profile_arrays(df: DataFrame, measure: str, keys: Sequence[str] = ("series_id",),
                        mode: str = "window") -> DataFrame:
    """Adds ``_sum_<measure>`` and ``_count_<measure>`` profile arrays to every row.

    ``mode="join"`` aggregates the profile per series with a code-generated hash
    aggregate and joins it back on the series key (both sides share the series
    partitioning, so the join adds no shuffle of the panel rows, though the
    profile branch reads its few columns separately). ``mode="window"`` computes
    it as unbounded window aggregates in the same pass as the lag features.
    """
    if mode == "window":
        sums, counts = profile_arrays(measure, keys)
        return df.withColumns({f"_sum_{measure}": sums, f"_count_{measure}": counts})
    week = F.col("week_no")
    prof = df.groupBy(*keys).agg(
        F.array(*[F.sum(F.when(week == k, F.col(measure))) for k in range(1, WEEKS_PER_YEAR + 1)]).alias(
            f"_sum_{measure}"
        ),
        F.array(*[F.count(F.when(week == k, F.col(measure))) for k in range(1, WEEKS_PER_YEAR + 1)]).alias(
            f"_count_{measure}"
        ),
    )
    return df.join(prof, list(keys), "left")


def array_entry(values: Column, week: Column) -> Column:
    """Entry ``week`` (1..52) of a profile array, NULL outside that range."""
    return F.when((week >= 1) & (week <= WEEKS_PER_YEAR), F.try_element_at(values, week.cast("int")))


def array_mean(sums: Column, counts: Column, week: Column, wrap: bool = False) -> Column:
    """All-years mean at ``week``; NULL past week 52 unless wrapped, or when never observed."""
    if wrap:
        week = F.pmod(week - 1, F.lit(WEEKS_PER_YEAR)) + 1
    return ratio(array_entry(sums, week), array_entry(counts, week))
