"""Positional window operators over one series.

Rows of a series are ordered by ``week_start``; lags and leads count rows, not
calendar weeks, so a skipped week shifts them (gaps are not filled). Every
operator here uses the same window specification, so Catalyst evaluates all of
them in one Window node after a single shuffle by series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekcast.functions.exprs import ratio

SALES_HORIZONS = 29
ILLNESS_HORIZONS = 28
STEP_LAGS = (1, 5, 9, 13)
STEP_SPAN = 4
LONG_LAGS = (7, 13, 20)


def series_window(keys: Sequence[str] = ("series_id",), order: str = "week_start") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def lag(c: str, n: int, w: WindowSpec) -> Column:
    return F.lag(c, n).over(w)


def lead(c: str, n: int, w: WindowSpec) -> Column:
    return F.lead(c, n).over(w) if n > 0 else F.col(c)


def last_observable_week(y: str = "sales", keys: Sequence[str] = ("series_id",)) -> Column:
    """The last week of a row's series whose value and the one before are both present: its anchor."""
    w = series_window(keys)
    observable = F.col(y).isNotNull() & F.lag(y, 1).over(w).isNotNull()
    return F.max(F.when(observable, F.col("week_start"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def horizon_target(y: str, h: int, w: WindowSpec) -> Column:
    """y[t+h-1] / y[t-1]; horizon 1 is the row itself."""
    return ratio(lead(y, h - 1, w), lag(y, 1, w))


def horizon_target_columns(y: str, horizons: int, w: WindowSpec) -> dict[str, Column]:
    return {f"target_{h}": horizon_target(y, h, w) for h in range(1, horizons + 1)}


def trailing_mean(x: str, n: int, w: WindowSpec) -> Column:
    """Mean of x over the previous n rows, NULL unless all n are present."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def stepped_ratio(y: str, i: int, w: WindowSpec, span: int = STEP_SPAN) -> Column:
    """y[t-i] / y[t-i-span]."""
    return ratio(lag(y, i, w), lag(y, i + span, w))


def long_ratio(y: str, i: int, w: WindowSpec) -> Column:
    """y[t-1] / y[t-i]: a change over i - 1 rows seen before the row."""
    return ratio(lag(y, 1, w), lag(y, i, w))


def growth_ratio(y: str, w: WindowSpec) -> Column:
    """y[t] / y[t-1]."""
    return ratio(F.col(y), lag(y, 1, w))


def horizon_targets_long(panel: DataFrame, y: str = "sales", horizons: int = SALES_HORIZONS,
                         keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Long-form targets: one row per panel row and horizon, NULL targets kept."""
    w = series_window(keys)
    wide = panel.select(
        *keys,
        "week_start",
        F.array(
            *[
                F.struct(
                    F.lit(h).alias("horizon"),
                    lead("week_start", h - 1, w).alias("target_week_start"),
                    horizon_target(y, h, w).alias("target"),
                )
                for h in range(1, horizons + 1)
            ]
        ).alias("_t"),
    )
    return wide.select(*keys, "week_start", F.inline("_t"))


def trailing_means(panel: DataFrame, specs: Iterable[tuple[str, str, int]],
                   keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Trailing means ``(name, column, n)`` per panel row."""
    w = series_window(keys)
    return panel.select(*keys, "week_start", *[trailing_mean(c, n, w).alias(name) for name, c, n in specs])
