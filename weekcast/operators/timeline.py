"""Chart tables: recent history, combined timelines and advertising markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AD_OFFSET = 36
AD_PERIOD = 52
HISTORY_ROWS = 80


def recent_history(panel: DataFrame, y: str = "sales", n: int | None = HISTORY_ROWS,
                   keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """The last ``n`` observed values per series (all when ``n`` is None).

    rank_from_end is 1 for the latest week. A per-series rank limit is planned
    as a window group limit, so only the kept rows are sorted in full.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("week_start").desc())
    obs = panel.filter(F.col(y).isNotNull()).select(*keys, "week_start", y)
    ranked = obs.withColumn("rank_from_end", F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col("rank_from_end") <= n)
    return ranked


def observed_index(panel: DataFrame, y: str, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Observed rows of ``y`` numbered 0, 1, 2 ... by week within each series."""
    w = Window.partitionBy(*keys).orderBy("week_start")
    obs = panel.filter(F.col(y).isNotNull()).select(*keys, "week_start", y)
    return obs.withColumn("observed_index", (F.row_number().over(w) - 1).cast("int"))


def is_ad_marker(index: F.Column, offset: int = AD_OFFSET, period: int = AD_PERIOD) -> F.Column:
    """A timing rule: row ``offset`` of the observed history and every ``period`` after."""
    return (index >= offset) & (F.pmod(index - offset, F.lit(period)) == 0)


def ad_timing_markers(panel: DataFrame, y: str = "illness", keys: Sequence[str] = ("series_id",),
                      offset: int = AD_OFFSET, period: int = AD_PERIOD) -> DataFrame:
    idx = observed_index(panel, y, keys)
    return idx.filter(is_ad_marker(F.col("observed_index"), offset, period)).select(
        *keys, "week_start", "observed_index", y
    )


def history_and_forecast(history: DataFrame, forecast: DataFrame, y: str,
                         keys: Sequence[str] = ("series_id",), markers: bool = False) -> DataFrame:
    """History rows (in week order) then forecast rows (in horizon order) on one axis.

    ``history`` has keys, week_start and ``y``; ``forecast`` has keys, horizon,
    week_start and forecast. Only series with a forecast appear.
    """
    hist = history.select(*keys, "week_start", F.col(y).alias("value"), F.lit(None).cast("int").alias("horizon"))
    both = hist.unionByName(forecast.select(*keys, "week_start", F.col("forecast").alias("value"), F.col("horizon").cast("int")))
    series = Window.partitionBy(*keys)
    observed = F.col("horizon").isNull()
    before = F.row_number().over(series.orderBy(F.col("horizon").asc_nulls_first(), "week_start")) - 1
    n_observed = F.count(F.when(observed, 1)).over(series)
    out = both.select(
        *keys,
        "week_start",
        "value",
        F.when(observed, before).otherwise(n_observed + F.col("horizon") - 1).cast("int").alias("step"),
        F.when(observed, "history").otherwise("forecast").alias("kind"),
        F.max("horizon").over(series).alias("_last"),
    ).filter(F.col("_last").isNotNull())
    cols = [*keys, "step", "kind", "week_start", "value"]
    if markers:
        out = out.withColumn("marker", (F.col("kind") == "history") & is_ad_marker(F.col("step")))
        cols.append("marker")
    return out.select(*cols)
