"""Forecast anchors and scoring rows.

The anchor of a series is its last row whose one-step growth is observable:
the measure and the previous row's measure are both present (zero counts as
present). Every horizon model scores the row after the anchor; when a series
has no such row, a stand-in row one week later with empty measures is added
before features are built, so that its lag features see the anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.exprs import fold_week_53
from weekcast.operators.series import lag, series_window


def anchors(panel: DataFrame, y: str = "sales", keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """One row per series: anchor week and level, previous level, scoring week.

    Columns: keys, anchor_week, anchor_sales, prev_sales, scoring_week,
    has_next_row (the measure-specific names use ``sales`` for any ``y``).
    """
    w = series_window(keys)
    marked = panel.select(
        *keys,
        "week_start",
        F.col(y).alias("_y"),
        lag(y, 1, w).alias("_prev"),
        F.lead("week_start", 1).over(w).alias("_next_week"),
    )
    observable = F.col("_y").isNotNull() & F.col("_prev").isNotNull()
    best = F.max_by(
        F.struct("week_start", "_y", "_prev", "_next_week"),
        F.when(observable, F.col("week_start")),
    )
    agg = marked.groupBy(*keys).agg(best.alias("_a"), F.max(F.when(observable, F.col("week_start"))).alias("_w"))
    a = F.col("_a")
    has_anchor = F.col("_w").isNotNull()
    return agg.select(
        *keys,
        F.when(has_anchor, a["week_start"]).alias("anchor_week"),
        F.when(has_anchor, a["_y"]).alias("anchor_sales"),
        F.when(has_anchor, a["_prev"]).alias("prev_sales"),
        F.when(has_anchor, F.coalesce(a["_next_week"], F.date_add(a["week_start"], 7))).alias("scoring_week"),
        F.when(has_anchor, a["_next_week"].isNotNull()).alias("has_next_row"),
    )


def with_stand_in_rows(panel: DataFrame, anchor_table: DataFrame,
                       keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """The panel plus one empty row at anchor + 7 days for series lacking a next row.

    Columns other than keys, week_start and week_no are NULL on stand-in rows;
    a ``stand_in`` flag marks them.
    """
    missing = anchor_table.filter(F.col("anchor_week").isNotNull() & ~F.col("has_next_row"))
    week = F.col("scoring_week")
    stand_in = missing.select(
        *keys,
        week.alias("week_start"),
        fold_week_53(F.weekofyear(week)).alias("week_no"),
    )
    for f in panel.schema.fields:
        if f.name not in stand_in.columns:
            stand_in = stand_in.withColumn(f.name, F.lit(None).cast(f.dataType))
    base = panel.withColumn("stand_in", F.lit(False))
    return base.unionByName(stand_in.select(*panel.columns).withColumn("stand_in", F.lit(True)))


def scoring_rows(features: DataFrame, anchor_table: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Feature rows at each series' scoring week, with the anchor attached."""
    a = anchor_table.filter(F.col("anchor_week").isNotNull()).select(
        *keys, "anchor_week", "anchor_sales", "scoring_week"
    )
    return features.join(a, list(keys), "inner").filter(F.col("week_start") == F.col("scoring_week"))
