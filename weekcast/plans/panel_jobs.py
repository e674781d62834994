"""Panel jobs: cleaning, per-feature tables, anchors, profiles and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import features as feat
from weekcast.operators import seasonal, series
from weekcast.operators.anchor import anchors
from weekcast.plans.common import output_dir, panel, raw_panel, stage
from weekcast.sources.panel import delivery_quality


def clean_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the deliveries, store the panel as a table and return the stored rows."""
    path = output_dir(spark, "clean_weekly_panel") + "/panel"
    return stage(panel(spark, data_dir), path)


def validate_panel_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series quality report; untrustworthy rows go to a quarantine table."""
    report, quarantine = delivery_quality(raw_panel(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(output_dir(spark, "validate_panel_deliveries") + "/quarantine")
    return report


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = seasonal.seasonal_profile(panel(spark, data_dir), ("sales", "illness"))
    return prof.select(
        "series_id",
        F.col("week_no").cast("int"),
        "sales_sum",
        F.col("sales_count").cast("long"),
        "illness_sum",
        F.col("illness_count").cast("long"),
        F.try_divide(F.col("sales_sum"), F.col("sales_count")).alias("sales_mean"),
    )


def seasonal_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-years mean sales of the next 29 week numbers, raw and over last week's sales."""
    p = panel(spark, data_dir)
    w = series.series_window()
    rows = p.select("series_id", "week_start", "week_no", series.lag("sales", 1, w).alias("_lag"))
    rows = rows.join(seasonal.profile_maps(p, ["sales"]), "series_id", "left")
    offsets = F.array(
        *[
            F.struct(
                F.lit(i).alias("offset"),
                (F.col("week_no") + i).alias("target_week"),
                seasonal.profile_mean("sales", F.col("week_no") + i).alias("mean_week"),
            )
            for i in range(feat.SALES_SEASONAL_OFFSETS)
        ]
    )
    long = rows.select("series_id", "week_start", "_lag", F.inline(offsets))
    return long.select(
        "series_id",
        "week_start",
        F.col("offset").cast("int"),
        F.col("target_week").cast("int"),
        "mean_week",
        F.try_divide(F.col("mean_week"), F.col("_lag")).alias("mean_week_norm"),
    )


def loo_seasonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    w = series.series_window()
    rows = p.select("series_id", "week_start", "week_no", "illness", series.lag("illness", 1, w).alias("_lag"))
    rows = rows.join(seasonal.profile_maps(p, ["illness"]), "series_id", "left")
    loo = seasonal.loo_mean("illness")
    return rows.select(
        "series_id",
        "week_start",
        "week_no",
        loo.alias("loo_mean"),
        seasonal.loo_mean("illness", fill_missing=True).alias("loo_mean_filled"),
        F.try_divide(loo, F.col("_lag")).alias("loo_mean_norm"),
    )


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    long = series.horizon_targets_long(panel(spark, data_dir), "sales", series.SALES_HORIZONS)
    return long.select("series_id", "week_start", F.col("horizon").cast("int"), "target_week_start", "target")


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = [
        ("wordstat_mean_5", "search_volume", 5),
        ("wordstat_mean_10", "search_volume", 10),
        ("wordstat_mean_15", "search_volume", 15),
        ("tv_mean_5", "tv_spend", 5),
        ("tv_mean_15", "tv_spend", 15),
        ("digital_mean_5", "digital_spend", 5),
        ("digital_mean_15", "digital_spend", 15),
    ]
    return series.trailing_means(panel(spark, data_dir), specs)


def stepped_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series.series_window()
    return panel(spark, data_dir).select(
        "series_id",
        "week_start",
        *[series.stepped_ratio("sales", i, w).alias(f"month_diff_{i}") for i in series.STEP_LAGS],
    )


def long_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series.series_window()
    return panel(spark, data_dir).select(
        "series_id",
        "week_start",
        *[series.long_ratio("sales", i, w).alias(f"sales_big_diff_{i}") for i in series.LONG_LAGS],
        *[series.long_ratio("illness", i, w).alias(f"illness_big_diff_{i}") for i in series.LONG_LAGS],
    )


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """29 targets and 68 features for every clean panel row."""
    return feat.sales_features(panel(spark, data_dir))


def illness_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.illness_features(panel(spark, data_dir))


def explain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.explain_features(panel(spark, data_dir)).select(
        "series_id", "week_start", "growth", *feat.EXPLAIN_FEATURES
    )


def last_observed_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchors(panel(spark, data_dir), "sales")


def forecast_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor level and the scoring row's features (a stand-in row where none follows)."""
    from weekcast.operators.forecast import scoring_table

    def columns(w):
        first, second = feat.sales_feature_columns(w, ["series_id"], shift=1)
        nxt = F.lead("week_start", 1).over(w)
        first = {
            "_week": first["_week"],
            "_last": first["_last"],
            "feature_illnesses": first["feature_illnesses"],
            "scoring_week": F.coalesce(nxt, F.date_add(F.col("week_start"), 7)),
            "stand_in": nxt.isNull(),
        }
        return [first, {"scoring_week_no": F.col("_week"), "feature_mean_week_norm_0": second["feature_mean_week_norm_0"]}]

    p = seasonal.with_profile_arrays(panel(spark, data_dir), "sales")
    return scoring_table(p, "sales", columns, ["series_id"]).select(
        "series_id", "anchor_week", "anchor_sales", "scoring_week", "scoring_week_no", "stand_in",
        "feature_mean_week_norm_0", "feature_illnesses",
    )


def first_complete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    e = feat.explain_features(panel(spark, data_dir))
    first = e.groupBy("series_id").agg(
        F.min_by(F.struct("week_start", "growth", "feature_week"), F.col("week_start")).alias("r")
    )
    return first.select("series_id", "r.week_start", "r.growth", "r.feature_week")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, input tables registered as views under their names).
# Each states what the job of the same name returns and is compared with it
# in the tests.

_DOUBLES = ("sales", "packs", "distribution", "prescriptions", "illness", "price_index", "tv_grp", "tv_reach",
            "digital_spend", "radio_spend", "search_volume")

CLEAN_PANEL_CTE = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY series_id, week_start ORDER BY loaded_at DESC) AS rn "
    "FROM weekly_panel), "
    "P AS (SELECT series_id, product_id, region_id, CAST(year AS INTEGER) AS year, "
    "CAST(CASE WHEN week_no = 53 THEN 52 ELSE week_no END AS INTEGER) AS week_no, week_start, "
    + ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES
    )
    + ", CASE WHEN tv_spend = ' ' THEN 0.0 WHEN isnan(TRY_CAST(tv_spend AS DOUBLE)) THEN NULL "
    "ELSE TRY_CAST(tv_spend AS DOUBLE) END AS tv_spend, competitor_spend, loaded_at FROM ranked WHERE rn = 1)"
)

CLEAN_WEEKLY_PANEL_SQL = (
    "WITH " + CLEAN_PANEL_CTE + " SELECT series_id, product_id, region_id, year, week_no, week_start, sales, packs, "
    "distribution, prescriptions, illness, price_index, tv_grp, tv_spend, tv_reach, digital_spend, radio_spend, "
    "search_volume, competitor_spend, loaded_at FROM P"
)

SEASONAL_PROFILE_SQL = (
    "WITH " + CLEAN_PANEL_CTE + " SELECT series_id, week_no, COALESCE(SUM(sales), 0.0) AS sales_sum, "
    "COUNT(sales) AS sales_count, COALESCE(SUM(illness), 0.0) AS illness_sum, COUNT(illness) AS illness_count, "
    "SUM(sales) / NULLIF(COUNT(sales), 0) AS sales_mean FROM P GROUP BY series_id, week_no"
)

_NUMBERED = (
    ", N AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY week_start) AS rn FROM P)"
)

HORIZON_TARGETS_SQL = (
    "WITH " + CLEAN_PANEL_CTE + _NUMBERED + ", H AS (SELECT range AS h FROM range(1, 30)) "
    "SELECT n.series_id, n.week_start, CAST(H.h AS INTEGER) AS horizon, f.week_start AS target_week_start, "
    "f.sales / NULLIF(b.sales, 0) AS target FROM N n CROSS JOIN H "
    "LEFT JOIN N f ON f.series_id = n.series_id AND f.rn = n.rn + H.h - 1 "
    "LEFT JOIN N b ON b.series_id = n.series_id AND b.rn = n.rn - 1"
)


def _trailing(c: str, n: int) -> str:
    frame = f"OVER (PARTITION BY series_id ORDER BY week_start ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN COUNT({c}) {frame} = {n} THEN AVG({c}) {frame} END"


TRAILING_MEANS_SQL = (
    "WITH " + CLEAN_PANEL_CTE + " SELECT series_id, week_start, "
    + ", ".join(
        f"{_trailing(c, n)} AS {name}"
        for name, c, n in [
            ("wordstat_mean_5", "search_volume", 5), ("wordstat_mean_10", "search_volume", 10),
            ("wordstat_mean_15", "search_volume", 15), ("tv_mean_5", "tv_spend", 5), ("tv_mean_15", "tv_spend", 15),
            ("digital_mean_5", "digital_spend", 5), ("digital_mean_15", "digital_spend", 15),
        ]
    )
    + " FROM P"
)


def _lag(c: str, k: int) -> str:
    return f"LAG({c}, {k}) OVER (PARTITION BY series_id ORDER BY week_start)"


def _ratio(a: str, b: str) -> str:
    return f"({a}) / NULLIF({b}, 0)"


STEPPED_RATIOS_SQL = (
    "WITH " + CLEAN_PANEL_CTE + " SELECT series_id, week_start, "
    + ", ".join(f"{_ratio(_lag('sales', i), _lag('sales', i + 4))} AS month_diff_{i}" for i in (1, 5, 9, 13))
    + " FROM P"
)

LONG_RATIOS_SQL = (
    "WITH " + CLEAN_PANEL_CTE + " SELECT series_id, week_start, "
    + ", ".join(f"{_ratio(_lag('sales', 1), _lag('sales', i))} AS sales_big_diff_{i}" for i in (7, 13, 20))
    + ", "
    + ", ".join(f"{_ratio(_lag('illness', 1), _lag('illness', i))} AS illness_big_diff_{i}" for i in (7, 13, 20))
    + " FROM P"
)

LOO_SEASONAL_MEAN_SQL = (
    "WITH " + CLEAN_PANEL_CTE + ", S AS (SELECT *, SUM(illness) OVER (PARTITION BY series_id, week_no) AS s, "
    "COUNT(illness) OVER (PARTITION BY series_id, week_no) AS c, " + _lag("illness", 1) + " AS prev FROM P), "
    "L AS (SELECT *, CASE WHEN illness IS NOT NULL THEN (COALESCE(s, 0.0) - illness) / NULLIF(c - 1, 0) END AS loo "
    "FROM S) SELECT series_id, week_start, week_no, loo AS loo_mean, "
    "CASE WHEN illness IS NULL THEN COALESCE(s, 0.0) / NULLIF(c, 0) ELSE loo END AS loo_mean_filled, "
    "loo / NULLIF(prev, 0) AS loo_mean_norm FROM L"
)

LAST_OBSERVED_ANCHOR_SQL = (
    "WITH " + CLEAN_PANEL_CTE + ", M AS (SELECT series_id, week_start, sales, " + _lag("sales", 1) + " AS prev, "
    "LEAD(week_start, 1) OVER (PARTITION BY series_id ORDER BY week_start) AS next_week FROM P), "
    "A AS (SELECT series_id, MAX(CASE WHEN sales IS NOT NULL AND prev IS NOT NULL THEN week_start END) AS aw "
    "FROM M GROUP BY series_id) "
    "SELECT a.series_id, a.aw AS anchor_week, m.sales AS anchor_sales, m.prev AS prev_sales, "
    "CASE WHEN a.aw IS NULL THEN NULL ELSE COALESCE(m.next_week, CAST(a.aw + INTERVAL 7 DAY AS DATE)) END "
    "AS scoring_week, CASE WHEN a.aw IS NULL THEN NULL ELSE m.next_week IS NOT NULL END AS has_next_row "
    "FROM A a LEFT JOIN M m ON m.series_id = a.series_id AND m.week_start = a.aw"
)

RECENT_HISTORY_SQL = (
    "WITH " + CLEAN_PANEL_CTE + ", R AS (SELECT series_id, week_start, sales, row_number() OVER "
    "(PARTITION BY series_id ORDER BY week_start DESC) AS rank_from_end FROM P WHERE sales IS NOT NULL) "
    "SELECT series_id, week_start, sales, CAST(rank_from_end AS INTEGER) AS rank_from_end FROM R "
    "WHERE rank_from_end <= 80"
)

AD_TIMING_MARKERS_SQL = (
    "WITH " + CLEAN_PANEL_CTE + ", O AS (SELECT series_id, week_start, illness, row_number() OVER "
    "(PARTITION BY series_id ORDER BY week_start) - 1 AS n FROM P WHERE illness IS NOT NULL) "
    "SELECT series_id, week_start, CAST(n AS INTEGER) AS observed_index, illness FROM O "
    "WHERE n >= 36 AND (n - 36) % 52 = 0"
)
