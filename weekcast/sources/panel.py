"""Weekly deliveries: cleaning, quality checks and batch upserts.

Raw ``weekly_panel`` rows are deliveries: the same (series_id, week_start) can
arrive several times, later ``loaded_at`` revising earlier values, and some rows
are exact repeats. The clean panel keeps one typed row per series and week.

Scale: the raw table is hash-partitioned by ``series_id`` once. Every later
window, seasonal aggregate and join in the feature pipeline is keyed by
``series_id`` and reuses that partitioning, so the whole flow shuffles the panel
once. A series holds at most one row per calendar week after cleaning, so no
single key can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.exprs import DECIMAL_PATTERN, fold_week_53, nan_to_null

KEY = ("series_id", "week_start")

DOUBLE_MEASURES = (
    "sales",
    "packs",
    "distribution",
    "prescriptions",
    "illness",
    "price_index",
    "tv_grp",
    "tv_reach",
    "digital_spend",
    "radio_spend",
    "search_volume",
)

CLEAN_COLUMNS = (
    "series_id",
    "product_id",
    "region_id",
    "year",
    "week_no",
    "week_start",
    "sales",
    "packs",
    "distribution",
    "prescriptions",
    "illness",
    "price_index",
    "tv_grp",
    "tv_spend",
    "tv_reach",
    "digital_spend",
    "radio_spend",
    "search_volume",
    "competitor_spend",
    "loaded_at",
)


# The columns that streamed and compacted panels keep.
PANEL_STREAM_COLUMNS = ("series_id", "week_start", "year", "week_no", "sales", "illness", "tv_spend",
                        "digital_spend", "search_volume", "loaded_at")


def partition_by_series(df: DataFrame, key: str = "series_id") -> DataFrame:
    """Hash-partition rows by series so that per-series work never reshuffles."""
    return df.repartition(key)


def latest_delivery(raw: DataFrame, key=KEY, version: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``version``.

    Rows equal in key and version are identical copies, so any one of them may
    win. The window sorts by (key, version desc); that order also serves the
    per-series windows that follow, so no second sort is planned.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return raw.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_stored(rows: DataFrame) -> DataFrame:
    """One row per key of appended deliveries: the latest, the one stored first among equals."""
    w = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc(), "_epoch")
    return rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def type_delivery(df: DataFrame) -> DataFrame:
    """Typed columns: int year, week 53 folded to 52, tv_spend parsed, NaN as NULL."""
    cols = {
        "year": F.col("year").cast("int"),
        "week_no": fold_week_53("week_no"),
        "tv_spend": nan_to_null(blank_to_zero_text("tv_spend")),
    }
    for m in DOUBLE_MEASURES:
        if m in df.columns:
            cols[m] = nan_to_null(m)
    return df.withColumns(cols)


def blank_to_zero_text(c: str) -> F.Column:
    """tv_spend text: one space is 0.0, numeric text its value, else NULL."""
    col = F.col(c)
    return F.when(col == " ", F.lit(0.0)).otherwise(col.try_cast("double"))


def clean_panel(raw: DataFrame) -> DataFrame:
    """The clean panel: latest delivery per (series_id, week_start), typed.

    Future rows with NULL sales are kept; nothing is filled or trimmed.
    """
    latest = latest_delivery(partition_by_series(raw))
    return type_delivery(latest).select(*CLEAN_COLUMNS)


def write_table(df: DataFrame, path: str, partition_cols=()) -> None:
    """Write ``df`` as Parquet, replacing what is at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


# ---------------------------------------------------------------------------
# Data quality report


def is_iso_monday_week(week_start: F.Column, week_no: F.Column, year: F.Column) -> F.Column:
    """True when the date is a Monday and week/year equal its ISO week and ISO year."""
    monday = F.dayofweek(week_start) == 2
    iso_year = F.extract(F.lit("YEAROFWEEK"), week_start)
    return monday & (week_no == F.weekofyear(week_start)) & (year == iso_year.cast("double"))


def delivery_quality(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-series quality report and the quarantined rows with their reason.

    Report columns count raw rows, exact repeats, distinct weeks, revised weeks,
    calendar gaps, rows with an inconsistent week and rows with unreadable TV
    spend text. Quarantine holds every raw row failing the week or TV checks.
    """
    doubles = [f.name for f in raw.schema.fields if f.dataType.typeName() == "double"]
    bad_week = ~F.coalesce(is_iso_monday_week(F.col("week_start"), F.col("week_no"), F.col("year")), F.lit(False))
    tv = F.col("tv_spend")
    bad_tv = tv.isNotNull() & (tv != "") & (tv != " ") & ~tv.rlike(DECIMAL_PATTERN)
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    flagged = partition_by_series(raw).withColumns(
        {"_bad_week": bad_week, "_bad_tv": bad_tv, "_nan": any_nan}
    )

    # Exact repeats: rows beyond the first among identical rows.
    distinct_rows = flagged.select(*raw.columns).distinct().groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_distinct")
    )
    per_week = flagged.groupBy("series_id", "week_start").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("loaded_at").alias("_versions"),
        F.sum(F.col("_bad_week").cast("long")).alias("_bw"),
        F.sum(F.col("_bad_tv").cast("long")).alias("_bt"),
        F.sum(F.col("_nan").cast("long")).alias("_nn"),
    )
    series_w = Window.partitionBy("series_id")
    per_week = per_week.withColumns(
        {"_first": F.min("week_start").over(series_w), "_last": F.max("week_start").over(series_w)}
    )
    inside_monday = (
        (F.dayofweek("week_start") == 2)
        & (F.col("week_start") > F.col("_first"))
        & (F.col("week_start") < F.col("_last"))
    )
    per_series = per_week.groupBy("series_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.when(F.col("_versions") > 1, 1).otherwise(0)).alias("n_revised"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum(F.when(inside_monday, 1).otherwise(0)).alias("_present"),
        F.sum("_bw").alias("n_bad_week"),
        F.sum("_bt").alias("n_bad_tv_text"),
        F.sum("_nn").alias("n_nan"),
    )
    # Mondays strictly between the first and the last week_start.
    first_monday = F.next_day(F.col("_first"), "Mon")
    inner_mondays = F.when(first_monday >= F.col("_last"), F.lit(0)).otherwise(
        F.floor((F.datediff(F.col("_last"), first_monday) - 1) / 7) + 1
    )
    report = per_series.join(distinct_rows, "series_id", "left").select(
        "series_id",
        F.col("n_rows").cast("long"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_repeats"),
        F.col("n_keys").cast("long"),
        F.col("n_revised").cast("long"),
        (inner_mondays - F.col("_present")).cast("long").alias("n_gaps"),
        F.col("n_bad_week").cast("long"),
        F.col("n_bad_tv_text").cast("long"),
        F.col("n_nan").cast("long"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("_bad_week"), F.lit("bad_week")),
        F.when(F.col("_bad_tv"), F.lit("bad_tv_text")),
    )
    quarantine = (
        flagged.filter(F.col("_bad_week") | F.col("_bad_tv"))
        .withColumn("reason", reason)
        .drop("_bad_week", "_bad_tv", "_nan")
    )
    return report, quarantine
