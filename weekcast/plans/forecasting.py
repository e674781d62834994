"""Forecast jobs: bank scoring, closed-form slice, backtests and accuracy roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import forecast as fc
from weekcast.operators import timeline
from weekcast.operators.series import ILLNESS_HORIZONS, SALES_HORIZONS
from weekcast.operators.trees import Ensemble, model_name
from weekcast.plans.common import DEFAULT_CUTOFF, bank, output_dir, panel, stage
from weekcast.session import materialize
from weekcast.sources.forecast_csv import read_forecast_csv, write_forecast_csv
from weekcast.sources.tables import read_table

SALES_MODELS = [model_name("sales", h) for h in range(1, SALES_HORIZONS + 1)]
ILLNESS_MODELS = [model_name("illness", h) for h in range(1, ILLNESS_HORIZONS + 1)]


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """29 weekly revenue forecasts per series from the given sales bank."""
    return fc.forecast_sales(panel(spark, data_dir), bank(spark, data_dir, SALES_MODELS)).select(
        *fc.FORECAST_COLUMNS
    )


def forecast_illness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_illness(panel(spark, data_dir), bank(spark, data_dir, ILLNESS_MODELS)).select(
        *fc.FORECAST_COLUMNS
    )


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel's columns for forecasts, written once for jobs that read them several times."""
    columns = ("series_id", "product_id", "week_start", "week_no", "sales", "illness", "search_volume")
    return materialize(panel(spark, data_dir).select(*columns), "panel")


def closed_form_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.closed_form_forecast(stored_panel(spark, data_dir))


def backtest(p: DataFrame, models: dict[str, Ensemble], cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Forecasts made as of ``cutoff`` paired with the actual sales of their weeks."""
    f = fc.forecast_sales(fc.mask_after(p, cutoff), models)
    actual = p.select("series_id", "week_start", F.col("sales").alias("actual"))
    return f.join(actual, ["series_id", "week_start"], "left").select(
        "series_id", "horizon", "week_start", "forecast", "actual"
    )


def cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(stored_panel(spark, data_dir), bank(spark, data_dir, SALES_MODELS))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    bt = cutoff_backtest(spark, data_dir)
    m = bt.groupBy("series_id").agg(*fc.accuracy(F.col("actual"), F.col("forecast")))
    return fc.with_score(m).select(
        "series_id",
        F.col("n_pairs").cast("long"),
        F.col("n_zero_actual").cast("long"),
        "rsq",
        "rsq_corr",
        "mape",
        "score",
    )


def accuracy_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy pooled per product (the product of each series' latest row)."""
    p = stored_panel(spark, data_dir)
    bt = backtest(p, bank(spark, data_dir, SALES_MODELS))
    latest_product = p.groupBy("series_id").agg(F.max_by("product_id", "week_start").alias("product_id"))
    products = read_table(spark, data_dir, "products").select("product_id", "product_code")
    rows = bt.join(latest_product, "series_id").join(products, "product_id", "left")
    both = F.col("actual").isNotNull() & F.col("forecast").isNotNull()
    m = rows.groupBy("product_id", "product_code").agg(
        F.countDistinct(F.when(both, F.col("series_id"))).alias("n_series"),
        *fc.accuracy(F.col("actual"), F.col("forecast")),
    )
    return fc.with_score(m).select(
        "product_id",
        "product_code",
        F.col("n_series").cast("long"),
        F.col("n_pairs").cast("long"),
        F.col("n_zero_actual").cast("long"),
        "rsq",
        "rsq_corr",
        "mape",
        "score",
    )


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    bt = cutoff_backtest(spark, data_dir)
    m = bt.groupBy("horizon").agg(*fc.accuracy(F.col("actual"), F.col("forecast")))
    return fc.with_score(m).select(
        F.col("horizon").cast("int"),
        F.col("n_pairs").cast("long"),
        F.col("n_zero_actual").cast("long"),
        "rsq",
        "mape",
        "score",
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.recent_history(panel(spark, data_dir)).select(
        "series_id", "week_start", "sales", F.col("rank_from_end").cast("int")
    )


def sales_timeline(p: DataFrame, forecast: DataFrame) -> DataFrame:
    hist = timeline.recent_history(p).select("series_id", "week_start", "sales")
    return timeline.history_and_forecast(hist, forecast, "sales")


def illness_timeline(p: DataFrame, forecast: DataFrame) -> DataFrame:
    hist = p.filter(F.col("illness").isNotNull()).select("series_id", "week_start", "illness")
    return timeline.history_and_forecast(hist, forecast, "illness", markers=True)


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return sales_timeline(p, fc.forecast_sales(p, bank(spark, data_dir, SALES_MODELS)))


def illness_history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return illness_timeline(p, fc.forecast_illness(p, bank(spark, data_dir, ILLNESS_MODELS)))


def ad_timing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.ad_timing_markers(panel(spark, data_dir))


def write_forecast_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one week,revenue file per series and return the files read back."""
    path = output_dir(spark, "write_forecast_csv") + "/forecasts"
    write_forecast_csv(forecast_sales(spark, data_dir), path)
    return read_forecast_csv(spark, path)


def sales_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, feature, score and publish: panel table, CSV files and timeline table."""
    out = output_dir(spark, "sales_forecast_run")
    p = stage(panel(spark, data_dir), out + "/panel")
    f = stage(fc.forecast_sales(p, bank(spark, data_dir, SALES_MODELS)), out + "/forecast")
    write_forecast_csv(f, out + "/csv")
    sales_timeline(p, f).write.mode("overwrite").parquet(out + "/timeline")
    return f.select("series_id", "horizon", "week", F.col("forecast").alias("revenue"))


def illness_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, feature, score; publish the illness timeline and the advertising markers."""
    out = output_dir(spark, "illness_forecast_run")
    p = stage(panel(spark, data_dir), out + "/panel")
    f = stage(fc.forecast_illness(p, bank(spark, data_dir, ILLNESS_MODELS)), out + "/forecast")
    illness_timeline(p, f).write.mode("overwrite").parquet(out + "/timeline")
    timeline.ad_timing_markers(p).write.mode("overwrite").parquet(out + "/markers")
    return f.select("series_id", "horizon", "week_start", "forecast")
