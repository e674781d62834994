"""Forecast files in the submission format: a ``week,revenue`` CSV per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.exprs import format_week


def plain_decimal(c: F.Column) -> F.Column:
    """A double as decimal text with '.', never in exponent form.

    The shortest text that parses back to the same double is kept; if it has an
    exponent, its decimal point is moved by that many places.
    """
    text = c.cast("string")
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.concat(F.regexp_extract(text, r"([0-9])\.", 1), F.regexp_replace(F.regexp_extract(text, r"\.([0-9]+)E", 1), "0+$", ""))
    power = F.regexp_extract(text, "E(-?[0-9]+)", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def write_forecast_csv(forecast: DataFrame, path: str, keys=("series_id",)) -> None:
    """One UTF-8 file per series under ``path/series_id=<id>/``.

    Rows are grouped by series in one shuffle and sorted by week within each
    task, so every series folder receives exactly one ordered file.
    """
    out = forecast.select(
        *keys, "week_start", format_week("week_start").alias("week"), plain_decimal(F.col("forecast")).alias("revenue")
    )
    (
        out.repartition(*keys)
        .sortWithinPartitions(*keys, "week_start")
        .drop("week_start")
        .write.mode("overwrite")
        .partitionBy(*keys)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .csv(path)
    )


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: one row per (series_id, week) with revenue as double."""
    df = spark.read.option("header", True).schema("week string, revenue string, series_id bigint").csv(path)
    return df.select(F.col("series_id").cast("long"), "week", F.col("revenue").cast("double").alias("revenue"))
