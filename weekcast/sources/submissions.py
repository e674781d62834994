"""Uploaded forecast files: keep each team's latest, validate the format, score it.

A file is valid when, after removing one trailing carriage return per line,
line 0 is exactly ``week,revenue`` and the other lines are exactly the forecast
weeks, once each, as ``dd.MM.yyyy,number`` with a '.' decimal point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.forecast import accuracy

HEADER = "week,revenue"
FIRST_FORECAST_WEEK = "2023-09-04"
FORECAST_WEEKS = 29
LINE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4},[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def forecast_weeks(first: str = FIRST_FORECAST_WEEK, count: int = FORECAST_WEEKS) -> F.Column:
    start = F.lit(first).cast("date")
    return F.sequence(start, F.date_add(start, 7 * (count - 1)), F.expr("INTERVAL 7 DAYS"))


def latest_submissions(lines: DataFrame) -> DataFrame:
    """Per (team, series) the submission with the greatest submitted_at, then id."""
    heads = lines.select("submission_id", "team_code", "series_id", "submitted_at").distinct()
    return heads.groupBy("team_code", "series_id").agg(
        F.max_by(F.struct("submission_id", "submitted_at"), F.struct("submitted_at", "submission_id")).alias("s")
    ).select("team_code", "series_id", "s.submission_id", "s.submitted_at")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed and data lines split into week and revenue."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    good = text.rlike(LINE_PATTERN)
    parts = F.split(text, ",", 2)
    return lines.select(
        "submission_id",
        "line_no",
        text.alias("text"),
        good.alias("well_formed"),
        F.when(good, F.try_to_timestamp(parts[0], F.lit("dd.MM.yyyy")).cast("date")).alias("week_start"),
        F.when(good, parts[1].try_cast("double")).alias("revenue"),
    )


def validate(lines: DataFrame, first: str = FIRST_FORECAST_WEEK, count: int = FORECAST_WEEKS) -> DataFrame:
    """Per submission: status 'valid' or 'invalid'."""
    p = parsed_lines(lines)
    weeks = forecast_weeks(first, count)
    data = F.col("line_no") >= 1
    in_calendar = F.coalesce(F.array_contains(weeks, F.col("week_start")), F.lit(False))
    agg = p.groupBy("submission_id").agg(
        F.max(F.when((F.col("line_no") == 0) & (F.col("text") == HEADER), 1).otherwise(0)).alias("_header"),
        F.count(F.when(F.col("line_no") == 0, 1)).alias("_headers"),
        F.count(F.when(data, 1)).alias("_lines"),
        F.count(F.when(data & F.col("well_formed") & in_calendar, 1)).alias("_good"),
        F.countDistinct(F.when(data & F.col("well_formed") & in_calendar, F.col("week_start"))).alias("_weeks"),
    )
    ok = (
        (F.col("_header") == 1)
        & (F.col("_headers") == 1)
        & (F.col("_lines") == count)
        & (F.col("_good") == count)
        & (F.col("_weeks") == count)
    )
    return agg.select("submission_id", F.when(ok, "valid").otherwise("invalid").alias("status"))


def score_submissions(lines: DataFrame, panel: DataFrame, first: str = FIRST_FORECAST_WEEK,
                      count: int = FORECAST_WEEKS) -> DataFrame:
    """Each team's latest file per series, validated and scored against the panel."""
    latest = latest_submissions(lines)
    mine = lines.join(latest.select("submission_id"), "submission_id", "left_semi")
    status = validate(mine, first, count)
    values = parsed_lines(mine).filter((F.col("line_no") >= 1) & F.col("well_formed"))
    subs = latest.join(status, "submission_id")
    valid_values = values.join(subs.filter(F.col("status") == "valid").select("submission_id", "series_id"),
                               "submission_id")
    actual = panel.select("series_id", "week_start", F.col("sales").alias("actual"))
    paired = valid_values.join(actual, ["series_id", "week_start"], "left").filter(F.col("actual").isNotNull())
    metrics = paired.groupBy("submission_id").agg(*accuracy(F.col("actual"), F.col("revenue")))
    out = subs.join(metrics, "submission_id", "left")
    enough = (F.col("status") == "valid") & (F.coalesce(F.col("n_pairs"), F.lit(0)) >= 2)
    score = (F.col("rsq") + F.lit(1.0) - F.col("mape")) / 2
    return out.select(
        "team_code",
        "series_id",
        "submission_id",
        "submitted_at",
        "status",
        F.when(F.col("status") == "valid", F.coalesce(F.col("n_pairs"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_scored"),
        F.when(enough, F.col("rsq")).alias("rsq"),
        F.when(enough, F.col("rsq_corr")).alias("rsq_corr"),
        F.when(enough, F.col("mape")).alias("mape"),
        F.when(enough, score).alias("score"),
    )
