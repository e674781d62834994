"""Deliveries, uploads and revisions that arrive late, empty or damaged; all rows are made up here."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.test_ingest import T0, UTC, deliveries, submission_lines
from weekcast.operators.boxcox import boxcox_lambda
from weekcast.sources.forecast_csv import plain_decimal
from weekcast.sources.submissions import score_submissions
from weekcast.sources.upsert import apply_batches

WEEK = dt.date(2023, 1, 2)


def test_upsert_takes_late_rows_and_new_months(spark, scratch):
    mid, march = dt.datetime(2023, 1, 20, tzinfo=UTC), dt.datetime(2023, 3, 1, tzinfo=UTC)
    first = [(1, 1, WEEK, 10.0, " ", T0), (1, 1, WEEK, 11.0, " ", mid)]
    later = [*first, (2, 1, WEEK, 5.0, " ", mid), (1, 1, WEEK, 12.0, " ", march), (3, 1, WEEK, 7.0, " ", march)]
    root = os.path.join(scratch, "store")
    one = apply_batches(spark, deliveries(spark, first), root).collect()
    assert [(r["sales"], r["versions"]) for r in one] == [(11.0, 2)]
    assert apply_batches(spark, deliveries(spark, later), root).filter("first_loaded_at < loaded_at").count() == 1
    rows = {r["series_id"]: (r["sales"], r["versions"]) for r in apply_batches(spark, deliveries(spark, later), root).collect()}
    assert rows == {1: (12.0, 3), 2: (5.0, 1), 3: (7.0, 1)}


def test_damaged_submissions_leave_others_scored(spark):
    weeks = [dt.date(2023, 9, 4) + dt.timedelta(days=7 * i) for i in range(29)]
    good = ["week,revenue"] + [f"{d:%d.%m.%Y},{100.0 + i}" for i, d in enumerate(weeks)]
    rows = submission_lines(1, "fine", 7, T0, good)
    rows += submission_lines(2, "date", 7, T0, [*good[:-1], "31.02.2023,5"])
    rows += submission_lines(3, "returns", 7, T0, ["week,revenue\r\r", *good[1:]])
    kind = "submission_id long, team_code string, series_id long, submitted_at timestamp, line_no int, line string"
    panel = spark.createDataFrame([(7, d, 100.0 + i) for i, d in enumerate(weeks)], "series_id long, week_start date, sales double")
    found = {r["team_code"]: r["status"] for r in score_submissions(spark.createDataFrame(rows, kind), panel).collect()}
    assert found == {"fine": "valid", "date": "invalid", "returns": "invalid"}


def test_plain_decimals_parse_back(spark):
    values = [1.2345678901234567e-4, 1e-20, 1.5e22, -2.5e9, 12345678.9, 1.7976931348623157e308, 5e-324, 0.0, 3.25, 1e7]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal(F.col("v"))).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)


def test_box_cox_of_a_nearly_constant_series(spark):
    values = [1000.0, 1000.1, 1000.2, 1000.2, 999.9, 1000.0, 1000.0, 1001.0]
    found = boxcox_lambda(spark.createDataFrame([(1, v) for v in values], "k int, x double"), ["k"], "x").first()["lambda"]

    def likelihood(lam):
        scaled = [v / 1000 for v in values]
        z = [math.expm1(lam * math.log(s)) / lam for s in scaled]
        mean = sum(z) / len(z)
        return (lam - 1) * sum(map(math.log, scaled)) - len(z) / 2 * math.log(sum((a - mean) ** 2 for a in z) / len(z))

    best = max((likelihood(lam), lam) for lam in range(-20000, 20000, 7) if lam)
    assert abs(best[1]) > 400 and likelihood(found) == pytest.approx(best[0], abs=1e-3)
