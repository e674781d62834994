"""Workbook cells, forecast files, batch upserts, forecast CSVs and procurement helpers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from weekcast.operators import procurement as proc
from weekcast.sources.forecast_csv import read_forecast_csv, write_forecast_csv
from weekcast.sources.submissions import score_submissions
from weekcast.sources.upsert import apply_batches
from weekcast.sources.panel import clean_panel

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2023, 2, 1, tzinfo=UTC)


def cells(spark, rows):
    return spark.createDataFrame(rows, "file_path string, sheet_row int, sheet_col int, cell_text string, uploaded_at timestamp")


def submission_lines(sid, team, series, at, lines):
    return [(sid, team, series, at, i, text) for i, text in enumerate(lines)]


def test_submission_validation_and_scores(spark):
    weeks = [dt.date(2023, 9, 4) + dt.timedelta(days=7 * i) for i in range(29)]
    good = ["week,revenue\r"] + [f"{d:%d.%m.%Y},{100.0 + i}" for i, d in enumerate(weeks)]
    semicolon = ["week;revenue"] + [f"{d:%d.%m.%Y};{100 + i},5" for i, d in enumerate(weeks)]
    missing = good[:-1]
    repeated = good + [good[-1]]
    # Made-up team uploads for the test.
    rows = (
        submission_lines(1, "t1", 7, T0, semicolon)
        + submission_lines(2, "t1", 7, T1, good)
        + submission_lines(3, "t2", 7, T0, missing)
        + submission_lines(4, "t3", 7, T0, repeated)
    )
    lines = spark.createDataFrame(
        rows, "submission_id long, team_code string, series_id long, submitted_at timestamp, line_no int, line string"
    )
    panel = spark.createDataFrame(
        [(7, d, 100.0 + i if i != 3 else 0.0) for i, d in enumerate(weeks[:10])],
        "series_id long, week_start date, sales double",
    )
    out = {r["team_code"]: r for r in score_submissions(lines, panel).collect()}
    assert out["t1"]["submission_id"] == 2 and out["t1"]["status"] == "valid"
    assert out["t1"]["n_scored"] == 10
    assert out["t2"]["status"] == "invalid" and out["t2"]["rsq"] is None
    assert out["t3"]["status"] == "invalid"
    # nine exact forecasts, one zero actual left out of MAPE
    assert out["t1"]["mape"] == 0.0


def deliveries(spark, rows):
    schema = (
        "series_id long, product_id long, region_id long, year double, week_no int, week_start date, sales double, "
        "packs double, distribution double, prescriptions double, illness double, price_index double, tv_grp double, "
        "tv_spend string, tv_reach double, digital_spend double, radio_spend double, search_volume double, "
        "competitor_spend array<double>, loaded_at timestamp"
    )
    full = [
        (s, 1, 1, 2023.0, w, ws, sales, None, None, None, 1.0, None, None, tv, None, 2.0, None, float("nan"), [1.0, None], at)
        for s, w, ws, sales, tv, at in rows
    ]
    return spark.createDataFrame(full, schema)


def delivery_rows():
    d1, d2 = dt.date(2023, 1, 2), dt.date(2023, 1, 9)
    return [
        (1, 1, d1, 10.0, " ", T0),
        (1, 1, d1, 10.0, " ", T0),  # exact repeat
        (1, 1, d1, 12.0, "0.0", T1),  # revision a month later
        (1, 2, d2, float("nan"), "", T0),
        (2, 1, d1, 5.0, "3.5", T1),
    ]


def test_clean_panel_latest_delivery_wins(spark):
    out = {(r["series_id"], r["week_start"]): r for r in clean_panel(deliveries(spark, delivery_rows())).collect()}
    assert len(out) == 3
    r = out[(1, dt.date(2023, 1, 2))]
    assert r["sales"] == 12.0 and r["tv_spend"] == 0.0 and r["search_volume"] is None and r["year"] == 2023
    assert out[(1, dt.date(2023, 1, 9))]["sales"] is None and out[(1, dt.date(2023, 1, 9))]["tv_spend"] is None
    assert out[(2, dt.date(2023, 1, 2))]["tv_spend"] == 3.5


def test_upsert_is_rerunnable(spark, scratch):
    raw = deliveries(spark, delivery_rows())
    root = os.path.join(scratch, "store")
    first = sorted(map(tuple, apply_batches(spark, raw, root).collect()))
    again = sorted(map(tuple, apply_batches(spark, raw, root).collect()))
    assert first == again
    by_key = {(r[0], r[1]): r for r in first}
    key = (1, dt.date(2023, 1, 2))
    assert by_key[key][3] == 12.0  # sales of the later delivery
    assert by_key[key][9] == 2  # versions seen
    assert by_key[key][10] == T0.replace(tzinfo=None) or by_key[key][10].replace(tzinfo=None) == T0.replace(tzinfo=None)


def test_forecast_csv_round_trip(spark, scratch):
    rows = [(1, dt.date(2023, 9, 4) + dt.timedelta(days=7 * h), v) for h, v in enumerate([1.5e7, 0.1 + 0.2, 123456789.125])]
    df = spark.createDataFrame(rows, "series_id long, week_start date, forecast double")
    path = os.path.join(scratch, "csv")
    write_forecast_csv(df, path)
    files = [f for f in os.listdir(os.path.join(path, "series_id=1")) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, "series_id=1", files[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "week,revenue" and text[1].startswith("04.09.2023,") and "E" not in "".join(text)
    back = sorted((r["week"], r["revenue"]) for r in read_forecast_csv(spark, path).collect())
    assert [v for _, v in sorted(back, key=lambda t: dt.datetime.strptime(t[0], "%d.%m.%Y"))] == [r[2] for r in rows]


def test_procurement_helpers(spark):
    rows = [(1, 1, 40, 3, 0, 2.0), (2, 1, 40, 3, 1, 0.0), (3, 2, 40, 5, 1, None), (4, None, 40, 5, 1, 4.0)]
    df = spark.createDataFrame(rows, "order_line_id long, supplier_code int, plant_code int, order_month int, late_flag int, arrival_diff double")
    assert proc.filter_equals(df, {"supplier_code": 1, "plant_code": 40}).count() == 2
    assert proc.filter_equals(df, {}).count() == 4
    counts = {r["order_month"]: r for r in proc.monthly_counts(proc.filter_equals(df, {"supplier_code": 1}), F.col("order_month"), F.col("late_flag")).collect()}
    assert len(counts) == 12 and counts[3]["failures"] == 1 and counts[3]["n_lines"] == 2 and counts[1]["n_lines"] == 0
    stats = {(r["group_value"], r["measure"]): r for r in proc.group_stats(df, "supplier_code", ["arrival_diff"]).collect()}
    assert stats[(1, "arrival_diff")]["median"] == 1.0 and stats[(1, "arrival_diff")]["n"] == 2
    assert stats[(2, "arrival_diff")]["n"] == 0 and stats[(2, "arrival_diff")]["median"] is None
    assert stats[(None, "arrival_diff")]["mean"] == 4.0 and stats[(None, "arrival_diff")]["std"] is None
    feats = proc.pairwise_features(df, [("arrival_diff", "ratio", "order_month"), ("order_month", "ratio", "arrival_diff")]).collect()
    assert feats[1]["order_month_ratio_arrival_diff"] is None  # zero divisor
