"""A hand-computed series: week 53, a calendar gap, a zero and a future row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from weekcast.operators import forecast as fc
from weekcast.operators import series
from weekcast.operators.anchor import anchors
from weekcast.operators.trees import Ensemble, Node, Tree
from weekcast.sources.panel import type_delivery

ROWS = [
    # week_start, raw week, sales, illness
    (dt.date(2020, 12, 14), 51, 100.0, 10.0),
    (dt.date(2020, 12, 21), 52, 200.0, 20.0),
    (dt.date(2020, 12, 28), 53, 400.0, 60.0),
    (dt.date(2021, 1, 4), 1, 0.0, 40.0),
    (dt.date(2021, 12, 20), 51, 50.0, 30.0),
    (dt.date(2021, 12, 27), 52, 150.0, 10.0),
    (dt.date(2022, 1, 3), 1, None, None),
]


@pytest.fixture()
def panel(spark):
    rows = [(1, ws, w, s, i, 1.0, " ", 1.0, 2019.0) for ws, w, s, i in ROWS]
    df = spark.createDataFrame(
        rows,
        "series_id long, week_start date, week_no int, sales double, illness double, search_volume double, "
        "tv_spend string, digital_spend double, year double",
    )
    return type_delivery(df)


def column(df, name):
    return [r[name] for r in df.orderBy("week_start").collect()]


def test_week_53_folds_to_52(panel):
    assert column(panel, "week_no") == [51, 52, 52, 1, 51, 52, 1]
    assert column(panel, "tv_spend") == [0.0] * 7


def test_trailing_mean_needs_every_value(panel):
    w = series.series_window()
    out = panel.select("week_start", series.trailing_mean("sales", 2, w).alias("m"))
    assert column(out, "m") == [None, None, 150.0, 300.0, 200.0, 25.0, 100.0]


def test_anchor_and_scoring_week(panel):
    a = anchors(panel).collect()[0]
    assert a["anchor_week"] == dt.date(2021, 12, 27)
    assert a["anchor_sales"] == 150.0 and a["prev_sales"] == 50.0
    assert a["scoring_week"] == dt.date(2022, 1, 3) and a["has_next_row"]


def constant(name, value):
    return Ensemble(name, [Tree(0, 1.0, {0: Node(None, None, None, None, value, 1.0)})])


def test_direct_forecast_does_not_compound(panel):
    bank = {"sales_h01": constant("sales_h01", 1.5), "sales_h02": constant("sales_h02", 2.0)}
    out = fc.forecast_sales(panel, bank, horizons=2).orderBy("horizon").collect()
    assert [r["forecast"] for r in out] == [225.0, 300.0]
    assert [r["week_start"] for r in out] == [dt.date(2022, 1, 3), dt.date(2022, 1, 10)]
    assert [r["week"] for r in out] == ["03.01.2022", "10.01.2022"]


def test_stand_in_row_when_no_future_row(panel):
    observed = panel.filter(F.col("sales").isNotNull())
    bank = {"sales_h01": constant("sales_h01", 1.0)}
    out = fc.forecast_sales(observed, bank, horizons=1).collect()
    assert out[0]["week_start"] == dt.date(2022, 1, 3) and out[0]["forecast"] == 150.0
