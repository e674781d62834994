"""Explanation tables on hand-made attributions."""

import datetime as dt

import pytest

from weekcast.operators.timeline import history_and_forecast
from weekcast.plans import explanation as ex

WEEKS = [dt.date(2023, 1, 2), dt.date(2023, 1, 9)]


@pytest.fixture()
def attributions(spark):
    """Two rows of one series and one of another; the base value is 1, last week's sales 10 and 20."""
    phi = {(1, 0): [0.5, -0.2, 0.0], (1, 1): [-0.1, -0.35, 0.3], (2, 0): [0.0, 0.0, 0.6]}
    rows = [(s, WEEKS[w], f, 7.0, p, 1.0, 10.0 * (w + 1)) for (s, w), values in phi.items() for f, p in zip("abc", values)]
    return spark.createDataFrame(rows, "series_id long, week_start date, feature string, value double, phi double, base_value double, _level double")


def test_drivers_are_ranked_by_mean_absolute_attribution(attributions):
    rows = [(r["rank"], r["feature"], round(r["mean_abs_phi"], 9), round(r["mean_phi"], 9)) for r in ex.summary(attributions).orderBy("rank").collect()]
    assert rows == [(1, "c", 0.3, 0.3), (2, "a", 0.2, round(0.4 / 3, 9)), (3, "b", round(0.55 / 3, 9), round(-0.55 / 3, 9))]
    own = {(r["series_id"], r["rank"]): (r["feature"], r["n_rows"]) for r in ex.per_series_summary(attributions, k=2).collect()}
    assert own == {(1, 1): ("a", 2), (1, 2): ("b", 2), (2, 1): ("c", 1), (2, 2): ("a", 1)}


def test_waterfall_ends_at_the_prediction(attributions):
    steps = ex.waterfall(attributions.where("series_id = 1 and week_start = '2023-01-09'"), top=2).orderBy("step").collect()
    assert [(r["step"], r["feature"]) for r in steps] == [(1, "b"), (2, "c"), (3, "other")]
    assert [r["cumulative"] for r in steps] == pytest.approx([0.65, 0.95, 0.85])


def test_forces_split_up_and_down(attributions):
    rows = {(r["series_id"], r["week_start"]): r for r in ex.forces(attributions).collect()}
    both = rows[1, WEEKS[1]]
    assert (both["top_up"], both["top_down"]) == ("c", "b")
    assert (both["push_up"], both["push_down"], both["prediction"]) == pytest.approx((0.3, -0.45, 0.85))
    one = rows[2, WEEKS[0]]
    assert (one["push_down"], one["top_down"], one["top_up"]) == (0.0, None, "c")


def test_attributions_in_money(attributions):
    rows = {(r["series_id"], r["feature"]): r for r in ex.factor_values(attributions).collect()}
    assert rows[1, "a"]["value_rub"] == pytest.approx(0.5 * 10 - 0.1 * 20)
    assert (rows[1, "a"]["base_rub"], rows[1, "a"]["n_rows"]) == (30.0, 2)


def test_first_row_and_ranked_importances(spark, attributions):
    first = ex.first_rows(attributions.where("feature = 'a'")).collect()
    assert {(r["series_id"], r["week_start"]) for r in first} == {(1, WEEKS[0]), (2, WEEKS[0])}
    importance = spark.createDataFrame([("a", 0.1), ("b", 0.3), ("c", 0.1)], "feature string, importance_mean double")
    assert [(r["rank"], r["feature"]) for r in ex.top_importances(importance, 2).orderBy("rank").collect()] == [(1, "b"), (2, "a")]


def test_association_matrix_is_rounded_half_even_and_ordered(spark):
    pairs = {("a", "a"): 1.0, ("a", "prediction"): 0.0625, ("b", "prediction"): None, ("prediction", "prediction"): 1.0, ("c", "prediction"): 0.0615}
    rows = ex.ranked_matrix(spark.createDataFrame([(*k, v) for k, v in pairs.items()], "col_a string, col_b string, phik double"))
    against = {r["col_a"]: (r["row_rank"], r["phik_3"]) for r in rows.where("col_b = 'prediction'").collect()}
    assert against == {"a": (1, 0.062), "c": (2, 0.062), "prediction": (3, 1.0), "b": (4, None)}


def test_timeline_joins_history_and_forecast(spark):
    history = spark.createDataFrame([(1, WEEKS[1], 5.0), (1, WEEKS[0], 4.0), (2, WEEKS[0], 9.0)], "series_id long, week_start date, sales double")
    ahead = spark.createDataFrame([(1, 2, dt.date(2023, 1, 23), 7.0), (1, 1, dt.date(2023, 1, 16), 6.0)], "series_id long, horizon int, week_start date, forecast double")
    rows = history_and_forecast(history, ahead, "sales").orderBy("step").collect()
    assert [(r["series_id"], r["step"], r["kind"], r["value"]) for r in rows] == [(1, 0, "history", 4.0), (1, 1, "history", 5.0), (1, 2, "forecast", 6.0), (1, 3, "forecast", 7.0)]
