"""Planning jobs on hand-made series."""

import datetime as dt

import pytest
from weekcast.operators.trees import Ensemble, Node, Tree, model_name
from weekcast.plans.outlook import explain_next, outlook, trial, trial_scores

START = dt.date(2022, 1, 3)
SCHEMA = (
    "series_id long, product_id long, region_id long, week_start date, week_no int, sales double, illness double, "
    "tv_spend double, digital_spend double, search_volume double"
)


def week(k):
    return START + dt.timedelta(days=7 * k)


def series(number, sales, product=1, region=1, future=0):
    """One row per week, the last ``future`` of them without measures."""
    rows = []
    for k in range(len(sales) + future):
        known = k < len(sales)
        measure = (lambda x: float(x) if known else None)
        rows.append((number, product, region, week(k), min(week(k).isocalendar()[1], 52), measure(sales[k]) if known else None, measure(k), float(k), 1.0, measure(3 * k)))
    return rows


@pytest.fixture()
def panel(spark):
    return spark.createDataFrame(series(1, [100 + k for k in range(40)], future=2) + series(2, [7.0 + k % 5 for k in range(30)]) + series(3, [5]), SCHEMA)


def growth_model():
    """Half the growth hangs on last week's illness, half on nothing."""
    nodes = {0: Node("feature_illnesses", 20.0, 1, 2, None, 10.0), 1: Node(None, None, None, None, 0.5, 4.0), 2: Node(None, None, None, None, 1.5, 6.0)}
    return Ensemble("growth", [Tree(0, 1.0, {0: Node(None, None, None, None, 1.0, 10.0)}), Tree(1, 0.5, nodes)])


def test_next_week_is_explained_in_growth_and_money(panel):
    short = panel.where("series_id = 1 or week_start >= '2022-07-04'")
    rows = {(r["series_id"], r["feature"]): r for r in explain_next(short, growth_model()).collect()}
    assert len(rows) == 30
    illness = rows[1, "feature_illnesses"]
    assert (illness["value"], illness["filled"], illness["prediction"]) == (39.0, False, 1.75)
    assert illness["base_value"] == pytest.approx(1.55) and illness["phi"] == pytest.approx(0.2)
    assert illness["effect_rub"] == pytest.approx(0.2 * 139)
    assert (rows[1, "feature_week"]["phi"], rows[1, "feature_week"]["filled"]) == (0.0, False)
    absent = rows[2, "feature_big_diff_20_weeks"]
    assert (absent["value"], absent["filled"]) == (0.0, True)


def flat_bank(growth):
    return {model_name("sales", h): Ensemble(model_name("sales", h), [Tree(0, 1.0, {0: Node(None, None, None, None, growth, 1.0)})]) for h in range(1, 30)}


def test_trial_sees_nothing_of_its_last_weeks(spark):
    sales = [100.0 + k % 7 for k in range(90)]
    before = spark.createDataFrame(series(1, sales), SCHEMA)
    after = spark.createDataFrame(series(1, sales[:61] + [9999.0 + 50 * k for k in range(29)]), SCHEMA)
    one, two = (trial(p, flat_bank(1.0)).orderBy("horizon").collect() for p in (before, after))
    assert len(one) == 29 and one[0]["week_start"] == week(61)
    assert [(r["bank"], r["line"]) for r in one] == [(r["bank"], r["line"]) for r in two]
    assert [r["actual"] for r in one] == sales[61:] and two[0]["actual"] == 9999.0


def test_trial_scores_use_the_same_weeks_for_both_methods(spark):
    # Made-up trial: the line is right wherever both have a forecast.
    rows = [(1, 10.0, 12.0, 10.0), (1, 20.0, 12.0, 20.0), (1, 30.0, None, 99.0), (1, None, 1.0, 1.0), (2, 5.0, 5.0, None)]
    scores = trial_scores(spark.createDataFrame(rows, "series_id long, actual double, bank double, line double")).collect()
    assert len(scores) == 1 and scores[0]["score_line"] == 1.0
    # Errors 2 and 8 around a mean of 15: RSQ is 1 - 68 / 50, MAPE (0.2 + 0.4) / 2.
    assert scores[0]["score_bank"] == pytest.approx((1 - 68 / 50 + 1 - 0.3) / 2)


def test_outlook_adds_up_and_prefers_observed_sales(spark):
    p = spark.createDataFrame(
        series(1, [10, 20], product=1, region=1, future=1) + series(2, [5], product=2, region=1) + series(3, [7, 8, 9], product=99, region=98), SCHEMA)
    ahead = spark.createDataFrame([(1, week(1), 999.0), (1, week(2), 30.0), (2, week(2), 4.0), (2, week(3), None)], "series_id long, week_start date, forecast double")
    products = spark.createDataFrame([(1, "a"), (2, "A ")], "product_id long, category string")
    regions = spark.createDataFrame([(1, "north")], "region_id long, region_name string")
    rows = outlook(p, ahead, products, regions).collect()
    at = {(r["level"], r["week_start"], r["category"], r["region_id"]): r[4:] for r in rows}
    assert len(at) == len(rows)
    assert at["total", week(2), None, None] == (None, 1, 2, 9.0, 34.0)
    assert at["category", week(2), None, None] == (None, 1, 0, 9.0, 0.0)
    assert at["category", week(2), "A ", None] == (None, 0, 1, 0.0, 4.0)
    assert at["region", week(2), None, 1] == ("north", 0, 2, 0.0, 34.0)
    assert at["category_region", week(1), "a", 1] == ("north", 1, 0, 20.0, 0.0)
    assert at["region", week(0), None, 98] == (None, 1, 0, 7.0, 0.0)
    assert ("total", week(3), None, None) not in at
