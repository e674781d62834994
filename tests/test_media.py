"""Simulated advertising plans on hand-made series."""

import datetime as dt

import numpy as np
import pytest

from weekcast.operators import media
from weekcast.operators.trees import Ensemble, Node, Tree
from weekcast.plans.media_jobs import channel_sales, channel_values, timing
from weekcast.session import ship_package

START = dt.date(2022, 1, 3)
SCHEMA = "series_id long, week_start date, week_no int, sales double, illness double, tv_spend double, digital_spend double, search_volume double"
WEEKS, PLANNED = 30, 5


def week(k):
    return START + dt.timedelta(days=7 * k)


def split(feature, threshold, low, high):
    nodes = {0: Node(feature, threshold, 1, 2, None, 2.0), 1: Node(None, None, None, None, low, 1.0), 2: Node(None, None, None, None, high, 1.0)}
    return nodes


MODEL = Ensemble("growth", [Tree(i, 1.0, nodes) for i, nodes in enumerate([
    split("feature_last_5_adv", 100.0, 0.5, 0.7), split("feature_last_15_internet_adv", 40.0, 0.2, 0.25), split("feature_month_diff_1", 1.0, 0.1, 0.2),
    split("feature_big_diff_7_weeks", 1.1, 0.05, 0.1), split("feature_illnesses", 50.0, 0.0, 0.03), split("feature_last_5_wordstat", 5.0, 0.0, 0.01),
])])


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(4)
    rows = []
    for s in (1, 2, 3):
        for k in range(WEEKS + (PLANNED if s < 3 else 0)):
            known = k < WEEKS
            tv = float(rng.uniform(50, 150)) if s == 1 or known else 0.0
            rows.append((s, week(k), min(week(k).isocalendar()[1], 52), float(rng.uniform(50, 150)) if known else None, float(rng.uniform(0, 100)) if known else None, tv, float(rng.uniform(0, 80)), float(rng.uniform(0, 10)) if known else None))
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def plans(spark, panel):
    illness = spark.createDataFrame([(1, week(WEEKS + k), 45.0 + 3 * k) for k in range(3)], "series_id long, week_start date, forecast double")
    return media.plans(panel, illness).cache()


def test_a_channel_without_planned_spend_has_no_effect(plans):
    values = {(r["series_id"], r["channel"]): r for r in channel_values(channel_sales(plans, MODEL)).collect()}
    assert len(values) == 4 and {r["n_weeks"] for r in values.values()} == {PLANNED}
    none = values[2, "tv"]
    assert (none["cost_rub"], none["effect_rub"], none["per_rouble"]) == (0.0, 0.0, None)
    some = values[1, "tv"]
    assert some["effect_rub"] == pytest.approx(some["sales_rub"] - some["sales_without_rub"], abs=0.01) and some["effect_rub"] > 0
    assert some["per_rouble"] == pytest.approx(some["effect_rub"] / some["cost_rub"])


def test_more_advertising_works_on_later_weeks_only(plans):
    rows = {(r["series_id"], r["week_start"]): r for r in timing(plans, MODEL, 1000.0).collect()}
    assert len(rows) == 2 * PLANNED
    assert rows[1, week(WEEKS + PLANNED - 1)]["extra_rub"] == rows[2, week(WEEKS + PLANNED - 1)]["extra_rub"] == 0.0
    series = sorted((r for (s, _), r in rows.items() if s == 2), key=lambda r: r["rank"])
    assert [r["rank"] for r in series] == [1, 2, 3, 4, 5] and series[0]["extra_rub"] > 0
    assert [(-r["extra_rub"], r["week_start"]) for r in series] == sorted((-r["extra_rub"], r["week_start"]) for r in series)
    assert rows[1, week(WEEKS + 2)]["illness"] == rows[1, week(WEEKS + 4)]["illness"] == 51.0
    assert {r["extra_rub"] for r in timing(plans, MODEL, 0.0).collect()} == {0.0}
