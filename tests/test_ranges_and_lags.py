"""Forecast ranges, exact quantiles and lagged correlations on hand-made rows."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.operators import forecast as fc
from weekcast.operators.lags import MEASURES, lag_screen, series_correlations
from weekcast.operators.quantiles import exact_quantiles
from weekcast.operators.trees import Ensemble, Node, Tree, model_name
from weekcast.plans import ranges
from weekcast.plans.ranges import ratio_ranges, trials, with_ranges

START = dt.date(2022, 1, 3)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def week(k):
    return START + dt.timedelta(days=7 * k)


def test_quantiles_equal_sorting_all_values(spark):
    rng = np.random.default_rng(1)
    groups = {1: rng.normal(size=30_000), 2: np.r_[np.zeros(500), rng.normal(size=400)], 3: [4.0], 4: [1.0, 2.0], 5: [3.0] * 9, 6: np.arange(11.0)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(7, None), (6, None)]
    shares = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.9, "most": 1.0}
    found = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(rows, "g int, x double"), ["g"], "x", shares, accuracy=1000).collect()}
    assert sorted(found) == sorted(groups)
    for g, values in groups.items():
        assert found[g]["n"] == len(values)
        assert [found[g][name] for name in shares] == pytest.approx(np.quantile(values, list(shares.values())).tolist(), abs=1e-12)


def seasonal_bank():
    """Growth that hangs on the seasonal mean, so that values after a cutoff would show."""
    def model(h):
        nodes = {0: Node("feature_mean_week_norm_0", 1.0, 1, 2, None, 2.0), 1: Node(None, None, None, None, 0.5, 1.0), 2: Node(None, None, None, None, 2.0, 1.0)}
        return Ensemble(model_name("sales", h), [Tree(0, 1.0, nodes)])
    return {model_name("sales", h): model(h) for h in range(1, 30)}


def test_trials_equal_separate_backtests(spark):
    rng = np.random.default_rng(2)
    weeks = [k for k in range(90) if k not in (60, 61, 75)]  # with gaps
    rows = [(s, week(k), min(week(k).isocalendar()[1], 52), float(rng.uniform(50, 150)), float(k), 1.0) for s in (1, 2) for k in weeks]
    rows.append((3, week(80), 28, 5.0, 1.0, 1.0))
    p = spark.createDataFrame(rows, "series_id long, week_start date, week_no int, sales double, illness double, search_volume double")
    cutoffs = [str(week(59)), str(week(74)), str(week(86))]
    made = trials(p, seasonal_bank(), cutoffs)
    for cutoff in cutoffs:
        alone = fc.forecast_sales(fc.mask_after(p, cutoff), seasonal_bank()).select("series_id", "horizon", "week_start", "forecast")
        same = made.where(F.col("cutoff") == F.lit(cutoff).cast("date")).select(alone.columns)
        assert sorted(map(tuple, same.collect())) == sorted(map(tuple, alone.collect())) != []


def test_tasks_of_trials_are_as_many_as_their_rows_need(spark, monkeypatch):
    monkeypatch.setattr(ranges, "TRIAL_ROWS", 10)
    rows = [(s, week(k), k + 1, 1.0, 1.0, 1.0) for s in range(20) for k in range(20)]
    p = spark.createDataFrame(rows, "series_id long, week_start date, week_no int, sales double, illness double, search_volume double")
    made = trials(p, seasonal_bank(), [str(week(9)), str(week(12))])
    assert re.findall(r"hashpartitioning\(series_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan(made)) == ["80"]


def test_ranges_come_from_ratios_and_their_coverage_from_earlier_ones(spark):
    early, last = week(0), week(10)
    rows = [(early, 1, 1, week(1), 10.0, 10.0 * k) for k in range(1, 6)]  # ratios 1 to 5, known at the last cutoff
    rows += [(last, 1, 1, week(11), 1.0, 3.0), (last, 2, 1, week(11), 1.0, 9.0), (last, 3, 1, week(11), 0.0, 9.0), (last, 4, 1, week(11), 1.0, None)]
    made = spark.createDataFrame(rows, "cutoff date, series_id long, horizon int, week_start date, forecast double, actual double")
    ranges = ratio_ranges(made, str(last))
    found = ranges.first()
    low, high = np.quantile([1, 2, 3, 3, 4, 5, 9], [0.1, 0.9])
    assert (found["n_pairs"], found["coverage"]) == (7, 0.5)
    assert (found["low"], found["high"]) == (pytest.approx(low), pytest.approx(high))
    ahead = spark.createDataFrame([(1, 1, week(20), 100.0), (1, 2, week(21), 100.0)], "series_id long, horizon int, week_start date, forecast double")
    one, two = with_ranges(ahead, ranges).orderBy("horizon").collect()
    assert (one["lower"], one["upper"]) == (pytest.approx(100 * low), pytest.approx(100 * high))
    assert (two["lower"], two["upper"], two["n_pairs"], two["coverage"]) == (None, None, 0, None)


def test_lagged_correlations_equal_pair_by_pair_counting(spark):
    rng = np.random.default_rng(3)
    rows, plain = [], {}
    for s, size in ((1, 40), (2, 25), (3, 1)):
        sales = rng.uniform(1, 9, size).tolist()
        tv = [None if rng.random() < 0.2 else float(rng.integers(0, 5)) for _ in range(size)]
        rivals = [[7.0, math.nan, float(rng.random())] for _ in range(size)]
        sales[size // 2] = 0.0
        rows += [(s, week(k), sales[k], tv[k], rivals[k]) for k in range(size)]
        plain[s] = sales, {"tv_spend": tv, "competitor_3": [r[2] for r in rivals]}
    others = [m for m in MEASURES if not m.startswith("competitor") and m != "tv_spend"]
    p = spark.createDataFrame(rows, "series_id long, week_start date, sales double, tv_spend double, competitor_spend array<double>")
    p = p.withColumns({m: F.lit(None).cast("double") for m in others})
    found = series_correlations(p)
    assert "collect_list" not in plan(found)  # a task never gathers the rows of many series
    got = {(r["series_id"], r["measure"], r["lag"]): (r["n"], r["r"]) for r in found.collect()}
    expected = {}
    for s, (sales, measures) in plain.items():
        for name, values in measures.items():
            for lag in range(1, 21):
                pairs = [(sales[k] / sales[k - 1], values[k - lag]) for k in range(max(lag, 1), len(sales)) if sales[k - 1] and values[k - lag] is not None]
                if all(len({p[i] for p in pairs}) > 1 for i in (0, 1)):
                    expected[s, name, lag] = len(pairs), np.corrcoef(np.array(pairs).T)[0, 1]
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and got[k][1] == pytest.approx(expected[k][1]) for k in got)
    screen = {(r["measure"], r["lag"]): r for r in lag_screen(found).collect()}
    assert len(screen) == 23 * 20
    assert screen["competitor_1", 3]["r"] is None and screen["competitor_1", 3]["n_series"] == 0
    parts = [v for (_, name, lag), v in expected.items() if (name, lag) == ("tv_spend", 2)]
    assert screen["tv_spend", 2]["r"] == pytest.approx(sum(n * r for n, r in parts) / sum(n for n, _ in parts))
    assert [sum(r["strongest"] for (m, _), r in screen.items() if m == name) for name in ("tv_spend", "competitor_3", "illness")] == [1, 1, 0]
