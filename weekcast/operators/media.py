"""Simulating the coming weeks of each series under different advertising plans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.operators.features import EXPLAIN_FEATURES
from weekcast.operators.series import LONG_LAGS, STEP_LAGS, STEP_SPAN, last_observable_week, series_window
from weekcast.operators.trees import Ensemble

PLAN_DAYS = 203
#: Rows before a week that its features look back on.
HISTORY = 20
FILLED = ("illness", "search_volume", "tv_spend", "digital_spend")
TRAILING = {"wordstat": "search_volume", "adv": "tv_spend", "internet_adv": "digital_spend"}


class TreeTable:
    """An ensemble's nodes as arrays, to score many rows at once."""

    def __init__(self, model: Ensemble, features: tuple[str, ...] = EXPLAIN_FEATURES):
        # Node 0 stands for children that a split does not name: it gives no value.
        nodes, self.roots, self.weights = [(-1, 0.0, 0, 0, np.nan)], [], []
        for tree in model.trees:
            at = {node_id: len(nodes) + i for i, node_id in enumerate(tree.nodes)}
            self.roots.append(at.get(0, 0))
            self.weights.append(tree.weight)
            for place, n in zip(at.values(), tree.nodes.values()):
                if n.feature is None:
                    nodes.append((-1, 0.0, place, place, np.nan if n.leaf_value is None else n.leaf_value))
                else:
                    nodes.append((features.index(n.feature), n.threshold, at.get(n.left, 0), at.get(n.right, 0), np.nan))
        self.feature, self.threshold, self.left, self.right, self.value = map(np.array, zip(*nodes))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for rows ``x`` of features without missing values."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root, weight in zip(self.roots, self.weights):
            node = np.full(len(x), root)
            while (self.feature[node] >= 0).any():
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += weight * self.value[node]
        return total


def simulate(trees: TreeTable, values: dict[str, np.ndarray], weeks: int) -> np.ndarray:
    """Sales of ``weeks`` coming weeks, each the week before times its predicted growth.

    ``values`` holds one matrix per measure: ``HISTORY`` known rows, then the plan. NaN marks
    missing values; features that need one count as 0.
    """
    sales = values["sales"].copy()

    def change(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)

    for t in range(HISTORY, HISTORY + weeks):
        row = {"feature_illnesses": values["illness"][:, t - 1], "feature_week": values["week_no"][:, t]}
        for name, measure in TRAILING.items():
            row |= {f"feature_last_{n}_{name}": values[measure][:, t - n : t].mean(axis=1) for n in (5, 15)}
        row |= {f"feature_month_diff_{i}": change(sales[:, t - i], sales[:, t - i - STEP_SPAN]) for i in STEP_LAGS}
        row |= {f"feature_big_diff_{i}_weeks": change(sales[:, t - 1], sales[:, t - i]) for i in LONG_LAGS}
        features = np.column_stack([row[f] for f in EXPLAIN_FEATURES])
        sales[:, t] = sales[:, t - 1] * trees.predict(np.where(np.isnan(features), 0.0, features))
    return sales[:, HISTORY : HISTORY + weeks]


def _simulator(trees: TreeTable):
    def run(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.list_(pa.float64()))
        sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
        flat = rows.flatten()
        owner = np.repeat(np.arange(len(rows)), sizes)
        place = flat.field("place").to_numpy(zero_copy_only=False) + HISTORY
        weeks = int(place.max()) + 1 - HISTORY
        values = {}
        for name in ("sales", "week_no", *FILLED):
            values[name] = np.full((len(rows), HISTORY + weeks), np.nan)
            values[name][owner, place] = flat.field(name).to_numpy(zero_copy_only=False)
        sales = simulate(trees, values, weeks)
        planned = np.bincount(owner[place >= HISTORY], minlength=len(rows))
        return pa.array([[None if np.isnan(v) else v for v in s[:n]] for s, n in zip(sales, planned)], pa.list_(pa.float64()))

    return run


def plans(panel: DataFrame, illness: DataFrame) -> DataFrame:
    """One row per series with planned weeks: ``rows``, its last known rows and its plan, in order of weeks.

    ``place`` numbers the planned weeks from 0 and the known ones backwards from -1. Missing illness is
    taken from the forecasts ``illness``; what is still missing in the plan keeps its last known value, or is 0.
    """
    w = series_window()
    ahead = illness.select("series_id", "week_start", F.col("forecast").alias("_ahead"))
    p = panel.withColumn("_anchor", last_observable_week()).where(F.col("week_start") <= F.date_add("_anchor", PLAN_DAYS))
    planned = F.col("week_start") > F.col("_anchor")
    p = p.join(ahead, ["series_id", "week_start"], "left").withColumn("illness", F.when(planned, F.coalesce("illness", "_ahead")).otherwise(F.col("illness")))
    known = F.count(F.when(~planned, 1)).over(Window.partitionBy("series_id"))
    last = {m: F.when(planned, F.coalesce(F.last(m, ignorenulls=True).over(w), F.lit(0.0))).otherwise(F.col(m)) for m in FILLED}
    rows = p.select(
        "series_id",
        "week_start",
        (F.row_number().over(w) - known - 1).alias("place"),
        F.col("week_no").cast("double").alias("week_no"),
        F.when(~planned, F.col("sales")).alias("sales"),
        *[c.cast("double").alias(m) for m, c in last.items()],
    ).where(F.col("place") >= -HISTORY)
    fields = F.struct("place", "week_start", "week_no", "sales", *FILLED)
    series = rows.groupBy("series_id").agg(F.array_sort(F.collect_list(fields)).alias("rows"))
    return series.where(F.element_at("rows", -1)["place"] >= 0)


def simulated(scenarios: DataFrame, model: Ensemble) -> DataFrame:
    """Adds ``simulated``, the sales of each planned week, to rows that carry ``rows`` as ``plans`` gives them."""
    return scenarios.withColumn("simulated", arrow_udf(_simulator(TreeTable(model)), "array<double>")("rows"))


def changed(measure: str, value) -> Column:
    """``rows`` with ``measure`` replaced by ``value(row)`` in the planned weeks."""
    return F.transform("rows", lambda r: F.when(r["place"] >= 0, r.withField(measure, value(r))).otherwise(r))


def planned_rows(rows: Column) -> Column:
    return F.filter(rows, lambda r: r["place"] >= 0)
