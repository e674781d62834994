"""Direct multi-horizon forecasts.

Every horizon model scores the same feature row (the row after the anchor) and
predicts growth relative to the anchor level; forecast_h = level x growth_h,
with no compounding across horizons. Scoring touches one row per series, so the
expensive part is the single feature pass over the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.exprs import format_week, ratio
from weekcast.operators import seasonal
from weekcast.operators.features import illness_feature_columns, sales_feature_columns
from weekcast.operators.series import ILLNESS_HORIZONS, SALES_HORIZONS, last_observable_week, series_window
from weekcast.operators.trees import Ensemble, ensemble_walk_expr, model_name

FORECAST_COLUMNS = (
    "series_id",
    "horizon",
    "week_start",
    "week",
    "anchor_week",
    "anchor_level",
    "growth_pred",
    "forecast",
)


def horizon_predictions(rows: DataFrame, bank: dict[str, Ensemble], prefix: str, horizons: int,
                        keep: Sequence[str]) -> DataFrame:
    """One row per input row and horizon with ``growth_pred`` from model prefix_hHH.

    All horizons are scored in one projection; the walk form generates no code for
    nodes, however many models the bank holds.
    """
    preds = []
    for h in range(1, horizons + 1):
        name = model_name(prefix, h)
        if name not in bank:
            raise KeyError(f"model {name} is not in the bank")
        preds.append(F.struct(F.lit(h).alias("horizon"), ensemble_walk_expr(bank[name]).alias("growth_pred")))
    return rows.select(*keep, F.inline(F.array(*preds)))


def _finish(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    week_start = F.date_add(F.col("anchor_week"), F.col("horizon") * 7)
    return scored.select(
        *keys,
        F.col("horizon").cast("int"),
        week_start.alias("week_start"),
        format_week(week_start).alias("week"),
        "anchor_week",
        F.col("anchor_sales").alias("anchor_level"),
        "growth_pred",
        (F.col("anchor_sales") * F.col("growth_pred")).alias("forecast"),
    )


def scoring_table(panel: DataFrame, y: str, feature_stages, keys: Sequence[str]) -> DataFrame:
    """One row per series with an anchor: anchor level and the scoring row's features.

    Computed in the same single window pass as the features themselves: each
    row carries the features its successor would have (shift 1) and the
    series' last observable week; keeping the row at that week gives the
    anchor, whether or not a real next row exists. Only anchor rows go on to
    the seasonal lookups of the later stages.
    """
    from weekcast.operators.features import apply_stages

    w = series_window(keys)
    first, *rest = feature_stages(w)
    head = {
        "anchor_sales": F.col(y),
        "_anchor": last_observable_week(y, keys),
        **first,
    }
    keep = [*keys, "week_start", f"_sum_{y}", f"_count_{y}"]
    windowed = panel.select(*keep, *[c.alias(n) for n, c in head.items()])
    at_anchor = windowed.filter(F.col("week_start") == F.col("_anchor"))
    out = apply_stages(at_anchor, [*keep, *head], rest)
    return out.withColumnRenamed("week_start", "anchor_week").drop("_anchor", f"_sum_{y}", f"_count_{y}")


def forecast_sales(panel: DataFrame, bank: dict[str, Ensemble], horizons: int = SALES_HORIZONS,
                   prefix: str = "sales", keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Revenue forecasts 1..horizons weeks past each series' anchor."""
    p = seasonal.with_profile_arrays(panel, "sales", keys)
    rows = scoring_table(p, "sales", lambda w: sales_feature_columns(w, keys, shift=1), keys)
    scored = horizon_predictions(rows, bank, prefix, horizons, [*keys, "anchor_week", "anchor_sales"])
    return _finish(scored, keys)


def forecast_illness(panel: DataFrame, bank: dict[str, Ensemble], horizons: int = ILLNESS_HORIZONS,
                     prefix: str = "illness", keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Illness forecasts; the same-week mean is filled from all years on the scored row."""
    p = seasonal.with_profile_arrays(panel, "illness", keys)
    rows = scoring_table(p, "illness", lambda w: illness_feature_columns(w, keys, fill_missing=True, shift=1), keys)
    scored = horizon_predictions(rows, bank, prefix, horizons, [*keys, "anchor_week", "anchor_sales"])
    return _finish(scored, keys)


def closed_form_forecast(panel: DataFrame, horizons: int = SALES_HORIZONS,
                         keys: Sequence[str] = ("series_id",), y: str = "sales") -> DataFrame:
    """Per-series, per-horizon least-squares line of target_h on the scaled seasonal mean.

    slope = covar_pop(x, y) / var_pop(x) over rows with both present; the
    prediction falls back to the mean target when the slope or the scored x is
    missing. The fits are one grouped aggregation over the feature table; the
    scored x comes from the one-row-per-series scoring table; both are keyed by
    series and joined per (series, horizon).
    """
    from weekcast.operators.features import sales_features

    feats = sales_features(panel, keys, y=y, horizons=horizons)
    pairs = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                F.col(f"feature_mean_week_norm_{h - 1}").alias("x"),
                F.col(f"target_{h}").alias("y"),
            )
            for h in range(1, horizons + 1)
        ]
    )
    long = feats.select(*keys, F.inline(pairs))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xs, ys = F.when(both, F.col("x")), F.when(both, F.col("y"))
    fits = long.groupBy(*keys, "horizon").agg(
        F.count(F.when(both, 1)).alias("n_train"),
        ratio(F.covar_pop(xs, ys), F.var_pop(xs)).alias("slope"),
        F.avg(xs).alias("_mx"),
        F.avg(ys).alias("_my"),
    )
    p = seasonal.with_profile_arrays(panel, y, keys)
    score = scoring_table(p, y, lambda w: sales_feature_columns(w, keys, y, horizons, shift=1), keys)
    scored_x = score.select(
        *keys,
        "anchor_week",
        "anchor_sales",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(h).alias("horizon"), F.col(f"feature_mean_week_norm_{h - 1}").alias("x_score"))
                    for h in range(1, horizons + 1)
                ]
            )
        ),
    )
    out = fits.join(scored_x, [*keys, "horizon"])
    intercept = F.col("_my") - F.col("slope") * F.col("_mx")
    line = intercept + F.col("slope") * F.col("x_score")
    growth = F.when(F.col("slope").isNull() | F.col("x_score").isNull(), F.col("_my")).otherwise(line)
    week_start = F.date_add(F.col("anchor_week"), F.col("horizon") * 7)
    return out.select(
        *keys,
        F.col("horizon").cast("int"),
        week_start.alias("week_start"),
        F.col("n_train").cast("long"),
        "slope",
        intercept.alias("intercept"),
        growth.alias("growth_pred"),
        (F.col("anchor_sales") * growth).alias("forecast"),
    )


def mask_after(panel: DataFrame, cutoff: str | Column,
               measures: Sequence[str] = ("sales", "packs", "prescriptions", "illness", "search_volume")) -> DataFrame:
    """Hide measures observed after ``cutoff`` (media plans stay), for backtests.

    The cutoff is one date, or a column that holds each series' own.
    """
    late = F.col("week_start") > F.lit(cutoff).cast("date")
    return panel.withColumns(
        {m: F.when(late, F.lit(None).cast("double")).otherwise(F.col(m)) for m in measures if m in panel.columns}
    )


def accuracy(a: Column, p: Column) -> list[Column]:
    """Aggregates for RSQ (both ways), MAPE and the combined score over (a, p) pairs."""
    both = a.isNotNull() & p.isNotNull()
    aa, pp = F.when(both, a), F.when(both, p)
    err = aa - pp
    sse = F.sum(err * err)
    sst = F.var_pop(aa) * F.count(aa)
    rsq = F.lit(1.0) - ratio(sse, sst)
    nonzero = both & (a != 0)
    mape = F.avg(F.when(nonzero, F.abs(a - p) / F.abs(a)))
    cov = F.covar_pop(aa, pp)
    corr2 = ratio(cov * cov, F.var_pop(aa) * F.var_pop(pp))
    return [
        F.count(F.when(both, 1)).alias("n_pairs"),
        F.count(F.when(both & (a == 0), 1)).alias("n_zero_actual"),
        rsq.alias("rsq"),
        corr2.alias("rsq_corr"),
        mape.alias("mape"),
    ]


def with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", (F.col("rsq") + F.lit(1.0) - F.col("mape")) / 2)
