"""Planning jobs built on the forecasts: next week's drivers, the better method per series, and the revenue outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import attribution
from weekcast.operators import features as feat
from weekcast.operators import forecast as fc
from weekcast.operators.series import SALES_HORIZONS, last_observable_week
from weekcast.operators.trees import Ensemble, ensemble_expr
from weekcast.plans.common import bank, output_dir, panel, stage
from weekcast.plans.explanation import FEATURES, growth_model
from weekcast.plans.forecasting import SALES_MODELS
from weekcast.sources.tables import read_table

LEVELS = ("total", "category", "region", "category_region")


def explain_next(p: DataFrame, model: Ensemble) -> DataFrame:
    """Why ``model`` expects each series' next sales to rise or fall, feature by feature.

    Features that are missing count as 0 and are marked ``filled``. An attribution times the last
    known sales is its effect in money.
    """
    rows = feat.next_week_features(p)
    missing = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEATURES]), lambda f: f.isNotNull())
    rows = rows.withColumn("_filled", missing).fillna(0, subset=FEATURES).withColumn("prediction", ensemble_expr(model))
    kept = ["series_id", "week_start", "anchor_sales", "_filled", "prediction"]
    return attribution.tree_attributions(rows, model, FEATURES, kept).select(
        "series_id",
        "week_start",
        "feature",
        "value",
        F.array_contains("_filled", F.col("feature")).alias("filled"),
        "phi",
        "base_value",
        "prediction",
        (F.col("phi") * F.col("anchor_sales")).alias("effect_rub"),
    )


def explain_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_next(panel(spark, data_dir), growth_model(spark, data_dir))


def both_methods(p: DataFrame, models: dict[str, Ensemble]) -> DataFrame:
    """The tree bank's forecasts with those of the closed-form line beside them."""
    trees = fc.forecast_sales(p, models).select("series_id", "horizon", "week_start", F.col("forecast").alias("bank"))
    line = fc.closed_form_forecast(p).select("series_id", "horizon", F.col("forecast").alias("line"))
    return trees.join(line, ["series_id", "horizon"], "left")


def trial(p: DataFrame, models: dict[str, Ensemble], weeks: int = SALES_HORIZONS) -> DataFrame:
    """Both methods' forecasts of each series' last ``weeks`` weeks, made without them, and the actual sales."""
    cutoff = F.date_sub(last_observable_week(), 7 * weeks)
    known = p.withColumn("_cutoff", cutoff).where("_cutoff is not null")
    forecasts = both_methods(fc.mask_after(known, F.col("_cutoff")).drop("_cutoff"), models)
    actual = p.select("series_id", "week_start", F.col("sales").alias("actual"))
    return forecasts.join(actual, ["series_id", "week_start"], "left")


def trial_scores(trials: DataFrame) -> DataFrame:
    """``score_bank`` and ``score_line`` per series, over the weeks for which both methods and the sales have a value."""
    complete = trials.where("actual is not null and bank is not null and line is not null")
    scores = []
    for method in ("bank", "line"):
        measured = complete.groupBy("series_id").agg(*fc.accuracy(F.col("actual"), F.col(method)))
        scores.append(fc.with_score(measured).select("series_id", F.col("score").alias(f"score_{method}")))
    return scores[0].join(scores[1], "series_id")


def best_method_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with the method that did better in a trial on its own last 29 weeks.

    The trial's forecasts are written beside the actual sales.
    """
    out = output_dir(spark, "best_method_forecast")
    models = bank(spark, data_dir, SALES_MODELS)
    p = stage(panel(spark, data_dir), out + "/panel")
    scores = trial_scores(stage(trial(p, models), out + "/trial"))
    line = (F.col("score_line") > F.col("score_bank")) | (F.col("score_line").isNotNull() & F.col("score_bank").isNull())
    better = F.when(line, "line").otherwise("bank")
    return both_methods(p, models).join(scores, "series_id", "left").withColumn("method", better).select(
        "series_id",
        "horizon",
        "week_start",
        "method",
        "score_bank",
        "score_line",
        F.when(F.col("method") == "line", F.col("line")).otherwise(F.col("bank")).alias("forecast"),
    )


def outlook(p: DataFrame, forecasts: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Weekly revenue, observed where known and else forecast, for all of ``LEVELS``.

    Values are summed per week, category and region before the levels are formed, so that no
    level gathers single series. Series of unknown products or regions count under a null name.
    """
    actual = p.where("sales is not null").select("series_id", "week_start", F.col("sales").alias("actual"))
    ahead = forecasts.where("forecast is not null").select("series_id", "week_start", "forecast")
    values = actual.join(ahead, ["series_id", "week_start"], "full")
    latest = p.groupBy("series_id").agg(F.max_by(F.struct("product_id", "region_id"), "week_start").alias("_latest"))
    places = latest.select("series_id", "_latest.*").join(products.select("product_id", "category"), "product_id", "left")
    open_ = F.col("actual").isNull()
    sums = values.join(places, "series_id").groupBy("week_start", "category", "region_id").agg(
        F.count("actual").alias("n_actual"),
        F.count(F.when(open_, 1)).alias("n_forecast"),
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("actual_rub"),
        F.coalesce(F.sum(F.when(open_, F.col("forecast"))), F.lit(0.0)).alias("forecast_rub"),
    )
    week, category, region = F.col("week_start"), F.col("category"), F.col("region_id")
    sets = [[week], [week, category], [week, region], [week, category, region]]
    totals = sums.groupingSets(sets, week, category, region).agg(
        (2 * (1 - F.grouping("region_id")) + 1 - F.grouping("category")).alias("_level"),
        *[F.sum(c).alias(c) for c in ("n_actual", "n_forecast", "actual_rub", "forecast_rub")],
    )
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.col("_level").cast("int") + 1)
    return totals.withColumn("level", level).join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "level", "week_start", "category", "region_id", "region_name", "n_actual", "n_forecast", "actual_rub", "forecast_rub"
    )


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlook over all series of the folder, with forecasts of the given sales bank."""
    p = panel(spark, data_dir)
    forecasts = fc.forecast_sales(p, bank(spark, data_dir, SALES_MODELS))
    return outlook(p, forecasts, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "regions"))
