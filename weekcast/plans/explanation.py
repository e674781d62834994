"""Driver explanation jobs: attributions, their summaries, permutation and association."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import attribution as shap
from weekcast.operators import features as feat
from weekcast.operators.association import bin_columns, chi_square, contingency_cells, phik_matrix
from weekcast.operators.boxcox import boxcox_transform
from weekcast.operators.lags import lag_screen, series_correlations
from weekcast.operators.permutation import permutation_importance
from weekcast.operators.ranking import equal_groups, global_rank, top_k
from weekcast.operators.series import lag, series_window
from weekcast.operators.trees import Ensemble, ensemble_expr
from weekcast.plans.common import bank, output_dir, panel, stage
from weekcast.session import ensure_checkpoint_dir, ship_package

KEYS = ["series_id", "week_start"]
FEATURES = list(feat.EXPLAIN_FEATURES)
GROWTH_MODEL = "growth"


def explain_rows(p: DataFrame) -> DataFrame:
    """Complete explanation rows with last week's sales level carried along."""
    w = series_window()
    with_level = p.withColumn("_level", lag("sales", 1, w))
    return feat.explain_features(with_level, carry=("_level",))


def growth_model(spark: SparkSession, data_dir: str) -> Ensemble:
    return bank(spark, data_dir, [GROWTH_MODEL])[GROWTH_MODEL]


def scored_rows(rows: DataFrame, model: Ensemble) -> DataFrame:
    return rows.withColumn("prediction", ensemble_expr(model))


def attributions(rows: DataFrame, model: Ensemble, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attributions of every row; columns named in ``carry`` are kept beside them."""
    return shap.tree_attributions(rows, model, FEATURES, [*KEYS, *carry])


# ---------------------------------------------------------------------------
# Operators over the attribution table


def summary(attr: DataFrame, k: int = 10, features: list[str] | None = None) -> DataFrame:
    if features is not None:
        attr = attr.filter(F.col("feature").isin(features))
    agg = attr.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"), F.avg("phi").alias("mean_phi"))
    ranked = top_k(agg, [F.col("mean_abs_phi").desc(), F.col("feature")], k)
    return ranked.select("rank", "feature", "mean_abs_phi", "mean_phi")


def per_series_summary(attr: DataFrame, k: int = 10) -> DataFrame:
    agg = attr.groupBy("series_id", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs("phi")).alias("mean_abs_phi"), F.avg("phi").alias("mean_phi")
    )
    ranked = top_k(agg, [F.col("mean_abs_phi").desc(), F.col("feature")], k, partition=["series_id"])
    return ranked.select("series_id", "rank", "feature", F.col("n_rows").cast("long"), "mean_abs_phi", "mean_phi")


def first_rows(rows: DataFrame) -> DataFrame:
    """Each series' earliest row."""
    return top_k(rows, [F.col("week_start")], 1, partition=["series_id"], rank_col="_first").drop("_first")


def waterfall(attr: DataFrame, top: int = 9) -> DataFrame:
    """Top ``top`` drivers by |phi| of each attributed row, then 'other'."""
    ranked = top_k(attr, [F.abs("phi").desc(), F.col("feature")], None, partition=KEYS, rank_col="_r")
    stepped = ranked.withColumn("step", F.least(F.col("_r"), F.lit(top + 1)))
    steps = stepped.groupBy(*KEYS, "step").agg(
        F.when(F.col("step") <= top, F.first("feature")).otherwise(F.lit("other")).alias("feature"),
        F.sum("phi").alias("phi"),
        F.first("base_value").alias("_base"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy(*KEYS).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        *KEYS,
        F.col("step").cast("int"),
        "feature",
        "phi",
        (F.col("_base") + F.sum("phi").over(w)).alias("cumulative"),
    )


def forces(attr: DataFrame) -> DataFrame:
    up = F.when(F.col("phi") > 0, F.col("phi"))
    down = F.when(F.col("phi") < 0, F.col("phi"))
    agg = attr.groupBy(*KEYS).agg(
        F.first("base_value").alias("base_value"),
        F.coalesce(F.sum(up), F.lit(0.0)).alias("push_up"),
        F.coalesce(F.sum(down), F.lit(0.0)).alias("push_down"),
        F.min_by(F.when(F.col("phi") > 0, F.col("feature")), F.when(F.col("phi") > 0, F.struct(-F.col("phi"), "feature"))).alias("top_up"),
        F.min_by(F.when(F.col("phi") < 0, F.col("feature")), F.when(F.col("phi") < 0, F.struct(F.col("phi"), "feature"))).alias("top_down"),
    )
    return agg.select(
        *KEYS,
        "base_value",
        "push_up",
        "push_down",
        (F.col("base_value") + F.col("push_up") + F.col("push_down")).alias("prediction"),
        "top_up",
        "top_down",
    )


def dependence(rows: DataFrame, model: Ensemble, feature: str = "feature_illnesses", groups: int = 10) -> DataFrame:
    """(value, phi) of one feature with its strongest interacting partner's value.

    The partner maximises, over ``groups`` consecutive groups of rows sorted by
    the feature's value, the sum of absolute correlations between the feature's
    attribution and the candidate's value.
    """
    if feature not in FEATURES:
        raise ValueError(f"{feature} is not an explanation feature")
    patterns, phis = shap.attribution_columns(model, FEATURES)
    wide = rows.withColumns(patterns).select(*KEYS, *FEATURES, phis[feature].alias("_phi"))
    n = wide.count()
    ranked = global_rank(wide, [F.col(feature), F.col("series_id"), F.col("week_start")])
    grouped = ranked.withColumn("_g", equal_groups(F.col("_rank"), n, groups))
    others = [g for g in FEATURES if g != feature]

    def abs_corr(g: str):
        cov = F.covar_pop("_phi", g)
        den = F.sqrt(F.var_pop("_phi") * F.var_pop(g))
        return F.coalesce(F.abs(F.try_divide(cov, den)), F.lit(0.0)).alias(g)

    per_group = grouped.groupBy("_g").agg(*[abs_corr(g) for g in others])
    totals = per_group.agg(*[F.sum(g).alias(g) for g in others])
    scores = totals.select(
        F.explode(F.array(*[F.struct(F.lit(g).alias("partner"), F.col(g).alias("s")) for g in others])).alias("x")
    ).select("x.*")
    partner = scores.orderBy(F.col("s").desc(), F.col("partner")).first()["partner"]
    return ranked.select(
        *KEYS,
        F.col(feature).cast("double").alias("value"),
        F.col("_phi").alias("phi"),
        F.lit(partner).alias("partner"),
        F.col(partner).cast("double").alias("partner_value"),
    )


def factor_values(attr: DataFrame) -> DataFrame:
    """Attributions in money: times last week's sales, which ``attr`` carries as ``_level``."""
    agg = attr.groupBy("series_id", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("phi") * F.col("_level")).alias("value_rub"),
        F.sum(F.col("base_value") * F.col("_level")).alias("base_rub"),
    )
    return agg.select("series_id", "feature", F.col("n_rows").cast("long"), "value_rub", "base_rub")


def top_importances(importance: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(importance, [F.col("importance_mean").desc(), F.col("feature")], k)
    return ranked.select("rank", "feature", "importance_mean")


def boxcox_of_importances(top: DataFrame) -> DataFrame:
    t = boxcox_transform(top.withColumn("_g", F.lit(1)), ["_g"], "importance_mean")
    return t.select("rank", "feature", "importance_mean", "lambda", "transformed")


def association_rows(rows: DataFrame, model: Ensemble) -> DataFrame:
    return scored_rows(rows, model).select(*FEATURES, "prediction")


def ranked_matrix(matrix: DataFrame) -> DataFrame:
    rounded = matrix.withColumn("phik_3", F.bround("phik", 3))
    against = rounded.filter(F.col("col_b") == "prediction").select("col_a", F.col("phik_3").alias("_key"))
    ranks = top_k(against, [F.col("_key").asc_nulls_last(), F.col("col_a")], None, rank_col="row_rank")
    return rounded.join(ranks.select("col_a", "row_rank"), "col_a").select("row_rank", "col_a", "col_b", "phik_3")


# ---------------------------------------------------------------------------
# Jobs


def _inputs(spark: SparkSession, data_dir: str):
    return explain_rows(panel(spark, data_dir)), growth_model(spark, data_dir)


def score_growth_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return scored_rows(rows, model).select(*KEYS, "growth", "prediction")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return attributions(rows, model)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return summary(attributions(rows, model))


def series_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return per_series_summary(attributions(rows, model))


def attribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return waterfall(attributions(first_rows(rows), model))


def attribution_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return forces(attributions(rows, model))


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    rows, model = _inputs(spark, data_dir)
    return dependence(rows, model)


def factor_value(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return factor_values(attributions(rows, model, carry=("_level",)))


def permutation_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return permutation_importance(rows, model, FEATURES, "growth", KEYS)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_importances(permutation_importance_job(spark, data_dir))


def boxcox_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return boxcox_of_importances(top_features(spark, data_dir))


def pair_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    cols = [*FEATURES, "prediction"]
    binned = bin_columns(association_rows(rows, model), cols)
    return chi_square(contingency_cells(binned, cols))


def phik_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _inputs(spark, data_dir)
    return phik_matrix(association_rows(rows, model), [*FEATURES, "prediction"])


def rank_by_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_matrix(phik_matrix_job(spark, data_dir))


def prediction_association_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    m = phik_matrix_job(spark, data_dir)
    against = m.filter((F.col("col_b") == "prediction") & (F.col("col_a") != "prediction")).select(
        F.col("col_a").alias("feature"), F.bround("phik", 3).alias("phik_to_prediction")
    )
    ranked = top_k(against, [F.col("phik_to_prediction").asc_nulls_last(), F.col("feature")], None)
    return ranked.select("rank", "feature", "phik_to_prediction")


def box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series Box-Cox of weekly sales with a maximum-likelihood lambda."""
    ensure_checkpoint_dir(spark)
    p = panel(spark, data_dir).select("series_id", "week_start", "sales")
    t = boxcox_transform(p, ["series_id"], "sales")
    return t.select("series_id", "week_start", "sales", "shift", "lambda", "transformed")


def driver_report(spark: SparkSession, data_dir: str, labels: dict[str, str] = feat.EXPLAIN_LABELS) -> DataFrame:
    """Everything known about each driver of sales growth in one row, with display names from ``labels``.

    Also writes the association matrix with display names on both axes.
    """
    ensure_checkpoint_dir(spark)
    out = output_dir(spark, "driver_report")
    rows = stage(explain_rows(panel(spark, data_dir)), out + "/rows")
    model = growth_model(spark, data_dir)
    attr = stage(attributions(rows, model, carry=("_level",)), out + "/attributions")
    matrix = stage(phik_matrix(association_rows(rows, model), [*FEATURES, "prediction"]), out + "/matrix")
    named = feat.relabel(feat.relabel(matrix, labels, "col_a"), labels, "col_b")
    named.write.parquet(out + "/named_matrix")
    value = factor_values(attr).groupBy("feature").agg(F.sum("value_rub").alias("value_rub"))
    importance = permutation_importance(rows, model, FEATURES, "growth", KEYS).select("feature", "importance_mean")
    association = matrix.filter("col_b = 'prediction'").select(F.col("col_a").alias("feature"), F.col("phik").alias("phik_to_prediction"))
    report = summary(attr, k=len(FEATURES)).withColumn("label", F.col("feature"))
    for part in (value, importance, association):
        report = report.join(part, "feature", "left")
    return feat.relabel(report, labels, "label").select(
        "rank", "feature", "label", "mean_abs_phi", "mean_phi", "importance_mean", "phik_to_prediction", "value_rub"
    )


def driver_explanation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole explanation flow; returns the global driver ranking.

    Writes per-row attributions, each series' waterfall and force tables, the
    top permutation importances with their Box-Cox values and the association
    matrix ranked by the prediction.
    """
    ensure_checkpoint_dir(spark)
    out = output_dir(spark, "driver_explanation_run")
    rows = stage(explain_rows(panel(spark, data_dir)), out + "/rows")
    model = growth_model(spark, data_dir)
    attr = stage(attributions(rows, model), out + "/attributions")
    first = attributions(first_rows(rows), model)
    waterfall(first).write.mode("overwrite").parquet(out + "/waterfall")
    forces(first).write.mode("overwrite").parquet(out + "/forces")
    top = top_importances(permutation_importance(rows, model, FEATURES, "growth", KEYS))
    boxcox_of_importances(top).write.mode("overwrite").parquet(out + "/importance")
    matrix = phik_matrix(association_rows(rows, model), [*FEATURES, "prediction"])
    ranked_matrix(matrix).write.mode("overwrite").parquet(out + "/association")
    return summary(attr).select("rank", "feature", "mean_abs_phi")


def driver_lag_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each measure, 1 to 20 weeks earlier, goes with sales growth; every series' correlations are written."""
    out = output_dir(ship_package(spark), "driver_lag_screen")
    return lag_screen(stage(series_correlations(panel(spark, data_dir)), out + "/correlations"))
