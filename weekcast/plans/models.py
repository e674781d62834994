"""Model bank storage: load the given bank, save, reload and prove identical scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import features as feat
from weekcast.operators.trees import ensemble_expr, ensemble_walk_expr, load_ensembles, read_bank, save_bank
from weekcast.plans.common import output_dir, panel, stage
from weekcast.sources.tables import read_table

CHUNK = 4


def _family(name: str) -> str:
    return name.split("_h")[0] if "_h" in name else name


def max_abs_differences(rows: DataFrame, given: dict, reloaded: dict, names: list[str]) -> dict[str, float]:
    """Largest |reloaded - given| prediction per model over every row of ``rows``.

    The given ensembles are scored as CASE WHEN expressions and the reloaded ones
    by walking their nodes, so the check covers storage and both scorers.
    A few models are compared per pass to keep each generated projection small.
    """
    out: dict[str, float] = {}
    for i in range(0, len(names), CHUNK):
        chunk = names[i : i + CHUNK]
        aggs = [
            F.max(F.abs(ensemble_walk_expr(reloaded[n]) - ensemble_expr(given[n]))).alias(f"d{j}")
            for j, n in enumerate(chunk)
        ]
        row = rows.agg(*aggs).first()
        for j, n in enumerate(chunk):
            out[n] = float(row[f"d{j}"]) if row[f"d{j}"] is not None else 0.0
    return out


def model_bank_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "model_bank_roundtrip")
    nodes = read_table(spark, data_dir, "model_trees")
    inputs = read_table(spark, data_dir, "model_inputs")
    save_bank(nodes, inputs, out + "/bank")
    r_nodes, r_inputs = read_bank(spark, out + "/bank")
    given = load_ensembles(nodes, inputs)
    reloaded = load_ensembles(r_nodes, r_inputs)

    p = stage(panel(spark, data_dir), out + "/panel")
    tables = {
        "sales": stage(feat.sales_features(p), out + "/sales_features"),
        "illness": stage(feat.illness_features(p), out + "/illness_features"),
        "growth": stage(feat.explain_features(p), out + "/explain_features"),
    }
    diffs: dict[str, float] = {}
    for family, rows in tables.items():
        names = sorted(n for n in given if _family(n) == family)
        diffs.update(max_abs_differences(rows, given, reloaded, names))

    stats = r_nodes.dropDuplicates(["model_name", "tree_id", "node_id"]).groupBy("model_name").agg(
        F.countDistinct("tree_id").cast("int").alias("n_trees"),
        F.count(F.lit(1)).cast("int").alias("n_nodes"),
        F.count(F.when(F.col("feature").isNull(), 1)).cast("int").alias("n_leaves"),
        F.countDistinct("feature").cast("int").alias("n_used"),
    )
    n_inputs = r_inputs.dropDuplicates(["model_name", "position"]).groupBy("model_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_inputs")
    )
    diff_df = spark.createDataFrame(sorted(diffs.items()), "model_name string, max_abs_diff double")
    return (
        stats.join(n_inputs, "model_name", "left")
        .join(diff_df, "model_name", "left")
        .select(
            "model_name", "n_trees", "n_nodes", "n_leaves",
            F.coalesce("n_inputs", F.lit(0)).alias("n_inputs"), "n_used", "max_abs_diff",
        )
    )
