"""Regression tree ensembles as Spark expressions.

A bank is a node table (model_name, tree_id, node_id, feature, threshold,
left_node, right_node, leaf_value, cover, tree_weight) plus the ordered input
list of each model. A row goes left when its feature value is NULL or
<= threshold. A model's prediction is the sum over its trees of tree_weight
times the reached leaf value.

Scoring compiles each tree into a nested CASE WHEN expression, so predictions
run inside whole-stage code generation with no Python in the row path and no
join against the node table. The node table of the requested models is read
to the driver to build the expression; it is model-sized, fixed and checked
against ``MAX_NODES``, never data-sized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_NODES = 500_000
# Stands for a child that a split does not name.
MISSING = -1

NODE_COLUMNS = (
    "model_name",
    "tree_id",
    "node_id",
    "feature",
    "threshold",
    "left_node",
    "right_node",
    "leaf_value",
    "cover",
    "tree_weight",
)


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float


@dataclass
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, Node]

    def is_leaf(self, node_id: int) -> bool:
        return self.nodes[node_id].feature is None


@dataclass
class Ensemble:
    name: str
    trees: list[Tree]
    inputs: list[str] = field(default_factory=list)

    def split_features(self) -> set[str]:
        return {n.feature for t in self.trees for n in t.nodes.values() if n.feature is not None}


def load_ensembles(model_trees: DataFrame, model_inputs: DataFrame | None = None,
                   names: Iterable[str] | None = None) -> dict[str, Ensemble]:
    """Read the node table of the named models (all when ``names`` is None).

    Rows that reach a leaf without a value, or a child that is not named, have no prediction. A
    split without a threshold sends every value to the right.
    """
    nodes = model_trees.select(*NODE_COLUMNS)
    inputs = model_inputs
    if names is not None:
        names = sorted(set(names))
        nodes = nodes.filter(F.col("model_name").isin(names))
        if inputs is not None:
            inputs = inputs.filter(F.col("model_name").isin(names))
    n = nodes.count()
    if n > MAX_NODES:
        raise ValueError(f"model bank has {n} nodes, more than the {MAX_NODES} that are compiled to expressions")
    by_model: dict[str, dict[int, Tree]] = {}
    for r in nodes.dropDuplicates(["model_name", "tree_id", "node_id"]).collect():
        trees = by_model.setdefault(r["model_name"], {})
        tree = trees.setdefault(r["tree_id"], Tree(r["tree_id"], float(r["tree_weight"]), {}))
        leaf = r["feature"] is None
        children = [None if leaf else MISSING if r[c] is None else r[c] for c in ("left_node", "right_node")]
        tree.nodes[r["node_id"]] = Node(
            r["feature"],
            None if leaf else -math.inf if r["threshold"] is None else float(r["threshold"]),
            *children,
            None if not leaf else math.nan if r["leaf_value"] is None else float(r["leaf_value"]),
            float(r["cover"]),
        )
        if MISSING in children:
            tree.nodes[MISSING] = Node(None, None, None, None, math.nan, 0.0)
    inputs_by_model: dict[str, list[str]] = {}
    if inputs is not None:
        for r in inputs.dropDuplicates(["model_name", "position"]).orderBy("model_name", "position").collect():
            inputs_by_model.setdefault(r["model_name"], []).append(r["feature"])
    return {
        name: Ensemble(name, [trees[t] for t in sorted(trees)], inputs_by_model.get(name, []))
        for name, trees in by_model.items()
    }


def sql_double(v: float) -> str:
    """A double literal in SQL text that parses back to exactly ``v``; NULL for NaN."""
    v = float(v)
    if math.isnan(v):
        return "CAST(NULL AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(v)
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def tree_sql(tree: Tree, value_of: Callable[[str], str] = sql_name) -> str:
    """The reached leaf value of one tree as nested CASE WHEN text."""

    def build(node_id: int) -> str:
        node = tree.nodes[node_id]
        if node.feature is None:
            return sql_double(node.leaf_value)
        v = value_of(node.feature)
        return (
            f"CASE WHEN {v} IS NULL OR {v} <= {sql_double(node.threshold)} "
            f"THEN {build(node.left)} ELSE {build(node.right)} END"
        )

    return build(0)


def ensemble_sql(ens: Ensemble, value_of: Callable[[str], str] = sql_name) -> str:
    if not ens.trees:
        return "0.0D"
    return " + ".join(f"{sql_double(t.weight)} * ({tree_sql(t, value_of)})" for t in ens.trees)


def ensemble_expr(ens: Ensemble, value_of: Callable[[str], str] | None = None) -> Column:
    """Prediction of an ensemble as one CASE WHEN expression per tree.

    Compiled into whole-stage generated code; best for scoring one model over
    many rows. ``value_of`` maps a feature name to SQL text for its value.
    """
    return F.expr(ensemble_sql(ens, value_of or sql_name))


def ensemble_walk_expr(ens: Ensemble, value_of: Callable[[str], str] | None = None) -> Column:
    """Prediction of an ensemble by walking its nodes with many rows at a time.

    Each node's test is one vector operation on a batch of rows. No code is generated
    for the nodes, so many large models can be scored in one projection.
    """
    value_of = value_of or sql_name
    features = sorted(ens.split_features())
    slot = {f: i for i, f in enumerate(features)}

    def nested(tree: Tree, node_id: int):
        node = tree.nodes[node_id]
        if node.feature is None:
            return node.leaf_value
        return slot[node.feature], node.threshold, nested(tree, node.left), nested(tree, node.right)

    trees = [(t.weight, nested(t, 0)) for t in ens.trees]

    def score(*columns: pa.Array) -> pa.Array:
        missing = [np.asarray(c.is_null()) for c in columns]
        values = [c.to_numpy(zero_copy_only=False) for c in columns]

        def reached(node):
            if not isinstance(node, tuple):
                return node
            i, threshold, left, right = node
            # As in SQL, NaN is greater than any number.
            return np.where(missing[i] | (values[i] <= threshold), reached(left), reached(right))

        total = np.zeros(len(columns[0]))
        for weight, root in trees:
            total += weight * reached(root)
        return pa.array(total, from_pandas=True)

    inputs = [F.expr(f"CAST({value_of(f)} AS DOUBLE)") for f in features]
    return F.arrow_udf(score, "double")(*(inputs or [F.lit(0.0)]))


def predict(df: DataFrame, ens: Ensemble, output: str = "prediction") -> DataFrame:
    return df.withColumn(output, ensemble_expr(ens))


def traverse(tree: Tree, row: dict) -> float:
    """Reached leaf value for one row held in a dict; a plain traversal for checks."""
    node_id = 0
    while not tree.is_leaf(node_id):
        node = tree.nodes[node_id]
        v = row.get(node.feature)
        node_id = node.left if v is None or v <= node.threshold else node.right
    return tree.nodes[node_id].leaf_value


def ensembles_to_frame(spark: SparkSession, ensembles: Iterable[Ensemble]) -> tuple[DataFrame, DataFrame]:
    """Node and input tables of in-memory ensembles (the storage form of a bank)."""
    node_rows, input_rows = [], []
    for ens in ensembles:
        for tree in ens.trees:
            for node_id, n in sorted(tree.nodes.items()):
                node_rows.append(
                    (ens.name, tree.tree_id, node_id, n.feature, n.threshold, n.left, n.right, n.leaf_value,
                     n.cover, tree.weight)
                )
        for pos, f in enumerate(ens.inputs):
            input_rows.append((ens.name, pos, f))
    node_schema = (
        "model_name string, tree_id int, node_id int, feature string, threshold double, left_node int, "
        "right_node int, leaf_value double, cover double, tree_weight double"
    )
    nodes = spark.createDataFrame(node_rows, node_schema)
    inputs = spark.createDataFrame(input_rows, "model_name string, position int, feature string")
    return nodes, inputs


def save_bank(model_trees: DataFrame, model_inputs: DataFrame, path: str) -> None:
    """Store a bank: its node table and its input lists as Parquet."""
    model_trees.select(*NODE_COLUMNS).write.mode("overwrite").parquet(path + "/nodes")
    model_inputs.select("model_name", "position", "feature").write.mode("overwrite").parquet(path + "/inputs")


def read_bank(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reload a stored bank's node and input tables."""
    return spark.read.parquet(path + "/nodes"), spark.read.parquet(path + "/inputs")


def model_name(prefix: str, h: int) -> str:
    return f"{prefix}_h{h:02d}"
