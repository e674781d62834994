"""Exact path-dependent tree attributions (TreeSHAP) as column expressions.

For one tree, the game v(S) is the tree output when features in S take the
row's values and splits on other features average both children by cover.
Expanding the recursion, v(S) is a sum over leaves L of

    value_L * prod_{d in S} o_d(x) * prod_{d not in S} z_d

over the distinct features d on the path to L, where o_d(x) is 1 when the row
satisfies every condition on d along the path and z_d is the product of the
cover fractions of those splits (a feature repeated on a path takes part once).
Each leaf is therefore a small game on its k path features whose Shapley values
depend on the row only through the k bits o_d. The attributions of every bit
pattern are computed once per leaf from the model (2^k patterns, k the depth),
and each row looks its pattern up in literal arrays: no join, no Python in the
row path, and exactly additive (base value plus attributions equals the
prediction) by construction.

Lundberg, Erion, Lee (2018), "Consistent Individualized Feature Attribution for
Tree Ensembles", arXiv:1802.03888.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.operators.trees import Ensemble, Tree, sql_double, sql_name

MAX_PATH_FEATURES = 16


@dataclass
class LeafGame:
    """A leaf's path features, their conditions and per-pattern attributions."""

    features: list[str]
    conditions: dict[str, list[tuple[float, bool]]]
    phi: list[list[float]]
    weight_value: float
    zero_fraction: dict[str, float]


def _leaf_paths(tree: Tree):
    """Yield (leaf value, [(feature, threshold, went_left, cover fraction)]) per leaf."""
    stack = [(0, [])]
    while stack:
        node_id, path = stack.pop()
        node = tree.nodes[node_id]
        if node.feature is None:
            yield node.leaf_value, path
            continue
        for child, left in ((node.left, True), (node.right, False)):
            frac = tree.nodes[child].cover / node.cover if node.cover else 0.0
            stack.append((child, path + [(node.feature, node.threshold, left, frac)]))


def _shapley_weights(k: int) -> list[float]:
    return [math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k) for s in range(k)]


def leaf_games(tree: Tree) -> list[LeafGame]:
    games = []
    for value, path in _leaf_paths(tree):
        feats: list[str] = []
        conds: dict[str, list[tuple[float, bool]]] = {}
        zero: dict[str, float] = {}
        for f, thr, left, frac in path:
            if f not in conds:
                feats.append(f)
                conds[f] = []
                zero[f] = 1.0
            conds[f].append((thr, left))
            zero[f] *= frac
        k = len(feats)
        if k > MAX_PATH_FEATURES:
            raise ValueError(f"a path tests {k} distinct features; at most {MAX_PATH_FEATURES} are supported")
        wts = _shapley_weights(k) if k else []
        table = []
        for pattern in range(2 ** k):
            o = [(pattern >> j) & 1 for j in range(k)]
            z = [zero[f] for f in feats]
            row = []
            for j in range(k):
                others = [i for i in range(k) if i != j]
                total = 0.0
                for size in range(k):
                    for subset in combinations(others, size):
                        prod = 1.0
                        inside = set(subset)
                        for i in others:
                            prod *= o[i] if i in inside else z[i]
                        total += wts[size] * prod
                row.append(tree.weight * value * (o[j] - z[j]) * total)
            table.append(row)
        games.append(LeafGame(feats, conds, table, tree.weight * value, zero))
    return games


def base_value(ens: Ensemble) -> float:
    """v of the empty set: the cover-weighted mean leaf, summed with tree weights."""
    total = 0.0
    for tree in ens.trees:
        for value, path in _leaf_paths(tree):
            prod = 1.0
            for _, _, _, frac in path:
                prod *= frac
            total += tree.weight * value * prod
    return total


def _condition_sql(feature: str, conds: list[tuple[float, bool]]) -> str:
    v = sql_name(feature)
    parts = []
    for thr, left in conds:
        if left:
            parts.append(f"({v} IS NULL OR {v} <= {sql_double(thr)})")
        else:
            parts.append(f"({v} IS NOT NULL AND {v} > {sql_double(thr)})")
    return " AND ".join(parts)


def attribution_columns(ens: Ensemble, features: list[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    """Pattern columns (one per leaf) and one attribution column per feature.

    Returns ``(patterns, phis)``: add ``patterns`` first, then ``phis``; the
    latter reference the former by name.
    """
    patterns: dict[str, Column] = {}
    terms: dict[str, list[str]] = {f: [] for f in features}
    n = 0
    for tree in ens.trees:
        for game in leaf_games(tree):
            if not game.features:
                continue
            name = f"_leaf_{n}"
            n += 1
            bits = " + ".join(
                f"(CASE WHEN {_condition_sql(f, game.conditions[f])} THEN {1 << j} ELSE 0 END)"
                for j, f in enumerate(game.features)
            )
            patterns[name] = F.expr(bits)
            for j, f in enumerate(game.features):
                if f not in terms:
                    raise ValueError(f"model {ens.name} splits on {f}, which is not among the attributed features")
                values = ", ".join(sql_double(game.phi[p][j]) for p in range(len(game.phi)))
                terms[f].append(f"element_at(array({values}), `{name}` + 1)")
    phis = {f: (F.expr(" + ".join(t)) if t else F.lit(0.0)) for f, t in terms.items()}
    return patterns, phis


def tree_attributions(rows: DataFrame, ens: Ensemble, features: list[str], keys: list[str]) -> DataFrame:
    """Long form: one row per input row and feature with value, phi and base_value."""
    patterns, phis = attribution_columns(ens, features)
    wide = rows.withColumns(patterns).select(
        *keys, *[F.col(f).cast("double").alias(f"_v_{i}") for i, f in enumerate(features)],
        *[phis[f].alias(f"_phi_{i}") for i, f in enumerate(features)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"_v_{i}").alias("value"), F.col(f"_phi_{i}").alias("phi"))
            for i, f in enumerate(features)
        ]
    )
    return wide.select(*keys, F.inline(pairs)).withColumn("base_value", F.expr(sql_double(base_value(ens))))
