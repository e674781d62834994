"""Tree scoring, exact attributions, permutation importance, Box-Cox and phi-K."""

import itertools
import math
import random

import numpy as np
import pytest

from weekcast.operators import attribution as shap
from weekcast.operators.association import phik_from_chi2, phik_matrix
from weekcast.operators.boxcox import boxcox_lambda
from weekcast.operators.permutation import permutation_importance
from weekcast.operators.trees import (
    Ensemble, Node, Tree, ensemble_expr, ensemble_walk_expr, traverse,
)


def leaf(v, cover):
    return Node(None, None, None, None, v, cover)


def small_ensemble():
    # Tree 0 repeats feature a on a path; feature c is used by no split.
    t0 = Tree(0, 0.7, {
        0: Node("a", 0.5, 1, 2, None, 100), 1: Node("b", 1.0, 3, 4, None, 60), 2: Node("a", 0.8, 5, 6, None, 40),
        3: leaf(1.0, 20), 4: Node("a", 0.2, 7, 8, None, 40), 5: leaf(3.0, 10), 6: leaf(-2.0, 30),
        7: leaf(0.5, 15), 8: leaf(4.0, 25),
    })
    t1 = Tree(1, 0.3, {0: Node("b", 0.9, 1, 2, None, 50), 1: leaf(-1.0, 30), 2: leaf(2.0, 20)})
    return Ensemble("m", [t0, t1], ["a", "b", "c"])


def brute_force_phi(ens, row, feats):
    def v(tree, s):
        def rec(nid):
            n = tree.nodes[nid]
            if n.feature is None:
                return n.leaf_value
            if n.feature in s:
                x = row.get(n.feature)
                return rec(n.left if x is None or x <= n.threshold else n.right)
            l, r = tree.nodes[n.left], tree.nodes[n.right]
            return (l.cover * rec(n.left) + r.cover * rec(n.right)) / n.cover
        return tree.weight * rec(0)

    k = len(feats)
    phi = {}
    for f in feats:
        others = [g for g in feats if g != f]
        total = 0.0
        for size in range(k):
            for sub in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                total += w * sum(v(t, set(sub) | {f}) - v(t, set(sub)) for t in ens.trees)
        phi[f] = total
    return phi


@pytest.fixture()
def rows(spark):
    rnd = random.Random(3)
    data = [(i, rnd.random() if i % 7 else None, rnd.random() * 2, rnd.random()) for i in range(60)]
    return spark.createDataFrame(data, "id long, a double, b double, c double")


def test_scorers_agree_with_traversal(rows):
    ens = small_ensemble()
    got = rows.select("id", "a", "b", "c", ensemble_expr(ens).alias("p1"), ensemble_walk_expr(ens).alias("p2"))
    for r in got.collect():
        expected = sum(t.weight * traverse(t, r.asDict()) for t in ens.trees)
        assert r["p1"] == pytest.approx(expected, abs=1e-12)
        assert r["p2"] == pytest.approx(expected, abs=1e-12)


def test_walking_scores_many_rows_at_a_time(rows):
    plan = rows.select(ensemble_walk_expr(small_ensemble()))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "lambda" not in plan


def test_attributions_equal_brute_force_and_add_up(rows):
    ens = small_ensemble()
    feats = ["a", "b", "c"]
    attr = shap.tree_attributions(rows, ens, feats, ["id"]).collect()
    by_row = {}
    for r in attr:
        by_row.setdefault(r["id"], {})[r["feature"]] = r
    for raw in rows.collect():
        phi = brute_force_phi(ens, raw.asDict(), feats)
        got = by_row[raw["id"]]
        for f in feats:
            assert got[f]["phi"] == pytest.approx(phi[f], abs=1e-12)
        assert got["c"]["phi"] == 0.0
        prediction = sum(t.weight * traverse(t, raw.asDict()) for t in ens.trees)
        total = got["a"]["base_value"] + sum(got[f]["phi"] for f in feats)
        assert total == pytest.approx(prediction, abs=1e-9)


def test_permutation_importance_unused_feature_is_zero(spark):
    rnd = random.Random(5)
    data = []
    for i in range(400):
        a, b = rnd.random(), rnd.random()
        data.append((i, a, b, (2.0 if a > 0.5 else 1.0) + 0.01 * rnd.random()))
    df = spark.createDataFrame(data, "id long, a double, b double, y double")
    ens = Ensemble("m", [Tree(0, 1.0, {0: Node("a", 0.5, 1, 2, None, 400), 1: leaf(1.0, 200), 2: leaf(2.0, 200)})])
    first = {r["feature"]: r for r in permutation_importance(df, ens, ["a", "b"], "y", ["id"], bucket_rows=150).collect()}
    again = {r["feature"]: r for r in permutation_importance(df, ens, ["a", "b"], "y", ["id"], bucket_rows=150).collect()}
    assert first["b"]["importance_mean"] == 0.0 and first["b"]["importance_std"] == 0.0
    # Shuffling the only driver of a two-level target removes about half the explained variance twice over.
    assert first["a"]["importance_mean"] > 1.0
    assert first == again


def test_boxcox_lambda_matches_a_fine_search(spark):
    rng = np.random.default_rng(0)
    groups = {1: rng.lognormal(10, 0.3, 200), 2: rng.gamma(2, 3, 150), 3: np.r_[0.0, rng.uniform(1, 5, 50)]}
    rows = [(g, float(v)) for g, a in groups.items() for v in a] + [(4, 5.0), (4, 5.0), (5, -1.0), (5, 2.0)]
    got = {r["g"]: r for r in boxcox_lambda(spark.createDataFrame(rows, "g int, x double"), ["g"], "x").collect()}

    def llf(x, lam):
        z = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
        return (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(z.var())

    for g, a in groups.items():
        a = a + (1e-6 if a.min() <= 0 else 0.0)
        a = a / np.exp(np.log(a).mean())
        grid = np.linspace(-5, 5, 10001)
        best = grid[int(np.nanargmax([llf(a, lam) for lam in grid]))]
        fine = np.linspace(best - 0.002, best + 0.002, 4001)
        best = fine[int(np.nanargmax([llf(a, lam) for lam in fine]))]
        assert got[g]["lambda"] == pytest.approx(best, abs=1e-4)
    assert got[1]["shift"] == 0.0 and got[3]["shift"] == 1e-6
    assert got[4]["lambda"] is None  # all values equal
    assert got[5]["lambda"] is None  # still non-positive after the shift


def test_phik_recovers_correlation(spark):
    rng = np.random.default_rng(7)
    n = 20000
    cols = {}
    for name, rho in [("r0", 0.0), ("r5", 0.5), ("r9", -0.9)]:
        xy = rng.multivariate_normal([0, 0], [[1, rho], [rho, 1]], n)
        cols[f"{name}_x"], cols[f"{name}_y"] = xy[:, 0], xy[:, 1]
    rows = [tuple(float(cols[k][i]) for k in cols) + (1.0,) for i in range(n)]
    names = list(cols) + ["const"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    m = {(r["col_a"], r["col_b"]): r["phik"] for r in phik_matrix(df, names).collect()}
    assert m[("r0_x", "r0_y")] < 0.05
    assert m[("r5_x", "r5_y")] == pytest.approx(0.5, abs=0.05)
    assert m[("r9_x", "r9_y")] == pytest.approx(0.9, abs=0.05)
    assert m[("r5_x", "r5_y")] == m[("r5_y", "r5_x")]
    assert m[("r5_x", "r5_x")] == 1.0
    assert m[("const", "r5_x")] is None
    assert all(v is None or 0.0 <= v <= 1.0 for v in m.values())


def test_phik_bounds():
    assert phik_from_chi2(0.0, 100, 10, 10) == 0.0
    assert phik_from_chi2(900.0, 100, 10, 10) == 1.0
    assert phik_from_chi2(10.0, 100, 1, 10) is None
