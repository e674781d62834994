"""Binned contingency tables, Pearson chi-square and phi-K association.

Every column is cut into equal-width bins between its minimum and maximum.
Counting is pure Spark: each row emits one (pair, bin_a, bin_b) cell per column
pair, and map-side partial aggregation folds those into at most bins^2 cells
per pair per task before the shuffle, so the exchanged data is tiny whatever
the row count. Only the per-pair solve from chi-square to phi-K (a handful of
numbers per pair) runs in Python, as a grouped pandas function.

Baak, Koopman, Snoek, Klous (2018), "A new correlation coefficient between
categorical, ordinal and interval variables with Pearson characteristics",
arXiv:1811.11440.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import ensure_checkpoint_dir, materialize

# The per-pair solver runs in Python workers; ship this module's code with the
# task so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 10
EDGE = 5.0


def bin_columns(rows: DataFrame, cols: Sequence[str], bins: int = BINS) -> DataFrame:
    """Replace each column by its 0-based equal-width bin (capped at bins - 1).

    A constant column puts every row in bin 0. The minimum and maximum of each
    column come from one aggregate row.
    """
    agg = rows.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        lo, hi = agg[f"lo{i}"], agg[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            expr = F.when(F.col(c).isNotNull(), F.lit(0))
        else:
            scaled = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo)))
            expr = F.least(scaled, F.lit(bins - 1)).cast("int")
        out.append(expr.alias(c))
    return rows.select(*out)


def contingency_cells(binned: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cell counts (col_a, col_b, bin_a, bin_b, o) for every pair with col_a < col_b."""
    pairs = [(a, b) for a, b in combinations(sorted(cols), 2)]
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
            for a, b in pairs
        ]
    )
    long = binned.select(F.inline(cells)).filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("o"))


def chi_square(cells: DataFrame) -> DataFrame:
    """Per pair: n, occupied bins of each side and Pearson chi-square."""
    from pyspark.sql import Window

    pair = ["col_a", "col_b"]
    r = F.sum("o").over(Window.partitionBy(*pair, "bin_a"))
    c = F.sum("o").over(Window.partitionBy(*pair, "bin_b"))
    with_totals = cells.withColumn("_r", r).withColumn("_c", c)
    agg = with_totals.groupBy(*pair).agg(
        F.sum("o").alias("n"),
        F.countDistinct("bin_a").alias("bins_a"),
        F.countDistinct("bin_b").alias("bins_b"),
        F.sum(F.col("o") * F.col("o") / (F.col("_r") * F.col("_c"))).alias("_s"),
    )
    return agg.select(
        *pair,
        F.col("n").cast("long"),
        F.col("bins_a").cast("int"),
        F.col("bins_b").cast("int"),
        (F.col("n") * (F.col("_s") - 1)).alias("chi2"),
    )


# ---------------------------------------------------------------------------
# chi-square -> phi-K for one pair (runs inside a grouped pandas function)

_GL_X, _GL_W = np.polynomial.legendre.leggauss(32)

# Chebyshev coefficients of the complementary error function approximation
# erfc(z) ~ t * exp(-z^2 + P(t)), t = 1 / (1 + z / 2), fractional error < 1.2e-7
# (Press et al., Numerical Recipes, function erfcc).
_ERFC_COEFFS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)


def _erfc(x: np.ndarray) -> np.ndarray:
    z = np.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = np.zeros_like(t)
    for c in reversed(_ERFC_COEFFS):
        poly = poly * t + c
    ans = t * np.exp(-z * z + poly)
    return np.where(x >= 0, ans, 2.0 - ans)


def _cdf(x) -> np.ndarray:
    """Standard normal distribution function, vectorised; exact at +-infinity."""
    x = np.asarray(x, dtype=float)
    with np.errstate(over="ignore", invalid="ignore"):
        out = 0.5 * _erfc(-x / math.sqrt(2.0))
    out = np.where(np.isposinf(x), 1.0, out)
    return np.where(np.isneginf(x), 0.0, out)


def bivariate_cells(rho: float, nr: int, nc: int) -> np.ndarray:
    """Probabilities of a standard bivariate normal on an nr x nc grid of [-5, 5]^2.

    The outer bins extend to infinity so the cells sum to one.
    """
    xe = np.linspace(-EDGE, EDGE, nr + 1)
    ye = np.linspace(-EDGE, EDGE, nc + 1)
    xe[0], xe[-1], ye[0], ye[-1] = -np.inf, np.inf, -np.inf, np.inf
    if rho >= 1.0 - 1e-12:
        hi = np.minimum.outer(xe[1:], ye[1:])
        lo = np.maximum.outer(xe[:-1], ye[:-1])
        return np.clip(_cdf(hi) - _cdf(lo), 0.0, None) * (hi > lo)
    s = math.sqrt(1.0 - rho * rho)
    cy = None
    out = np.zeros((nr, nc))
    for i in range(nr):
        a = max(xe[i], -EDGE - 4.0)
        b = min(xe[i + 1], EDGE + 4.0)
        x = 0.5 * (b - a) * _GL_X + 0.5 * (b + a)
        wx = 0.5 * (b - a) * _GL_W * np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)
        cy = _cdf((ye[None, :] - rho * x[:, None]) / s)
        out[i] = wx @ (cy[:, 1:] - cy[:, :-1])
    return np.clip(out, 0.0, None)


def _pearson(observed: np.ndarray, expected: np.ndarray) -> float:
    mask = expected > 0
    return float(np.sum((observed[mask] - expected[mask]) ** 2 / expected[mask]))


RHO_GRID = 201


def _bivariate_grid(rhos: np.ndarray, nr: int, nc: int) -> np.ndarray:
    """``bivariate_cells`` for many correlations below 1 at once (shape rhos x nr x nc)."""
    xe = np.linspace(-EDGE, EDGE, nr + 1)
    ye = np.linspace(-EDGE, EDGE, nc + 1)
    ye[0], ye[-1] = -np.inf, np.inf
    lo = np.r_[-EDGE - 4.0, xe[1:-1]]
    hi = np.r_[xe[1:-1], EDGE + 4.0]
    x = 0.5 * (hi - lo)[:, None] * _GL_X[None, :] + 0.5 * (hi + lo)[:, None]
    wx = 0.5 * (hi - lo)[:, None] * _GL_W[None, :] * np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)
    s = np.sqrt(1.0 - rhos * rhos)[:, None, None, None]
    z = (ye[None, None, None, :] - rhos[:, None, None, None] * x[None, :, :, None]) / s
    cy = _cdf(z)
    return np.clip(np.einsum("ij,rijk->rik", wx, cy[..., 1:] - cy[..., :-1]), 0.0, None)


def _excess_curve(nr: int, nc: int, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    """g(rho) / g(1) on a grid, g the chi-square per observation of the binned
    bivariate normal at rho against rho = 0; depends only on the table shape,
    so ``cache`` keeps one curve per shape for the pairs of a task."""
    if (nr, nc) not in cache:
        rhos = np.linspace(0.0, 1.0, RHO_GRID)
        cells = np.concatenate([_bivariate_grid(rhos[:-1], nr, nc), bivariate_cells(1.0, nr, nc)[None]])
        base = cells[0]
        mask = base > 0
        g = np.sum((cells[:, mask] - base[mask]) ** 2 / base[mask], axis=1)
        cache[(nr, nc)] = (rhos, g / g[-1] if g[-1] > 0 else g)
    return cache[(nr, nc)]


def phik_from_chi2(chi2: float, n: float, nr: int, nc: int, cache: dict | None = None) -> float | None:
    """Solve for rho >= 0 whose binned bivariate normal reproduces ``chi2``.

    The theoretical chi-square is rescaled to run from the noise pedestal
    (the chi-square expected under independence, (nr - 1)(nc - 1)) at rho = 0 to
    n * min(nr - 1, nc - 1) at rho = 1. NULL for a constant column.
    """
    if nr < 2 or nc < 2 or n <= 0:
        return None
    pedestal = float((nr - 1) * (nc - 1))
    top = n * min(nr - 1, nc - 1)
    if chi2 <= pedestal:
        return 0.0
    if chi2 >= top:
        return 1.0
    rhos, curve = _excess_curve(int(nr), int(nc), {} if cache is None else cache)
    target = (chi2 - pedestal) / (top - pedestal)
    # The curve rises monotonically from 0 to 1; invert it by interpolation.
    return float(np.interp(target, curve, rhos))


def phik_pairs(chi: DataFrame) -> DataFrame:
    """phi-K per pair from the chi-square table (one small pandas call per pair batch)."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        cache: dict = {}
        vals = [
            phik_from_chi2(float(r.chi2), float(r.n), int(r.bins_a), int(r.bins_b), cache) for r in pdf.itertuples()
        ]
        return pd.DataFrame({"col_a": pdf["col_a"], "col_b": pdf["col_b"], "phik": vals})

    return chi.groupBy("col_a").applyInPandas(solve, "col_a string, col_b string, phik double")


def phik_matrix(rows: DataFrame, cols: Sequence[str], bins: int = BINS) -> DataFrame:
    """Long symmetric matrix (col_a, col_b, phik) including the diagonal."""
    ensure_checkpoint_dir(rows.sparkSession)
    # The rows feed a min/max pass and the counting pass: compute them once.
    rows = materialize(rows.select(*cols), "association")
    binned = bin_columns(rows, cols, bins)
    chi = materialize(chi_square(contingency_cells(binned, cols)), "association")
    upper = materialize(phik_pairs(chi), "association")
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "phik")
    occupied = binned.agg(*[F.countDistinct(c).alias(c) for c in cols])
    diag = occupied.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"),
                             F.when(F.col(c) >= 2, F.lit(1.0)).alias("phik"))
                    for c in cols
                ]
            )
        ).alias("d")
    ).select("d.*")
    return upper.unionByName(lower).unionByName(diag)
