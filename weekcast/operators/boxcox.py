"""Box-Cox transform with a maximum-likelihood lambda per group.

The profile log-likelihood is concave in lambda, so its maximum lies where the slope changes
sign. With ``v = (ln x - mean) / s`` and ``t = lambda * s`` the likelihood falls as the variance of
``z = (exp(t v) - 1) / t`` grows, and the slope of that variance is an ordinary aggregate:
``cov(z, dz/dt) / var(z)``. Each pass computes it at a few points of every group's bracket in one
grouped aggregation, and keeps the gap in which the sign changes. Rows are never copied for a
candidate, and no group is collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.exprs import ratio
from weekcast.session import materialize

SHIFT = 1e-6
#: The first points at which slopes are taken; the best t grows at most with the root of a group's size.
FIRST_POINTS = (-1e6, -1e3, -30.0, -3.0, -0.5, 0.5, 3.0, 30.0, 1e3, 1e6)
#: Each further pass looks this far, in widths of the bracket, around the point where a straight line crosses zero.
AROUND = (-0.1, -0.01, -0.001, 0.001, 0.01, 0.1)
#: Brackets this narrow, relative to t where that is above 1, are finished by the straight line.
NARROW = 1e-2


def _z(x: Column, lam: Column) -> Column:
    return F.when(F.abs(lam) < F.lit(1e-12), F.log(x)).otherwise((F.pow(x, lam) - 1) / lam)


def _slope(v: Column, t: Column, low: Column, high: Column) -> Column:
    """How fast the logarithm of the transformed values' spread grows at ``t``; ``v`` lies in [low, high].

    Constants and positive factors of z cancel out, so the largest exponential is scaled to 1.
    Where all exponents are tiny, the first terms of the series are exact enough and lose no digits.
    """
    reach = F.greatest(t * low, t * high)
    flat = F.greatest(F.abs(t * low), F.abs(t * high)) < 1e-3
    w = F.exp(t * v - reach)
    z = F.when(flat, v + t * v * v / 2).otherwise(w)
    dz = F.when(flat, v * v / 2 + t * v * v * v / 3).otherwise((t * v - 1) * w)
    scale = F.when(F.first(flat), F.lit(1.0)).otherwise(F.first(t))
    return F.covar_pop(z, dz) / (scale * F.var_pop(z))


def _slopes(rows: DataFrame, groups: list[str], points: list[Column], *known: str) -> DataFrame:
    """Per group the neighbouring points ``_a`` and ``_b`` between which the slope turns positive.

    ``known`` names the first and last point's slopes where an earlier pass has computed them.
    """
    low, high = F.col("_low"), F.col("_high")
    at = [F.struct(F.first(t).alias("t"), _slope(F.col("_v"), t, low, high).alias("d")) for t in points]
    if known:
        at = [F.first(known[0]), *at, F.first(known[1])]
    slopes = rows.groupBy(*groups).agg(F.array(*at).alias("_at"))
    left = F.greatest(F.lit(1), F.least(F.size(F.filter("_at", lambda p: p["d"] <= 0)), F.size("_at") - 1))
    return materialize(slopes.select(*groups, F.get("_at", left - 1).alias("_a"), F.get("_at", left).alias("_b")), "boxcox")


def _best(rows: DataFrame, groups: list[str]) -> DataFrame:
    """``_t`` per group of the standardised logarithms ``_v``."""
    first, last, width = F.col("_a.t"), F.col("_b.t"), F.col("_b.t") - F.col("_a.t")
    share = F.coalesce(ratio(-F.col("_a.d"), F.col("_b.d") - F.col("_a.d")), F.lit(0.5))
    crossing = first + F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * width
    wide = width > NARROW * F.greatest(F.lit(1.0), F.abs(first))
    found = []
    ends = _slopes(rows, groups, [F.lit(t) for t in FIRST_POINTS])
    while True:
        found.append(ends.where(~wide))
        if (open_ := ends.where(wide)).isEmpty():
            break
        # The middle is among the points, so that a bracket at least halves.
        points = F.array_sort(F.array((first + last) / 2, *[F.greatest(first, F.least(last, crossing + width * F.lit(d))) for d in AROUND]))
        asked = open_.withColumn("_t", points)
        ends = _slopes(rows.join(asked, groups), groups, [F.get("_t", F.lit(i)) for i in range(len(AROUND) + 1)], "_a", "_b")
    return reduce(DataFrame.unionByName, found).select(*groups, crossing.alias("_t"))


def boxcox_lambda(values: DataFrame, groups: Sequence[str], x: str) -> DataFrame:
    """Per group: n, shift, lambda (NULL when undefined) for the non-NULL ``x``."""
    groups = list(groups)
    obs = values.filter(F.col(x).isNotNull()).select(*groups, F.col(x).cast("double").alias("_x"))
    obs = materialize(obs, "boxcox")
    logs = {"": F.log("_x"), "_shifted": F.log(F.col("_x") + SHIFT)}
    stats = obs.groupBy(*groups).agg(
        F.count("_x").alias("_n"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
        *[f(log).alias(f"_{name}{kind}") for kind, log in logs.items() for name, f in (("mean", F.avg), ("s", F.stddev_pop))],
    )
    low = F.col("_min") <= 0
    stats = stats.select(
        *groups,
        "_n",
        "_min",
        "_max",
        F.when(low, F.lit(SHIFT)).otherwise(F.lit(0.0)).alias("shift"),
        *[F.when(low, F.col(f"_{name}_shifted")).otherwise(F.col(f"_{name}")).alias(f"_{name}") for name in ("mean", "s")],
    )
    valid = (F.col("_min") + F.col("shift") > 0) & (F.col("_n") >= 2) & (F.col("_min") < F.col("_max")) & (F.col("_s") > 0)
    stats = materialize(stats.withColumn("_valid", valid), "boxcox")

    def standard(value: str) -> Column:
        return (F.log(F.col(value) + F.col("shift")) - F.col("_mean")) / F.col("_s")

    rows = obs.join(stats.filter("_valid"), groups)
    rows = rows.select(*groups, standard("_x").alias("_v"), standard("_min").alias("_low"), standard("_max").alias("_high"))
    return stats.join(_best(rows, groups), groups, "left").select(
        *groups, F.col("_n").alias("n"), "shift", (F.col("_t") / F.col("_s")).alias("lambda")
    )


def boxcox_transform(values: DataFrame, groups: Sequence[str], x: str) -> DataFrame:
    """Adds shift, lambda and transformed to every row with non-NULL ``x``.

    Where lambda is undefined the transformed value is the unshifted input.
    """
    groups = list(groups)
    lam = boxcox_lambda(values, groups, x).select(*groups, "shift", "lambda")
    rows = values.filter(F.col(x).isNotNull()).join(lam, groups, "left")
    shifted = F.col(x) + F.col("shift")
    return rows.withColumn(
        "transformed",
        F.when(F.col("lambda").isNull(), F.col(x).cast("double")).otherwise(_z(shifted, F.col("lambda"))),
    )
