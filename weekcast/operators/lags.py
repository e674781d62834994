"""Which measures move ahead of sales growth, and by how many weeks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.exprs import nan_to_null, ratio
from weekcast.operators.series import growth_ratio, series_window

COMPETITORS = 13
MEASURES = (
    "distribution", "prescriptions", "illness", "price_index", "tv_grp", "tv_spend", "tv_reach", "digital_spend",
    "radio_spend", "search_volume", *[f"competitor_{i}" for i in range(1, COMPETITORS + 1)],
)
MAX_LAG = 20


def lagged_correlations(growth: np.ndarray, measures: np.ndarray, starts: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and Pearson correlation of growth with each column of ``measures`` ``lag`` rows earlier.

    Series lie one after another, from ``starts``; NaN marks missing values. The correlation is NaN
    where growth or measure has fewer than two distinct values among a series' pairs.
    """
    sizes = np.diff(np.append(starts, len(growth)))
    place = np.arange(len(growth)) - np.repeat(starts, sizes)
    x = np.where((place >= lag)[:, None], np.roll(measures, lag, axis=0), np.nan)
    y = np.broadcast_to(growth[:, None], x.shape)
    both = ~(np.isnan(x) | np.isnan(y))
    n = np.add.reduceat(both, starts, axis=0, dtype=np.int64)
    varies, centred = np.ones(n.shape, bool), []
    for values in (x, y):
        low = np.minimum.reduceat(np.where(both, values, np.inf), starts, axis=0)
        varies &= low < np.maximum.reduceat(np.where(both, values, -np.inf), starts, axis=0)
        mean = np.add.reduceat(np.where(both, values, 0.0), starts, axis=0) / np.maximum(n, 1)
        centred.append(np.where(both, values - np.repeat(mean, sizes, axis=0), 0.0))
    xy, xx, yy = (np.add.reduceat(a * b, starts, axis=0) for a, b in ((centred[0], centred[1]), (centred[0],) * 2, (centred[1],) * 2))
    with np.errstate(divide="ignore", invalid="ignore"):
        return n, np.where(varies, xy / (np.sqrt(xx) * np.sqrt(yy)), np.nan)


def _correlate(max_lag: int):
    """Correlations of whole series, from batches of rows in which series follow one another."""

    def of_series(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        if not len(rows):
            return
        starts = np.flatnonzero(rows["begins"].to_numpy())
        growth = rows["growth"].to_numpy()
        measures = rows["measures"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(growth), -1)
        ids = rows["series_id"].combine_chunks().take(pa.array(starts))
        for lag in range(1, max_lag + 1):
            n, r = lagged_correlations(growth, measures, starts, lag)
            s, m = np.nonzero(~np.isnan(r))
            found = [ids.take(pa.array(s)), pa.array(m, pa.int32()), pa.array(np.full(len(s), lag), pa.int32()), pa.array(n[s, m]), pa.array(r[s, m])]
            yield pa.RecordBatch.from_arrays(found, ["series_id", "measure", "lag", "n", "r"])

    def correlate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            begins = np.flatnonzero(batch.column("begins").to_numpy(zero_copy_only=False))
            if len(begins):
                yield from of_series([*held, batch.slice(0, begins[-1])])
                held, batch = [], batch.slice(begins[-1])
            held.append(batch)
        if held:
            yield from of_series(held)

    return correlate


def series_correlations(panel: DataFrame, measures: Sequence[str] = MEASURES, max_lag: int = MAX_LAG) -> DataFrame:
    """``(series_id, measure, lag, n, r)`` wherever sales growth and the lagged measure correlate at all.

    Rows reach Python in the order of series and weeks, and a task holds one batch of them at a time,
    however many series it has.
    """
    panel = panel.withColumns({f"competitor_{i}": F.get("competitor_spend", F.lit(i - 1)) for i in range(1, COMPETITORS + 1)})
    values = F.array(*[nan_to_null(F.col(m).cast("double")) for m in measures])
    w = series_window()
    rows = panel.select(
        "series_id",
        "week_start",
        (F.row_number().over(w) == 1).alias("begins"),
        nan_to_null(growth_ratio("sales", w)).alias("growth"),
        values.alias("measures"),
    ).sortWithinPartitions("series_id", "week_start")
    kind = panel.schema["series_id"].dataType.simpleString()
    found = rows.drop("week_start").mapInArrow(_correlate(max_lag), f"series_id {kind}, measure int, lag int, n long, r double")
    names = F.array(*map(F.lit, measures))
    return found.withColumn("measure", F.get(names, F.col("measure")))


def lag_screen(correlations: DataFrame, measures: Sequence[str] = MEASURES, max_lag: int = MAX_LAG) -> DataFrame:
    """One row per measure and lag: the mean correlation weighted by rows, the strongest lag of each measure marked."""
    pooled = correlations.groupBy("measure", "lag").agg(
        F.count("*").alias("n_series"), F.sum("n").alias("n_pairs"), ratio(F.sum(F.col("r") * F.col("n")), F.sum("n")).alias("r")
    )
    grid = correlations.sparkSession.range(1, max_lag + 1).select(
        F.explode(F.array(*map(F.lit, measures))).alias("measure"), F.col("id").cast("int").alias("lag")
    )
    by_strength = Window.partitionBy("measure").orderBy(F.abs("r").desc_nulls_last(), "lag")
    return grid.join(pooled, ["measure", "lag"], "left").select(
        "measure",
        "lag",
        F.coalesce("n_series", F.lit(0)).cast("long").alias("n_series"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        "r",
        ((F.row_number().over(by_strength) == 1) & F.col("r").isNotNull()).alias("strongest"),
    )
