"""Ranges around the revenue forecasts, taken from how far earlier forecasts were off."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import forecast as fc
from weekcast.operators.quantiles import exact_quantiles
from weekcast.operators.series import series_window
from weekcast.operators.trees import Ensemble
from weekcast.plans.common import DEFAULT_CUTOFF, bank, output_dir, panel, stage
from weekcast.plans.forecasting import SALES_MODELS

#: Every fourth week of the last year with observed sales.
CUTOFFS = tuple(str(dt.date.fromisoformat(DEFAULT_CUTOFF) - dt.timedelta(days=28 * k)) for k in reversed(range(13)))
#: Eight of ten values lie between these shares of all ratios.
SHARES = {"low": 0.1, "high": 0.9}
#: About how many rows, over all trials, a task sorts.
TRIAL_ROWS = 2_000_000


def trials(p: DataFrame, models: dict[str, Ensemble], cutoffs: Sequence[str] = CUTOFFS) -> DataFrame:
    """The forecasts made as of each of ``cutoffs``, with the actual sales of their weeks.

    A trial sees no value after its cutoff. All trials of a series stay in the task that holds the series,
    so tasks are as many as the rows of all trials need, not just those of the panel.
    """
    measures = ("sales", "illness", "search_volume")
    tasks = max(p.sparkSession.sparkContext.defaultParallelism, math.ceil(p.count() * len(cutoffs) / TRIAL_ROWS))
    known = p.select("series_id", "week_start", "week_no", *measures).repartition(tasks, "series_id")
    dates = F.array(*[F.lit(c).cast("date") for c in cutoffs])
    # The first row after a cutoff stays without its measures: it is the week that follows the anchor.
    since = F.coalesce(F.lag("week_start", 1).over(series_window()), F.col("week_start"))
    asof = known.withColumn("_since", since).withColumn("cutoff", F.explode(F.filter(dates, lambda c: c >= F.col("_since"))))
    asof = fc.mask_after(asof, F.col("cutoff"), measures).drop("_since")
    made = fc.forecast_sales(asof, models, keys=["series_id", "cutoff"])
    actual = p.select("series_id", "week_start", F.col("sales").alias("actual"))
    return made.join(actual, ["series_id", "week_start"], "left").select(
        "cutoff", "series_id", "horizon", "week_start", "forecast", "actual"
    )


def ratio_ranges(made: DataFrame, last: str = CUTOFFS[-1]) -> DataFrame:
    """Per horizon: ``n_pairs``, the ``low`` and ``high`` ratio of actual to forecast, and their ``coverage``.

    The coverage is the share of the ``last`` trial's ratios inside a range drawn only from sales known at its cutoff.
    """
    pairs = made.where("actual is not null and forecast > 0").withColumn("ratio", F.col("actual") / F.col("forecast"))
    cutoff = F.lit(last).cast("date")
    everything = exact_quantiles(pairs, ["horizon"], "ratio", SHARES).withColumnRenamed("n", "n_pairs")
    earlier = exact_quantiles(pairs.where(F.col("week_start") <= cutoff), ["horizon"], "ratio", SHARES)
    held = F.col("ratio").between(F.col("low"), F.col("high")).cast("int")
    coverage = pairs.where(F.col("cutoff") == cutoff).join(earlier, "horizon").groupBy("horizon").agg(F.avg(held).alias("coverage"))
    return everything.join(coverage, "horizon", "left")


def with_ranges(forecasts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each forecast with the range its horizon's earlier ratios give it."""
    return forecasts.join(ranges, "horizon", "left").select(
        "series_id",
        "horizon",
        "week_start",
        "forecast",
        (F.col("forecast") * F.col("low")).alias("lower"),
        (F.col("forecast") * F.col("high")).alias("upper"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        "coverage",
    )


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecasts with ranges that held eight of ten actual values in 13 trials; the trials are written."""
    out = output_dir(spark, "forecast_ranges")
    models = bank(spark, data_dir, SALES_MODELS)
    p = stage(panel(spark, data_dir), out + "/panel")
    made = stage(trials(p, models), out + "/trials")
    return with_ranges(fc.forecast_sales(p, models), ratio_ranges(made))
