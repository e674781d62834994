"""What planned advertising brings in, and when more of it would help most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.exprs import ratio
from weekcast.operators import forecast as fc
from weekcast.operators import media
from weekcast.operators.trees import Ensemble
from weekcast.plans.common import bank, output_dir, panel, stage
from weekcast.plans.explanation import growth_model
from weekcast.plans.forecasting import ILLNESS_MODELS
from weekcast.session import ship_package

CHANNELS = {"tv": "tv_spend", "digital": "digital_spend"}
BUDGET = 1_000_000.0


def channel_sales(plans: DataFrame, model: Ensemble) -> DataFrame:
    """Simulated sales of every planned week: as planned, and without each channel's spend."""
    cases = [F.struct(F.lit("planned").alias("case"), F.col("rows").alias("rows"))]
    cases += [F.struct(F.lit(c).alias("case"), media.changed(m, lambda r: F.lit(0.0)).alias("rows")) for c, m in CHANNELS.items()]
    sales = media.simulated(plans.select("series_id", F.inline(F.array(*cases))), model)
    weeks = sales.select("series_id", "case", F.inline(F.arrays_zip(media.planned_rows(F.col("rows")).alias("row"), F.col("simulated").alias("simulated"))))
    return weeks.select("series_id", "case", "row.week_start", *[f"row.{m}" for m in CHANNELS.values()], "simulated")


def channel_values(sales: DataFrame) -> DataFrame:
    """Cost and effect of each channel over a series' whole plan."""
    planned = F.col("case") == "planned"
    sums = sales.groupBy("series_id").agg(
        F.count(F.when(planned, 1)).cast("int").alias("n_weeks"),
        F.sum(F.when(planned, F.col("simulated"))).alias("sales_rub"),
        *[F.sum(F.when(planned, F.col(m))).alias(f"_cost_{c}") for c, m in CHANNELS.items()],
        *[F.sum(F.when(F.col("case") == c, F.col("simulated"))).alias(f"_without_{c}") for c in CHANNELS],
    )
    each = [F.struct(F.lit(c).alias("channel"), F.col(f"_cost_{c}").alias("cost_rub"), F.col(f"_without_{c}").alias("sales_without_rub")) for c in CHANNELS]
    rows = sums.select("series_id", "n_weeks", "sales_rub", F.inline(F.array(*each)))
    rows = rows.withColumn("effect_rub", F.round(F.col("sales_rub") - F.col("sales_without_rub"), 2))
    return rows.select(
        "series_id", "channel", "n_weeks", "cost_rub", "sales_rub", "sales_without_rub", "effect_rub",
        ratio("effect_rub", "cost_rub").alias("per_rouble"),
    )


def timing(plans: DataFrame, model: Ensemble, budget: float = BUDGET) -> DataFrame:
    """What ``budget`` more for TV in one planned week adds to the sales of the whole plan, for each week."""
    last = F.element_at("rows", -1)["place"]
    case = plans.withColumn("case", F.explode(F.sequence(F.lit(-1), last)))  # -1: the plan as it is
    extra = media.changed("tv_spend", lambda r: r["tv_spend"] + F.when(r["place"] == F.col("case"), F.lit(float(budget))).otherwise(F.lit(0.0)))
    sales = media.simulated(case.withColumn("rows", extra), model)
    total = F.aggregate("simulated", F.lit(0.0), lambda a, b: a + b)
    row = F.filter("rows", lambda r: r["place"] == F.col("case"))
    totals = sales.select("series_id", "case", F.get(row, F.lit(0)).alias("row"), total.alias("total"))
    plain = F.max(F.when(F.col("case") == -1, F.col("total"))).over(Window.partitionBy("series_id"))
    gains = totals.withColumn("extra_rub", F.round(F.col("total") - plain, 2)).where("case >= 0")
    best = Window.partitionBy("series_id").orderBy(F.col("extra_rub").desc_nulls_last(), "row.week_start")
    return gains.select("series_id", "row.week_start", "row.illness", "extra_rub", F.row_number().over(best).alias("rank"))


def series_plans(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The known and planned weeks of every series of the folder, written once."""
    p = stage(panel(spark, data_dir), out + "/panel")
    return stage(media.plans(p, fc.forecast_illness(p, bank(spark, data_dir, ILLNESS_MODELS))), out + "/plans")


def media_plan_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What planned TV and digital advertising costs and brings in; the simulated weeks are written."""
    out = output_dir(ship_package(spark), "media_plan_value")
    sales = channel_sales(series_plans(spark, data_dir, out), growth_model(spark, data_dir))
    return channel_values(stage(sales, out + "/sales"))


def campaign_timing(spark: SparkSession, data_dir: str, budget: float = BUDGET) -> DataFrame:
    """The planned weeks of each series, ranked by what more TV advertising in them would bring in."""
    out = output_dir(ship_package(spark), "campaign_timing")
    return timing(series_plans(spark, data_dir, out), growth_model(spark, data_dir), budget)
