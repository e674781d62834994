"""Inputs shared by the jobs: the clean panel and the given model bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators.trees import Ensemble, load_ensembles
from weekcast.session import run_dir
from weekcast.sources.panel import clean_panel
from weekcast.sources.tables import read_table

DEFAULT_CUTOFF = "2023-08-28"


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_panel")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of the folder's weekly deliveries."""
    return clean_panel(raw_panel(spark, data_dir))


def bank(spark: SparkSession, data_dir: str, names=None) -> dict[str, Ensemble]:
    """The given tree bank (``model_trees`` and ``model_inputs``)."""
    return load_ensembles(read_table(spark, data_dir, "model_trees"), read_table(spark, data_dir, "model_inputs"), names)


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a run of ``job`` writes its tables (under the shared folder)."""
    return run_dir(spark, job)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
