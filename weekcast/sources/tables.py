"""Locating input tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A glob naming the table, usable as a file-stream source path.

    A file stream needs a directory or a glob; the glob matches the table whether
    it is stored as one file or as a folder of part files.
    """
    return os.path.join(data_dir.rstrip("/"), f"{name}.parque[t]")
