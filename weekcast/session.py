"""Session helpers: configuration defaults and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "weekcast", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> SparkSession:
    """Send this package to the session's Python workers, once per application.

    Functions that run in tasks are then importable there, whatever folder the application starts in.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="weekcast-"), "weekcast")
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(sc.applicationId)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, else the SparkContext's checkpoint
    directory. A session running in local mode with neither set gets a fresh
    temporary folder (on one machine that folder is shared by every task); on a
    cluster an unset folder is an error, because a machine-local path would not
    survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object store or HDFS path)"
            )
        key = sc.applicationId
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="weekcast-")
        path = _LOCAL_DIRS[key]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder."""
    return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "weekcast", job, uuid.uuid4().hex[:12])


def materialize(df, label: str = "stage"):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint but computes the input a single
    time, and the copy survives the loss of any executor.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
