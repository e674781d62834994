"""Merging monthly delivery batches into a stored panel table, safely re-runnable.

Each month that is not yet recorded is appended to the table as an epoch and then recorded, so a
restart goes on after the last recorded month. Reads merge the epochs on (series_id, week_start);
every ``COMPACTED`` months they are compacted into one snapshot per bucket of series, so that a month
costs its own size and not that of the table. A month is recorded with its content: deliveries that
reach it late are merged by the next call, unchanged months are skipped. The merge keeps the set of
delivery times seen per key, so applying a batch twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.exprs import utc_date
from weekcast.sources.buckets import BucketedLog, commit_mark, read_marks
from weekcast.sources.panel import type_delivery

STORED_COLUMNS = ("series_id", "week_start", "week_no", "sales", "illness", "tv_spend", "digital_spend",
                  "search_volume", "loaded_at")
KEY = ["series_id", "week_start"]
COMPACTED = 12


def batch_month(ts: F.Column) -> F.Column:
    """Calendar month (UTC) of a delivery time, as 'yyyy-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def merge_rows(rows: DataFrame) -> DataFrame:
    """One row per key: the one delivered last, the stored one among equals, with all delivery times seen."""
    newest = F.struct("loaded_at", -F.col("_epoch"))
    values = F.max_by(F.struct(*[c for c in STORED_COLUMNS if c not in KEY], "bucket"), newest)
    seen = F.array_distinct(F.flatten(F.collect_list("_seen")))
    return rows.groupBy(*KEY).agg(values.alias("_row"), seen.alias("_seen"), F.max("_epoch").alias("_epoch")).select(*KEY, "_row.*", "_seen", "_epoch")


def stored_rows(raw: DataFrame) -> DataFrame:
    """Typed deliveries in the form of the stored table, each with its own delivery time as the only one seen."""
    return type_delivery(raw).select(*STORED_COLUMNS, F.array("loaded_at").alias("_seen"), batch_month(F.col("loaded_at")).alias("_batch"))


def apply_batches(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Apply every month of ``raw`` whose deliveries are not yet recorded, in month order; return the table."""
    table, marks = BucketedLog(os.path.join(root, "table"), ["series_id"], merge_rows), os.path.join(root, "_applied")
    applied = [mark["batch"] for mark in read_marks(spark, marks)]
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    months = raw.groupBy(batch_month(F.col("loaded_at")).alias("month")).agg(F.count("*").alias("n"), content.alias("digest")).orderBy("month").collect()
    labels = {month["month"]: f"{month['month']} {month['n']} {month['digest']}" for month in months}
    new = [month for month, label in labels.items() if label not in applied]
    if new:
        epochs = {month: len(applied) + i for i, month in enumerate(new, 1)}
        number = F.create_map(*[F.lit(x) for pair in epochs.items() for x in pair])[F.col("_batch")]
        table.append_all(stored_rows(raw).where(F.col("_batch").isin(new)).withColumn("epoch", number).drop("_batch"))
        for month, epoch in epochs.items():
            commit_mark(spark, marks, epoch, {"batch": labels[month]})
        if epochs[new[-1]] // COMPACTED > len(applied) // COMPACTED:
            table.compact(spark)
    stored = table.read(spark)
    return published(stored_rows(raw.limit(0)) if stored is None else stored)


def published(stored: DataFrame) -> DataFrame:
    return stored.select(
        *STORED_COLUMNS,
        F.size("_seen").cast("int").alias("versions"),
        F.array_min("_seen").alias("first_loaded_at"),
    )
