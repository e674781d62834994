"""The corpus pipeline: from raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.decontaminate import benchmark_overlaps
from weekcast.llm.language import detect_language, fit
from weekcast.llm.packing import pack_documents
from weekcast.llm.repeats import remove_repeats
from weekcast.llm.simhash import near_duplicates
from weekcast.llm.text import corpus_table
from weekcast.session import materialize, ship_package


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are written in some language; those without a letter go."""
    ship_package(spark)
    if docs.where("lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(detect_language(docs, fit(docs))["lang"] != "und")


def distinct_rows(docs: DataFrame) -> DataFrame:
    """One row for each id and text; only rows that repeat are shuffled."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = materialize(keyed.groupBy("_row").count().where("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return docs
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(repeated, "_row", "left_anti").unionByName(once).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Rows that repeat with the same id and text count once; other rows without an id stay.
    """
    ship_package(spark)
    docs = distinct_rows(docs)
    later = near_duplicates(docs, shingle=4, distance=4).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 400 bytes or more that occur again; documents of which nothing is left go."""
    ship_package(spark)
    cut = remove_repeats(docs, 400, as_text=True)
    kept = cut.where("n_removed = 0 or trim(kept) <> ''")
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that share no passage with the evaluation set."""
    return docs.where(F.size(benchmark_overlaps(docs, corpus_table(spark, data_dir, "benchmark"))) == 0)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences of 1024."""
    ship_package(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated strings", without_repeats),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read by the next."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
