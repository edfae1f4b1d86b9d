"""Prepares a document table for language-model training.

Low-quality texts go first, then the lines that sites repeat, near copies, and documents
with benchmark passages; what is left is tokenized.  Each stage is a function of the
session, the documents so far and the folder of the input tables.  Its result is written
as Parquet to the cluster's shared folder and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erp_marts.llm import boilerplate, bpe, decontamination, jaccard, quality
from erp_marts.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_texts(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return boilerplate.clean_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.round_trip(docs, keep_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
