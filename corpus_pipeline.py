"""Prepare a documents table for training, stage by stage.

Each stage takes the documents that the stage before kept and returns those
that it keeps, with the same columns. The last stage returns where every piece
of every remaining document goes in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.block_naming import exact_duplicates
from basketry.llm.decontamination import contained_items
from basketry.llm.importance_resampling import good_labels, importance_sample
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.packing import packed_documents
from basketry.llm.storage import sized, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the documents whose ids are in `dropped`."""
    return docs.join(sized(stored(dropped.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike those labelled good."""
    labels = good_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, importance_sample(docs, labels).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return docs
