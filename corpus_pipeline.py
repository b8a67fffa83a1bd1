"""From raw documents to token shards in training order, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result to the shared folder and reads it again, so a lost
executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontaminate, jobs, mixing, near_dedup, quality_model
from salesmart.session import fresh_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the rule ensemble scores as good."""
    return quality_model.good_documents(docs, jobs.table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have."""
    return decontaminate.remove_passages(docs, jobs.table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def write_token_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards in training order; returns the index of their sequences."""
    return jobs.materialise(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
