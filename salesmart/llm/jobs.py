"""Runnable corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

A tables folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontaminate,
    line_dedup,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    sharding,
    token_alignment,
    toxicity,
    training_order,
    url_filter,
    vector_search,
)
from salesmart.session import fresh_folder
from salesmart.sources.tables import table_path

# Weights that the sources of a mix take in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
# Where vocabulary files lie unless a job is told otherwise, and those that jobs read.
TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 equal shards of a weighted hash tree, and where a 17th would take them."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"), sharding.even_tree(16))


def write_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token shards in training order; returns the index of their sequences."""
    return materialise(table(spark, tables_dir, "documents"))


def materialise(docs: DataFrame, tokenizer_dir: str = TOKENIZER_DIR) -> DataFrame:
    """Token shards of ``docs`` in a fresh shared folder, and their index.

    The driver reads the rank file in ``tokenizer_dir`` and sends it to the tasks.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-shards")
    ranks = training_order.read_ranks(os.path.join(tokenizer_dir, RANK_FILE))
    return training_order.read_index(spark, folder, training_order.write_training_order(docs, folder, ranks))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 80 % similar or more."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=80)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items."""
    return decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes of each document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def held_out(parts: int, part: int) -> Column:
    """Documents whose id's CRC-32 leaves ``part`` modulo ``parts``: their labels are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every text, and whether the base rules and a learned decision list keep it."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality_model.score_quality(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), held_out(3, 1)
    )


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, with the labelled documents nearest to it."""
    return toxicity.score_toxicity(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), held_out(5, 0)
    )


# Hosts and paths whose pages are taken or left out whatever their text.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the character models."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, exactly or up to one word."""
    return line_dedup.repeated_lines(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches, by integer inner product, of every vector whose id is divisible by 50."""
    vectors = vector_search.scaled(table(spark, tables_dir, "embeddings"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str = TOKENIZER_DIR) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document.

    The driver reads both vocabulary files and sends them to the tasks.
    """
    ranks = training_order.read_ranks(os.path.join(tokenizer_dir, RANK_FILE))
    with open(os.path.join(tokenizer_dir, PIECE_FILE), "rb") as file:
        documents, _ = token_alignment.align_tokens(table(spark, tables_dir, "documents"), ranks, file.read())
    return documents
