"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes the documents that the stage before it left and returns a
DataFrame, which is written as Parquet and read again before the next one. All
stages but the last return the columns of ``documents``. Nulls, empty and very
long texts, repeated rows and empty tables are handled as each operator states.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.llm import byte_bpe, decontamination, near_duplicates, quality_rules, repeated_passages
from ledgerlint.sources.store import write_snapshot


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has too."""
    return repeated_passages.keep_first_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold sizeable passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document, checked by decoding them again."""
    return byte_bpe.tokenize_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality rules", quality), ("near-duplicates", near_dedup), ("repeated passages", passage_dedup),
          ("benchmark decontamination", decontaminate), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the tokens of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_snapshot(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
