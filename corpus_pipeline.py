"""Turns raw documents into token ids: five stages, each written before the next one reads it.

``run(spark, tables_dir)`` applies all stages to the ``documents`` table of a folder that
also holds ``labels`` and ``benchmark``. All stages but the last keep the columns of
``documents``.

Null and empty texts pass every filter, as nothing speaks against them, but count as copies
of each other, so one of them stays. Repeated rows are copies too. An empty table gives no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm import bpe, decontaminate, quality, simhash, toxicity
from fleetcast.llm.common import WorkTables, prepare


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without toxic language."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    tables = WorkTables(prepare(spark), "pipeline")
    docs, read = spark.read.parquet(f"{tables_dir}/documents.parquet"), []
    for _, stage in STAGES:
        docs = tables.put(stage(spark, docs, tables_dir))
        tables.drop(*read)
        read = [docs]
    return docs
