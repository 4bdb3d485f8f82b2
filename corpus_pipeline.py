"""A corpus from raw documents to tokens, one stage after another.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run`` writes each
result as Parquet and hands the reread table to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from apportion.llm import bpe, exact_dedup, language, mixing, simhash
from apportion.llm.jobs import vocabulary_file
from apportion.sources.tables import read_table
from apportion.sources.workspace import shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is certain."""
    return language.identified(docs, language.dictionaries(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.deduplicated(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.representatives(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with their count and digests."""
    return bpe.encoded(docs, vocabulary_file())


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; the tables between them stay in the shared work folder."""
    folder = f"{shared_dir(spark)}/apportion/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
