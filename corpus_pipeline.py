"""A training corpus from raw documents: good texts, each once, mixed by source and packed into sequences.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it kept, and is
written before the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm import classifier, exact, mixing, packing, queries, simhash
from adrank.llm.tables import staged, table


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(classifier.quality(F.col("text"), queries.quality_network(spark, data_dir)) >= 0.5)


def distinct_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.without_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or dropped so that the sources have their target weights."""
    return mixing.mixed(docs, mixing.by_code_point(queries.SOURCE_WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents."""
    return packing.packed_sequences(docs, queries.byte_ranks(), queries.added_tokens())


STAGES = [
    ("quality classifier", good_text),
    ("exact duplicates", distinct_text),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
