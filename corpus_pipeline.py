"""Prepares a corpus for training: from raw documents to encoded, mixed text.

Each stage takes (spark, docs, folder) and returns the documents that go on. Its
result is written as Parquet and read again for the next stage, so that a lost
executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geopulse.llm import exact_dedup, mixing, near_dedup, pieces, quality, queries
from geopulse.sources.workspace import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality.trusted_sample(queries.labels(spark, folder))
    return quality.keep_good(docs, trusted, groups=("lang", "source"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the piece ids of their texts."""
    return pieces.encode_texts(docs, queries.piece_model())


STAGES = [
    ("quality rules", good_quality),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("source mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result is a stored table."""
    docs = queries.documents(spark, folder)
    target = f"{shared_dir(spark)}/llm/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
