"""Corpus preparation, from raw documents to training sequences.

Each stage takes (spark, docs, folder) and returns a table; ``run`` writes every
result below the shared checkpoint folder and reads it back as the next stage's
documents, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercube.llm import digest_index, near_duplicates, packing, repetition, source_mix
from ordercube.llm.common import keep_table, read_documents
from ordercube.session import fresh_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or mostly repetition."""
    return repetition.drop_poor_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, against an index that starts empty."""
    return digest_index.drop_repeated_texts(docs, digest_index.DigestIndex(spark, fresh_dir(spark, "digest-index")))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal fingerprints."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return source_mix.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay all tokens out in training sequences."""
    return packing.pack_documents(docs, packing.rank_file(), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
