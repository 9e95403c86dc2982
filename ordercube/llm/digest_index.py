"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest. A new batch
is reduced to one row per digest before anything is shuffled, meets the index in
a sort-merge anti-join, and what is new is appended. Texts never travel: only
32-byte digests do.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import keep_table, read_documents, text_of
from ordercube.session import fresh_dir

INDEX_SCHEMA = "digest binary, keep_id long, batch string"


class DigestIndex:
    """Digests of all texts admitted so far, stored under ``path``.

    ``buckets`` is fixed when the index is created; a bucket should fit the
    memory of one task at the size the index will reach.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"text_digests_{zlib.crc32(path.encode()):08x}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def admit(self, documents: DataFrame) -> DataFrame:
        """Add the new texts of ``documents`` and tell what becomes of each row.

        Texts are equal when all their bytes are; a null text equals an empty
        one. Of equal texts in a batch the row with the largest doc_id stays (a
        null doc_id is the smallest; of rows that repeat the doc_id, one stays).
        A text that an earlier batch brought is not kept again, and its
        ``keep_id`` names the earlier row. Other columns are ignored. Returns one
        row per input row: doc_id, keep_id, group_size (equal texts in this
        batch), kept, text_sha256.
        """
        batch = uuid.uuid4().hex
        rows = keep_table(documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(text_of(), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row_id")), "text-digests")
        groups = rows.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row_id")).alias("keeper"), F.count("*").alias("group_size"))
        fresh = (groups.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
                 .select("digest", F.col("keeper.doc_id").alias("keep_id"), F.lit(batch).alias("batch")))
        (fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))
        self.spark.catalog.refreshTable(self.name)
        resolved = groups.join(self.table(), "digest")
        return (rows.join(resolved, "digest")
                .select("doc_id", "keep_id", "group_size",
                        ((F.col("batch") == batch) & (F.col("row_id") == F.col("keeper.row_id"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))


def drop_repeated_texts(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """``documents`` without the rows whose text is a repeat, columns unchanged.

    The survivors' ids are joined back by (digest, doc_id), so a group of copies
    that holds much of the corpus is spread over all tasks.
    """
    def keyed(rows: DataFrame, digest, *more) -> DataFrame:
        return rows.select(digest.alias("digest"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"), *more)

    kept = keyed(index.admit(documents).where("kept"), F.col("text_sha256"))
    return (keyed(documents, F.sha2(text_of(), 256), F.struct("*").alias("document"))
            .join(kept, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]).select("document.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Admit the whole documents table to a new index; one decision per row."""
    return DigestIndex(spark, fresh_dir(spark, "digest-index")).admit(read_documents(spark, folder))
