"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercube.session import fresh_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table below the shared checkpoint folder and read
    it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and later steps read only the columns that they need.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(folds: int, column: str = "doc_id") -> Column:
    """Fold of a document, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(folds)).cast("int")


def bounded_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, numbered from 1 (``turn``) by a hash of doc_id.

    Hashes too high to be chosen are left out before the ranking, so that no more than
    a few times ``most`` rows of a label meet in one task. The labels' sizes, one row each,
    are held by every task.
    """
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sizes = rows.groupBy(F.col(label).alias("of")).agg(F.count("*").alias("size"))
    few = rows.join(F.broadcast(sizes), F.col(label) == F.col("of")).where(share * F.col("size") <= 2 * most + 100).drop("of", "size")
    turn = Window.partitionBy(label).orderBy(share, "doc_id")
    return few.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= most)
