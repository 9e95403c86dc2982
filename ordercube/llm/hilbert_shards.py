"""Shards cut from a Hilbert curve over document metadata.

Several metadata dimensions are quantised to a small grid, each document gets the
index of its grid cell on a Hilbert curve, and the documents, sorted by that
index, are cut into runs of equal count. Neighbours on the curve are neighbours in
every dimension, so each shard spans a narrow range of all of them and a filter on
any dimension can skip most files by their minima and maxima.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import keep_table, read_documents, text_of
from ordercube.operators.ordering import positions

SHARDS = 8
#: Bits of each dimension's grid coordinate.
BITS = 5


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position of a grid cell on the Hilbert curve through the whole grid.

    Walks from the coarsest bit to the finest. ``entry`` and ``axis`` say how the
    curve is turned inside the current sub-cube; the sub-cube's rank along the
    curve is the inverse Gray code of its turned corner.
    """
    n, corners = len(coordinates), range(1 << len(coordinates))
    gray = [i ^ i >> 1 for i in corners]
    ones = [(~i & i + 1).bit_length() - 1 for i in corners]  # trailing ones
    rank = F.array(*(F.lit(gray.index(i)) for i in corners))
    entry = F.array(*(F.lit(gray[(i - 1) // 2 * 2] if i else 0) for i in corners))
    turn = F.array(*(F.lit((ones[i] if i % 2 else ones[i - 1] if i else 0) % n) for i in corners))

    def rotate(value: Column, by: Column) -> Column:
        """Rotate n bits to the left."""
        return (F.call_function("shiftleft", value, by)
                .bitwiseOR(F.call_function("shiftright", value, F.lit(n) - by))
                .bitwiseAND(F.lit((1 << n) - 1)))

    def corner(level: Column) -> Column:
        value = F.lit(0)
        for d, c in enumerate(coordinates):
            bit = F.call_function("shiftright", c.cast("int"), level).bitwiseAND(F.lit(1))
            value = value.bitwiseOR(F.shiftleft(bit, d))
        return value

    def step(state: Column, level: Column) -> Column:
        turned = rotate(corner(level).bitwiseXOR(state["entry"]), F.lit(n - 1) - state["axis"])
        return F.transform(F.array(F.get(rank, turned)), lambda w: F.struct(
            F.shiftleft(state["index"], n).bitwiseOR(w.cast("long")).alias("index"),
            state["entry"].bitwiseXOR(rotate(F.get(entry, w), (state["axis"] + 1) % n)).alias("entry"),
            ((state["axis"] + F.get(turn, w) + 1) % n).alias("axis")))[0]

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step, lambda s: s["index"])


def grid_codes(df: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """Grid coordinate of each distinct value of a text column, in value order, so
    that near coordinates are near values."""
    values = positions(df.select(F.col(column).alias("value")).distinct(), "value")
    step = max(values.count(), 1) / (1 << bits)
    return values.select("value", F.floor(F.col("position") / step).cast("int").alias(column + "_cell"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Place every row in one of ``shards`` runs of the curve over source, language
    and size; row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1); its grid axis is
    logarithmic and ends at the largest size. Null sources and languages share the
    cell of the empty string.
    Within a cell equal texts lie side by side; rows that repeat a doc_id are
    placed one by one. Returns doc_id, size, text_crc32, source, lang, cell, shard
    and slot (place in the shard, from 0).
    """
    narrow = keep_table(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text_of()) + F.lit(1)).cast("long").alias("size"), F.crc32(text_of()).alias("text_crc32"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang"))), "shard-rows")
    placed = narrow
    for c in ("source", "lang"):
        codes = grid_codes(narrow, c, bits)
        placed = placed.join(codes.withColumnRenamed("value", c), c)
    rows, largest = narrow.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(1))).first()
    steps = (1 << bits) / math.log2(largest + 1)
    size_cell = F.least(F.floor(F.log2("size") * steps), F.lit((1 << bits) - 1)).cast("int")
    placed = placed.withColumn("cell", hilbert_index([F.col("source_cell"), F.col("lang_cell"), size_cell], bits))
    ordered = positions(placed.drop("source_cell", "lang_cell"), "cell", "text_crc32", "doc_id")
    shard = F.expr(f"position * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)
            .drop("position"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one sorted run of files per shard, below ``path``."""
    placed = (shard_documents(documents, shards).groupBy(F.col("doc_id").alias("placed_id"))
              .agg(F.min(F.struct("shard", "slot")).alias("at")))
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("document"))
    (rows.join(placed, F.col("id").eqNullSafe(F.col("placed_id"))).select("document", "at")
     .repartitionByRange("at").sortWithinPartitions("at").select("document.*", F.col("at.shard").alias("shard"))
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document under the equal-rows law."""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cell", "source", "lang")
