"""Places of rows in the order of a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercube.session import fresh_dir

#: Bits that number the rows of one partition.
ROW_BITS = 33


def positions(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``position``: each row's exact place, from 0, in the order of the
    given columns over the whole table. Rows are range-partitioned, numbered where they
    lie and written below the shared checkpoint folder; only the partitions' row counts
    are added up in one place."""
    path = fresh_dir(df.sparkSession, "ordered")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    laid = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("_part").agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (laid.join(starts, "_part")
            .withColumn("position", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
            .drop("_at", "_part", "_start"))
