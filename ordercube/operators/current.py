"""The current-orders table: the latest received version of every order.

Versions of one order are ordered by ``landed_at``, then by the larger
``time_taken_min`` (null lowest). Picking the greatest version per key is an
associative, commutative reduction, so merging batches in any order, or the
same batch twice, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Remaining columns that break ties between versions landed at the same time
# with the same delivery time, so every run keeps the same row.
TIE_BREAK = ["distance_km", "source_file", "courier_code", "courier_age", "courier_rating", "rest_lat",
             "rest_lon", "drop_lat", "drop_lon", "order_date", "time_ordered", "time_picked", "weather",
             "traffic", "vehicle_condition", "order_type", "vehicle_type", "multiple_deliveries", "festival",
             "city", "speed_label"]


def version_order():
    """Newest first: later landed_at, then the larger time (null lowest),
    then a fixed order over the other columns."""
    return ([F.col("landed_at").desc_nulls_last(), F.col("time_taken_min").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in TIE_BREAK])


def latest_versions(orders: DataFrame, key: str = "order_code") -> DataFrame:
    """Keep the greatest version per ``key``.

    ``row_number() = 1`` lets Spark insert a partial window-group limit
    before the shuffle, so each map task forwards at most one row per key
    (the same map-side reduction a partial aggregate gives) while rows stay
    in Tungsten's binary format.
    """
    w = Window.partitionBy(key).orderBy(*version_order())
    return (orders.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "order_code") -> DataFrame:
    """Upsert ``batch`` into ``current``: a newer version replaces the held
    row, an older one never does; merging the same batch again is a no-op."""
    cols = list(current.columns)
    return latest_versions(current.unionByName(batch.select(*cols)), key)


def version_conflicts(featured: DataFrame) -> DataFrame:
    """Order codes received in two or more distinct cleaned versions.

    One aggregation: counts and extremes plus the winning version's time via
    ``max_by`` over the same (landed_at, time) ordering the merge uses.
    """
    t = F.col("time_taken_min")
    version_key = F.struct(F.col("landed_at"), t)
    return (featured.groupBy("order_code")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"),
                 F.min(t).alias("min_time"),
                 F.max(t).alias("max_time"),
                 F.max_by(t, version_key).alias("kept_time"))
            .where(F.col("versions") >= 2)
            .select("order_code", F.col("versions").cast("bigint"), "first_landed", "last_landed",
                    "min_time", "max_time", "kept_time"))
