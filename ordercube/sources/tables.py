"""Landed input tables: names, raw schemas and readers.

Every raw value column of an order record is text exactly as the order feed
sent it; typing happens in the cleaning step, never at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 order fields in feed order (the landed CSV header order).
ORDER_FIELDS = [
    "order_code", "courier_code", "courier_age", "courier_rating",
    "rest_lat", "rest_lon", "drop_lat", "drop_lon",
    "order_date", "time_ordered", "time_picked",
    "weather", "traffic", "vehicle_condition", "order_type", "vehicle_type",
    "multiple_deliveries", "festival", "city",
    "time_taken_min", "distance_km", "speed_label",
]

RAW_ORDER_COLUMNS = ORDER_FIELDS + ["source_file", "landed_at"]

RAW_ORDER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_FIELDS + ["source_file"]]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LISTING_PULL_SCHEMA = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("provider", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PREDICT_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
])

SERVICE_AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
])

SCHEMAS = {
    "delivery_orders": RAW_ORDER_SCHEMA,
    "order_csv_lines": CSV_LINE_SCHEMA,
    "listing_pulls": LISTING_PULL_SCHEMA,
    "predict_requests": PREDICT_REQUEST_SCHEMA,
    "service_areas": SERVICE_AREA_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; known tables are projected to their schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_orders(spark: SparkSession, base: str) -> DataFrame:
    """Raw order records (``delivery_orders``) as landed."""
    return read_table(spark, base, "delivery_orders")
