"""Delivery star schema: six dimensions with surrogate keys and one fact row
per order.

Each dimension numbers its distinct natural keys, nulls included, and is
written first; the fact then takes the numbers over by joining on the natural
keys. Numbers can't collide, however many locations there are.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercube.operators.ordering import positions

# Dimension name → (surrogate key column, natural key columns, extra attributes).
DIMENSIONS = {
    "dim_time": ("time_id", ["order_date", "hour"], ["year", "month", "day", "weekday", "is_weekend", "is_peak"]),
    "dim_location": ("location_id", ["city", "rest_lat", "rest_lon", "drop_lat", "drop_lon"], []),
    "dim_vehicle": ("vehicle_id", ["vehicle_type", "vehicle_condition"], []),
    "dim_weather": ("weather_id", ["weather", "traffic", "festival"], []),
    "dim_order_context": ("order_ctx_id", ["order_type", "category", "multiple_deliveries"], []),
    "dim_courier": ("courier_key", ["courier_code", "courier_age", "courier_rating"], []),
}

DESCRIPTIONS = {
    "fact_delivery": "One row per current order: keys to the six dimensions and the delivery measures.",
    "dim_time": "Order day and hour with calendar parts, weekend and peak flags.",
    "dim_location": "City tier with restaurant and delivery coordinates.",
    "dim_vehicle": "Vehicle type and its condition grade.",
    "dim_weather": "Weather, road traffic density and festival flag.",
    "dim_order_context": "Order type, food category and number of orders carried together.",
    "dim_courier": "Courier with age and rating as recorded on the order.",
}

FACT_MEASURES = ["distance_km", "delivery_time_min", "speed_kmph", "is_delayed", "speed_label"]


def star_attributes(orders: DataFrame) -> DataFrame:
    """Current orders projected to the star's attribute names."""
    return orders.drop("order_date").select(
        "*",
        F.to_date("order_ts").alias("order_date"),
        F.lit(None).cast("string").alias("category"),
        F.col("time_taken_min").alias("delivery_time_min"),
    )


def dimension(attrs: DataFrame, name: str) -> DataFrame:
    """The dimension's distinct natural keys, each with a number of its own. The numbers
    are given anew by every build, so the result is written before anything refers to it."""
    key, natural, extra = DIMENSIONS[name]
    cols = natural + extra
    return (attrs.select(*cols).dropDuplicates(natural)
            .select(F.monotonically_increasing_id().alias(key), *cols))


def new_members(attrs: DataFrame, name: str, known: DataFrame | None) -> DataFrame:
    """Members of the dimension that ``known`` lacks, numbered on from its highest key."""
    key, natural, extra = DIMENSIONS[name]
    members, highest = attrs.select(*natural, *extra).dropDuplicates(natural), -1
    if known is not None:
        own = known.select(*[F.col(c).alias(f"_{c}") for c in natural])
        members = members.join(own, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural]), "left_anti")
        highest = known.agg(F.max(key)).first()[0]
        highest = -1 if highest is None else highest
    return positions(members, *natural).select((F.col("position") + highest + 1).cast("long").alias(key), *natural, *extra)


def fact(attrs: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per order with the keys of the written dimensions."""
    for name, (key, natural, _) in DIMENSIONS.items():
        own = dimensions[name].select(key, *[F.col(c).alias(f"_{c}") for c in natural])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural])
        attrs = attrs.join(own, same, "left").drop(*[f"_{c}" for c in natural])
    return attrs.select("order_code", *[key for key, _, _ in DIMENSIONS.values()], *FACT_MEASURES,
                        F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month"))


def catalogue(spark) -> DataFrame:
    """Tables, columns, types, key roles, references and descriptions."""
    from pyspark.sql import types as T
    types = {"order_date": "date", "hour": "int", "year": "int", "month": "int", "day": "int",
             "weekday": "string", "is_weekend": "int", "is_peak": "int", "rest_lat": "double",
             "rest_lon": "double", "drop_lat": "double", "drop_lon": "double", "vehicle_condition": "double",
             "multiple_deliveries": "double", "courier_age": "double", "courier_rating": "double",
             "distance_km": "double", "delivery_time_min": "double", "speed_kmph": "double",
             "is_delayed": "int"}
    rows = []
    fact_pos = 1
    rows.append(("fact_delivery", "order_code", fact_pos, "string", "PK", None, "Order code (natural key)",
                 DESCRIPTIONS["fact_delivery"]))
    for name, (key, natural, extra) in DIMENSIONS.items():
        fact_pos += 1
        rows.append(("fact_delivery", key, fact_pos, "bigint", "FK", f"{name}.{key}",
                     f"Key of {name}", DESCRIPTIONS["fact_delivery"]))
        rows.append((name, key, 1, "bigint", "PK", None, "Surrogate key",
                     DESCRIPTIONS[name]))
        for i, c in enumerate(natural + extra):
            role = "NK" if c in natural else None
            rows.append((name, c, i + 2, types.get(c, "string"), role, None, c.replace("_", " "),
                         DESCRIPTIONS[name]))
    for m in FACT_MEASURES:
        fact_pos += 1
        rows.append(("fact_delivery", m, fact_pos, types.get(m, "string"), None, None, m.replace("_", " "),
                     DESCRIPTIONS["fact_delivery"]))
    schema = T.StructType([T.StructField(n, T.StringType() if n != "position" else T.IntegerType())
                           for n in ["table_name", "column_name", "position", "data_type", "key_role",
                                     "references", "column_description", "table_description"]])
    return spark.createDataFrame(rows, schema)
