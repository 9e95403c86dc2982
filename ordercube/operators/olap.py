"""OLAP operations over the order cube: roll-up, drill-down, slice/dice,
pivot and the full city × traffic × weather cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ["year", "month", "day", "hour", "city", "vehicle_type", "traffic", "weather",
              "order_type", "festival", "weekday"]
METRICS = ["avg_time", "count", "avg_distance", "delay_rate", "avg_rating"]
LEVELS = ["year", "month", "day", "hour"]

# Source column each metric summarises (also the column the pivot's row
# mean averages).
METRIC_SOURCE = {"avg_time": "time_taken_min", "count": "time_taken_min",
                 "avg_distance": "distance_km", "delay_rate": "is_delayed", "avg_rating": "courier_rating"}


def metric(name: str) -> Column:
    """The cube measure ``name`` as an aggregate expression."""
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; valid: {METRICS}")
    src = F.col(METRIC_SOURCE[name])
    if name == "count":
        return F.count(src).cast("double")
    return F.avg(src).cast("double")


def _check_dimension(name: str) -> str:
    if name not in DIMENSIONS:
        raise ValueError(f"unknown dimension {name!r}; valid: {DIMENSIONS}")
    return name


def roll_up_level(dimension: str) -> str:
    _check_dimension(dimension)
    if dimension in LEVELS:
        return LEVELS[max(0, LEVELS.index(dimension) - 1)]
    return dimension


def drill_down_level(dimension: str) -> str:
    _check_dimension(dimension)
    if dimension in LEVELS:
        return LEVELS[min(len(LEVELS) - 1, LEVELS.index(dimension) + 1)]
    return dimension


def group_measure(orders: DataFrame, level: str, metric_name: str = "avg_time", top: int = 50) -> DataFrame:
    """Measure per non-null value of ``level``, ascending by value (nulls
    last, ties by label), first ``top`` rows."""
    g = (orders.where(F.col(level).isNotNull())
         .groupBy(F.col(level).cast("string").alias("label"))
         .agg(metric(metric_name).alias("value")))
    w = Window.orderBy(F.col("value").asc_nulls_last(), F.col("label").asc())
    return (g.orderBy(F.col("value").asc_nulls_last(), F.col("label").asc()).limit(top)
            .select(F.lit(level).alias("level"), "label", "value",
                    F.row_number().over(w).cast("int").alias("position")))


def roll_up(orders: DataFrame, dimension: str = "hour", metric_name: str = "avg_time") -> DataFrame:
    return group_measure(orders, roll_up_level(dimension), metric_name)


def drill_down(orders: DataFrame, dimension: str = "hour", metric_name: str = "avg_time") -> DataFrame:
    return group_measure(orders, drill_down_level(dimension), metric_name)


def slice_dice(orders: DataFrame, filters: dict | None = None, dimension: str = "hour",
               metric_name: str = "avg_time") -> DataFrame:
    """Equality filters on any columns (value cast to the column's type),
    then the measure per value of ``dimension``."""
    _check_dimension(dimension)
    types = dict(orders.dtypes)
    out = orders
    for col, value in (filters or {}).items():
        if col not in types:
            raise ValueError(f"unknown filter column {col!r}")
        if value is None or (isinstance(value, str) and (value == "" or value.lower() == "all")):
            continue
        out = out.where(F.col(col) == F.lit(value).try_cast(types[col]))
    return group_measure(out, dimension, metric_name)


def pivot(orders: DataFrame, rows: str = "vehicle_type", columns: str = "weather",
          metric_name: str = "avg_time") -> DataFrame:
    """Measure per (row value, column value) in long form with empty cells 0,
    plus the row mean of the metric's source column."""
    _check_dimension(rows)
    _check_dimension(columns)
    if rows == columns:
        raise ValueError("pivot rows and columns must differ")
    m = metric(metric_name)
    r = F.col(rows).cast("string")
    c = F.col(columns).cast("string")
    cells = (orders.where(F.col(rows).isNotNull() & F.col(columns).isNotNull())
             .groupBy(r.alias("row_label"), c.alias("col_label")).agg(m.alias("value")))
    keep = cells.groupBy("row_label").agg(F.count("value").alias("_non_null"))
    if metric_name != "count":
        keep = keep.where(F.col("_non_null") > 0)
    kept_cells = cells.join(keep.select("row_label"), "row_label", "left_semi")
    # Every row meets every column, as the matrix has a cell for each pair.
    grid = keep.select("row_label").crossJoin(kept_cells.select("col_label").distinct())
    long = (grid.join(kept_cells, ["row_label", "col_label"], "left")
            .select("row_label", "col_label", F.coalesce("value", F.lit(0.0)).alias("value")))
    src = F.col(METRIC_SOURCE[metric_name])
    means = (orders.where(F.col(rows).isNotNull()).groupBy(r.alias("row_label"))
             .agg(F.avg(src).cast("double").alias("row_mean")))
    return long.join(means, "row_label", "left").select("row_label", "col_label", "value", "row_mean")


def cube(orders: DataFrame, dims: tuple[str, ...] = ("city", "traffic", "weather")) -> DataFrame:
    """Every grouping combination of ``dims`` with a grouping-id bitmask."""
    return (orders.cube(*dims)
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.avg("time_taken_min").alias("avg_time"),
                 F.avg("is_delayed").cast("double").alias("delay_rate"))
            .select(*dims, "grouping_id", "orders", "avg_time", "delay_rate"))


def dimensions_catalogue(orders: DataFrame) -> DataFrame:
    """Dimensions (with distinct non-null value counts), metrics and levels."""
    spark = orders.sparkSession
    dims = [d for d in DIMENSIONS if d in orders.columns]
    long = orders.select(*[F.col(d).cast("string").alias(d) for d in dims]).unpivot([], dims, "name", "v")
    counts = long.where(F.col("v").isNotNull()).distinct().groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    rows = ([("dimension", d, i + 1) for i, d in enumerate(DIMENSIONS)]
            + [("metric", m, i + 1) for i, m in enumerate(METRICS)]
            + [("level", lv, i + 1) for i, lv in enumerate(LEVELS)])
    cat = spark.createDataFrame(rows, "kind string, name string, position int")
    dim_counts = counts.withColumn("kind", F.lit("dimension"))
    return (cat.join(dim_counts, ["kind", "name"], "left")
            .select("kind", "name", "position",
                    F.when(F.col("kind") == "dimension", F.coalesce("distinct_values", F.lit(0)))
                    .cast("bigint").alias("distinct_values")))
