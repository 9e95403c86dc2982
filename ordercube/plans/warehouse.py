"""Star-schema build and queries answered from it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercube.operators import warehouse as W
from ordercube.plans.orders import current_orders_from
from ordercube.plans.store import orders_for, table_state
from ordercube.session import fresh_dir, keep_table, path_exists
from ordercube.sources.tables import read_orders, table_path


def build_star(spark: SparkSession, base: str, target: str | None = None) -> str:
    """Write the six dimensions and the fact (partitioned by order year and
    month) under ``target``; returns the folder."""
    target = (target or fresh_dir(spark, "star")).rstrip("/")
    attrs = W.star_attributes(orders_for(spark, base))
    dimensions = {}
    for name in W.DIMENSIONS:
        W.dimension(attrs, name).write.mode("overwrite").parquet(f"{target}/{name}")
        dimensions[name] = spark.read.parquet(f"{target}/{name}")
    (W.fact(attrs, dimensions).write.mode("overwrite").partitionBy("order_year", "order_month")
     .parquet(f"{target}/fact_delivery"))
    return target


_BUILT: dict[tuple, str] = {}


def star_for(spark: SparkSession, base: str) -> str:
    """Folder of the star built from the landed tables as they are now; built once per
    session."""
    key = (spark.sparkContext.applicationId, base, table_state(spark, table_path(base, "delivery_orders")))
    if key not in _BUILT:
        _BUILT[key] = build_star(spark, base)
    return _BUILT[key]


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    cols = ["order_code", *[k for k, _, _ in W.DIMENSIONS.values()], *W.FACT_MEASURES]
    return spark.read.parquet(f"{target}/fact_delivery").select(*cols)


def star_schema_build(spark: SparkSession, base: str) -> DataFrame:
    return read_fact(spark, build_star(spark, base))


def star_fact_query(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Delay rate and mean time by city and weather from the star tables."""
    target = target or star_for(spark, base)
    fact = read_fact(spark, target)
    loc = spark.read.parquet(f"{target}/dim_location").select("location_id", "city")
    wea = spark.read.parquet(f"{target}/dim_weather").select("weather_id", "weather")
    return (fact.join(loc, "location_id").join(wea, "weather_id")
            .groupBy("city", "weather")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.avg("delivery_time_min").alias("avg_time"),
                 F.avg("is_delayed").cast("double").alias("delay_rate")))


def schema_catalogue(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Catalogue of the star tables with the row count each build wrote."""
    target = target or star_for(spark, base)
    counts = None
    for name in ["fact_delivery", *W.DIMENSIONS]:
        c = spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("table_rows"))
        c = c.select(F.lit(name).alias("table_name"), "table_rows")
        counts = c if counts is None else counts.unionByName(c)
    return W.catalogue(spark).join(counts, "table_name", "left")


def _loads(spark: SparkSession, target: str) -> list[str]:
    """Folders of the finished loads below ``target``, oldest month first. A load is
    finished when its fact rows, which are written last, are complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []
    return [f"{target}/{n}" for n in names if path_exists(spark, f"{target}/{n}/fact_delivery/_SUCCESS")]


def load_month(spark: SparkSession, target: str, month: str, records: DataFrame) -> None:
    """Bring the order records landed in ``month`` (yyyy-MM) into the star below ``target``.

    Only new dimension members and the month's orders are written, into a folder of their
    own, so keys handed out before stay as they are. Months are loaded in order; one that
    is already there is left alone, and what a broken run left behind is never read.
    """
    loads = _loads(spark, target)
    if any(path.rsplit("/", 1)[1].startswith(month) for path in loads):
        return
    folder = f"{target}/{month}-{uuid.uuid4().hex[:12]}"
    attrs, dimensions = keep_table(W.star_attributes(current_orders_from(records)), "month-orders"), {}
    for name in W.DIMENSIONS:
        known = spark.read.parquet(*[f"{path}/{name}" for path in loads]) if loads else None
        W.new_members(attrs, name, known).write.parquet(f"{folder}/{name}")
        dimensions[name] = spark.read.parquet(*[f"{path}/{name}" for path in [*loads, folder]])
    W.fact(attrs, dimensions).withColumn("loaded_month", F.lit(month)).write.parquet(f"{folder}/fact_delivery")


def refreshed_star(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of a star that was loaded month by month; of an order's fact rows the
    one loaded last counts."""
    loads = _loads(spark, target)
    tables = {name: spark.read.parquet(*[f"{path}/{name}" for path in loads]) for name in [*W.DIMENSIONS, "fact_delivery"]}
    latest = Window.partitionBy("order_code").orderBy(F.desc("loaded_month"))
    fact = tables["fact_delivery"].withColumn("turn", F.row_number().over(latest)).where("turn = 1")
    return tables | {"fact_delivery": fact.select("order_code", *[k for k, _, _ in W.DIMENSIONS.values()], *W.FACT_MEASURES)}


def star_schema_refresh(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load all landed orders into the star below ``target``, one month of landing after
    another, and return its fact table."""
    target = target or fresh_dir(spark, "monthly-star")
    records, landed = read_orders(spark, base), F.date_format("landed_at", "yyyy-MM")
    months = [r["month"] for r in records.select(landed.alias("month")).distinct().orderBy("month").collect()]
    if not months:
        return W.fact(W.star_attributes(current_orders_from(records)), {n: W.dimension(W.star_attributes(
            current_orders_from(records)), n) for n in W.DIMENSIONS}).drop("order_year", "order_month")
    for month in months:
        load_month(spark, target, month, records.where(landed == month))
    return refreshed_star(spark, target)["fact_delivery"]
