"""Structured Streaming jobs over landed order records.

* ``ingest_orders`` cleans and enriches records as they land and merges
  every micro-batch into the current-orders table (one committed snapshot
  per batch id, so a replayed batch after a restart is skipped).
* ``sla_window_counts`` keeps per-day SLA band counts of current orders up
  to date, so a correction moves its order between bands.
* ``hourly_delay_windows`` counts arriving records per one-hour event-time
  window with a watermark on ``landed_at``.

All jobs read with an explicit schema, checkpoint progress and state below
the shared checkpoint folder, and run with ``availableNow`` triggers so a
scheduler can restart them at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercube.functions import columns as C
from ordercube.operators.clean import TIME_RANGE, clean_orders
from ordercube.operators.features import ORDER_COLUMNS, add_features
from ordercube.plans.etl import _snapshots, read_current, upsert_batch
from ordercube.session import fresh_dir
from ordercube.sources.tables import RAW_ORDER_SCHEMA


def order_stream(spark: SparkSession, base: str, pattern: str = "delivery_orders*.parquet") -> DataFrame:
    """Order records as they land below ``base``, read with the raw schema.
    ``pattern`` matches single files and table folders of many part files alike.
    Each start takes all that has landed as one batch, as the part files of a table
    are in no order and event-time state must not see them one by one."""
    return spark.readStream.schema(RAW_ORDER_SCHEMA).parquet(f"{base.rstrip('/')}/{pattern}")


def ingest_orders(spark: SparkSession, base: str, root: str | None = None) -> str:
    """Run the ingest until all landed records are merged; returns the
    current-orders table folder. A scheduler passes the same ``root`` at every
    start, so the ingest goes on where it stopped; without one it starts anew."""
    root = root or fresh_dir(spark, "orders-ingest")
    table = f"{root}/current"
    featured = add_features(clean_orders(order_stream(spark, base), dedup=False))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, table, batch, batch_id)

    q = (featured.writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table


def current_from_stream(spark: SparkSession, base: str) -> DataFrame:
    table = ingest_orders(spark, base)
    cur = read_current(spark, table)
    if cur is None:
        return spark.createDataFrame([], add_features(clean_orders(spark.createDataFrame([], RAW_ORDER_SCHEMA))).schema)
    return cur.select(*ORDER_COLUMNS)


def sla_counts(current: DataFrame, sla: float = C.DEFAULT_SLA) -> DataFrame:
    return (current.where(F.col("order_ts").isNotNull())
            .select(F.to_date("order_ts").alias("order_day"),
                    F.coalesce(C.sla_band("time_taken_min", sla), F.lit("No Band")).alias("band"))
            .groupBy("order_day", "band").agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def sla_window_counts(spark: SparkSession, base: str, sla: float = C.DEFAULT_SLA,
                      root: str | None = None) -> DataFrame:
    """Per-day SLA band counts maintained with the current-orders stream.

    Each micro-batch merges into the current table and then rewrites the
    counts snapshot of that batch id from it, so a late correction changes
    the counts of both the band it leaves and the band it enters.
    """
    root = root or fresh_dir(spark, "sla-windows")
    table = f"{root}/current"
    counts_root = f"{root}/counts"
    featured = add_features(clean_orders(order_stream(spark, base), dedup=False))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        upsert_batch(s, table, batch, batch_id)
        sla_counts(read_current(s, table), sla).write.mode("overwrite").parquet(f"{counts_root}/batch={batch_id}")

    q = (featured.writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    snaps = _snapshots(spark, counts_root)
    if not snaps:
        return spark.createDataFrame([], "order_day date, band string, orders bigint")
    return spark.read.parquet(snaps[-1][1])


def hourly_delay_windows(spark: SparkSession, base: str, threshold: float = C.DELAY_THRESHOLD,
                         root: str | None = None) -> DataFrame:
    """Records received, timed and delayed per one-hour window of landed_at,
    aligned to whole hours of landed_at whatever the session's time zone."""
    root = root or fresh_dir(spark, "hourly-delay")
    t = C.in_range_number(C.strip_text("time_taken_min"), *TIME_RANGE)
    # Watermarks need an instant: landed_at is read as UTC, and windows are turned back below.
    agg = (order_stream(spark, base)
           .select(F.to_timestamp(F.concat(F.col("landed_at").cast("string"), F.lit("Z"))).alias("event_at"), t.alias("t"))
           .withWatermark("event_at", "1 hour")
           .groupBy(F.window("event_at", "1 hour"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("received"),
                F.count("t").cast("bigint").alias("timed"),
                F.count_if(F.col("t") > threshold).cast("bigint").alias("delayed"),
                F.avg("t").alias("avg_time")))
    updates = f"{root}/updates"

    def keep(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "received", "timed", "delayed", "avg_time", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(f"{updates}/batch={batch_id}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    snaps = _snapshots(spark, updates)
    if not snaps:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, received bigint, "
                                         "timed bigint, delayed bigint, avg_time double")
    rows = spark.read.parquet(*[p for _, p in snaps])
    w = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*(F.expr(f"timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({c}))").alias(c)
                      for c in ("window_start", "window_end")),
                    "received", "timed", "delayed", "avg_time"))
