"""Streaming jobs fed file by file, stopped and restarted from their
checkpoints, must end with the batch result."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff_frames
from ordercube.operators.clean import clean_orders
from ordercube.operators.features import add_features
from ordercube.plans import etl
from ordercube.plans.orders import current_orders
from ordercube.sources.tables import RAW_ORDER_COLUMNS, read_orders
from ordercube.streaming import orders as streams


def _land(spark, source: str, folder: str, parts: range, pieces: int = 4) -> None:
    """Write slices of the order table (by landed_at order) as separate files,
    the way a feed lands them."""
    raw = read_orders(spark, source)
    ranked = raw.withColumn("_slice", F.ntile(pieces).over(Window.orderBy("landed_at", "order_code")))
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in parts:
        (ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{stage}/slice{i}"))
        part = glob.glob(f"{stage}/slice{i}/part-*.parquet")[0]
        shutil.copy(part, f"{folder}/delivery_orders-{i}.parquet")


def test_ingest_resumes_without_loss_or_double_application(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, sf0001, landing, range(0, 2))
    table = streams.ingest_orders(spark, landing, root=state)
    from ordercube.plans.etl import read_current
    first = read_current(spark, table)
    assert first is not None and first.count() > 0
    # more files land; the job restarts from its checkpoint
    _land(spark, sf0001, landing, range(2, 4))
    streams.ingest_orders(spark, landing, root=state)
    # a restart with nothing new changes nothing
    streams.ingest_orders(spark, landing, root=state)
    got = read_current(spark, table).toPandas()
    want = current_orders(spark, sf0001).toPandas()
    key = ["order_code", "landed_at", "time_taken_min"]
    assert diff_frames(got, want, key) == []


def test_large_parts_are_written_by_several_tasks(spark, tmp_path):
    raw = spark.range(0, 20000, 1, 8).select(
        *[{"order_code": F.format_string("O%d", "id"), "courier_code": F.sha2(F.col("id").cast("string"), 256),
           "time_taken_min": F.lit("30"), "landed_at": F.lit("2026-01-05 10:00:00").cast("timestamp_ntz")}
          .get(c, F.lit(None).cast("string")).alias(c) for c in RAW_ORDER_COLUMNS])
    batch = add_features(clean_orders(raw))
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        etl.upsert_batch(spark, str(tmp_path / "orders"), batch, 1, parts=2)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(len(list(p.glob("*.parquet"))) > 1 for p in (tmp_path / "orders/data/batch=1").glob("part=*"))
    assert etl.read_current(spark, str(tmp_path / "orders")).count() == 20000
