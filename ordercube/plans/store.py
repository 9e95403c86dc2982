"""Where jobs get the current-orders table from.

Every report reads current orders. Recomputing them (clean, enrich, merge
versions: one shuffle over all raw records) for each report would repeat the
heaviest work of the system, so the first job of a session publishes the
table as Parquet below the shared ``spark.checkpoint.dir`` and later jobs
read it back with column pruning and filter push-down. The published copy is
keyed by the landed table's size, file count and time of change, so changed
input is not served stale. Without a checkpoint folder the jobs fall back
to computing current orders inline.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from ordercube.plans.orders import current_orders
from ordercube.session import fresh_dir
from ordercube.sources.tables import table_path

_LOCK = threading.Lock()
_PUBLISHED: dict[tuple, str] = {}

# Session setting that turns publishing off ("false") for callers that want
# every job to compute from the raw records.
PUBLISH_SETTING = "ordercube.orders.publish"


def table_state(spark: SparkSession, path: str) -> tuple:
    """Size, number of files and last change of a landed table, from two calls to its
    file system however many files it has."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def _checkpoint_set(spark: SparkSession) -> bool:
    """A shared folder exists (or, in local mode, can be made)."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
                or spark.sparkContext.master.startswith("local"))


def publish(df: DataFrame, path: str, expected_rows: int | None = None) -> str:
    """Write ``df`` as a Parquet table; readers only see it once the commit
    (``_SUCCESS``) is complete.

    With ``expected_rows`` known, files are capped at an even share of the
    cluster's parallelism so a small table still reads back as enough tasks
    (a no-op for large tables, whose write tasks already hold fewer rows).
    """
    writer = df.write.mode("errorifexists")
    if expected_rows:
        share = -(-expected_rows // df.sparkSession.sparkContext.defaultParallelism)
        writer = writer.option("maxRecordsPerFile", max(share, 1000))
    writer.parquet(path)
    return path


def orders_for(spark: SparkSession, base: str) -> DataFrame:
    """Current orders for the landed tables under ``base``."""
    if spark.conf.get(PUBLISH_SETTING, "true") == "false" or not _checkpoint_set(spark):
        return current_orders(spark, base)
    src = table_path(base, "delivery_orders")
    key = (spark.sparkContext.applicationId, src, table_state(spark, src))
    with _LOCK:
        path = _PUBLISHED.get(key)
        if path is None:
            raw_rows = spark.read.parquet(src).count()
            path = publish(current_orders(spark, base), fresh_dir(spark, "current-orders"), raw_rows)
            _PUBLISHED[key] = path
    return spark.read.parquet(path)
