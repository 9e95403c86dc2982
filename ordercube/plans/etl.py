"""Batch ETL jobs over landed order records.

``boot_etl`` is the publishing job: profile → clean → enrich → write the
canonical orders table atomically, with its ETL metrics row and the column
mapping. The other jobs expose each stage on its own.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercube.operators import clean as CL
from ordercube.operators.current import latest_versions, merge_latest, version_conflicts
from ordercube.operators.features import ORDER_COLUMNS, add_features
from ordercube.plans.orders import current_orders_from, featured_orders
from ordercube.plans.store import orders_for
from ordercube.session import fresh_dir
from ordercube.sources.csv_lines import load_order_lines, load_report
from ordercube.sources.order_tables import as_order_records, column_report
from ordercube.sources.tables import ORDER_FIELDS, read_orders, read_table


def orders_clean(spark: SparkSession, base: str) -> DataFrame:
    return CL.clean_orders(read_orders(spark, base))


def orders_features(spark: SparkSession, base: str) -> DataFrame:
    return featured_orders(spark, base)


def etl_metrics(spark: SparkSession, base: str) -> DataFrame:
    return CL.etl_metrics(read_orders(spark, base))


def raw_profile(spark: SparkSession, base: str) -> DataFrame:
    return CL.raw_profile(read_orders(spark, base))


def data_quality_score(spark: SparkSession, base: str) -> DataFrame:
    return CL.data_quality(read_orders(spark, base))


def invalid_value_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return CL.invalid_values(read_orders(spark, base))


def order_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return version_conflicts(featured_orders(spark, base))


def orders_csv_load(spark: SparkSession, base: str) -> DataFrame:
    return load_order_lines(read_table(spark, base, "order_csv_lines"))


def orders_csv_load_report(spark: SparkSession, base: str) -> DataFrame:
    return load_report(read_table(spark, base, "order_csv_lines"))


# ---------------------------------------------------------------------------
# Current-orders table maintained by merges.

def _snapshots(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(name.split("=", 1)[1]), st.getPath().toString()))
    return sorted(out)


def _current_parts(spark: SparkSession, table: str, before: int | None = None) -> dict[str, str]:
    """Folder of each part in the newest committed state (older than batch ``before``)."""
    states = [path for i, path in _snapshots(spark, f"{table}/state") if before is None or i < before]
    return json.loads(spark.read.text(states[-1]).first()[0]) if states else {}


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed state of a current-orders table, if any."""
    parts = _current_parts(spark, table.rstrip("/"))
    return spark.read.parquet(*parts.values()).select(*ORDER_COLUMNS) if parts else None


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, parts: int = 16) -> None:
    """Merge one batch of featured order rows into the table at ``table``.

    The table is split into ``parts`` by a hash of order_code, and only the parts
    that the batch touches are written again: the latest version per order_code
    over the held part plus the batch. A small state file that names each part's
    folder is written last and commits the merge. A batch id that is already
    committed is skipped, so replaying a batch after a restart is a no-op; the
    version rule makes merging the same rows again harmless anyway. ``parts``
    stays as it is for the life of a table; adaptive execution has a large part
    written by several tasks.
    """
    table = table.rstrip("/")
    if any(i == batch_id for i, _ in _snapshots(spark, f"{table}/state")):
        return
    held = _current_parts(spark, table, before=batch_id)
    number = F.pmod(F.hash("order_code"), F.lit(parts))
    rows = batch.select(*ORDER_COLUMNS, number.alias("part")).persist()
    touched = [str(r["part"]) for r in rows.select("part").distinct().collect()]
    merged = latest_versions(rows)
    if old := [held[p] for p in touched if p in held]:
        merged = merge_latest(spark.read.parquet(*old).select(*ORDER_COLUMNS).withColumn("part", number), rows)
    data = f"{table}/data/batch={batch_id}"
    merged.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(data)
    rows.unpersist()
    state = json.dumps(held | {p: f"{data}/part={p}" for p in touched})
    spark.createDataFrame([(state,)], "value string").coalesce(1).write.mode("overwrite").text(f"{table}/state/batch={batch_id}")


def orders_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    """Merge all landed order records, one landed month after the other, into a fresh
    current-orders table and return the final table. Records are cleaned once."""
    table, landed = fresh_dir(spark, "current-orders-table"), fresh_dir(spark, "landed-months")
    (featured_orders(spark, base)
     .withColumn("landed_month", F.coalesce(F.date_format("landed_at", "yyyyMM").cast("int"), F.lit(0)))
     .write.partitionBy("landed_month").parquet(landed))
    featured = spark.read.parquet(landed)
    for month in sorted(r["landed_month"] for r in featured.select("landed_month").distinct().collect()):
        upsert_batch(spark, table, featured.where(F.col("landed_month") == month), month)
    current = read_current(spark, table)
    return featured.drop("landed_month") if current is None else current


def boot_etl(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Profile, clean, enrich and publish the canonical orders table.

    Every run writes a new version below ``target``: first the table, then its
    manifest with the ETL metrics row, the raw profile and the column mapping. A
    version counts once its manifest is complete, so a failed run publishes nothing
    and readers (``read_published``) keep the version before it.
    """
    raw = read_orders(spark, base)
    target = (target or fresh_dir(spark, "orders-table")).rstrip("/")
    version = max((n for n, _ in _snapshots(spark, f"{target}/manifest")), default=-1) + 1
    data = f"{target}/data/{version}-{uuid.uuid4().hex[:8]}"
    add_features(CL.clean_orders(raw)).write.parquet(data)
    manifest = {
        "data": data,
        "etl_metrics": CL.etl_metrics(raw).first().asDict(),
        "raw_profile": [r.asDict() for r in CL.raw_profile(raw).collect()],
        "column_mapping": {f: f for f in ORDER_FIELDS},
    }
    text = json.dumps(manifest, default=str, indent=None)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{target}/manifest/batch={version}")
    return read_published(spark, target)


def published_manifest(spark: SparkSession, target: str) -> dict:
    """The newest manifest of an orders table."""
    return json.loads(spark.read.text(_snapshots(spark, f"{target.rstrip('/')}/manifest")[-1][1]).first()[0])


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest published version of an orders table."""
    return spark.read.parquet(published_manifest(spark, target)["data"])


def orders_boot_etl(spark: SparkSession, base: str) -> DataFrame:
    return boot_etl(spark, base)


def orders_backfill_merge(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Add the orders of landed CSV files that the live feed never delivered.

    Of several lines with an order code, the last line of the file with the greatest
    name counts; orders that the feed delivered stay as they are. Writes the merged
    table to ``target``/orders and the ETL metrics of the file lines to
    ``target``/etl_metrics; ``target`` is a new folder.
    """
    target = target or fresh_dir(spark, "orders-backfill")
    # A line has no landing time; until the choice is made, the column carries its line number.
    number = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("line_no"))
    lines = orders_csv_load(spark, base).select(*ORDER_FIELDS, F.col("file_name").alias("source_file"), number.alias("landed_at"))
    CL.etl_metrics(lines).write.parquet(f"{target}/etl_metrics")
    last = Window.partitionBy("order_code").orderBy(F.desc("source_file"), F.desc("landed_at"))
    filed = (add_features(CL.clean_orders(lines, dedup=False)).where(F.col("order_code").isNotNull())
             .withColumn("place", F.row_number().over(last)).where("place = 1")
             .withColumn("landed_at", F.lit(None).cast("timestamp_ntz")).select(*ORDER_COLUMNS))
    feed = orders_for(spark, base).select(*ORDER_COLUMNS)
    merged = (feed.withColumn("origin", F.lit("feed"))
              .union(filed.join(feed.select("order_code"), "order_code", "left_anti").select(*ORDER_COLUMNS)
                     .withColumn("origin", F.lit("file"))))
    merged.write.parquet(f"{target}/orders")
    return spark.read.parquet(f"{target}/orders")


def merge_order_tables(tables: dict[str, DataFrame], report: str) -> DataFrame:
    """Current orders over several order tables, whatever their columns are called.

    Which column gave each field of each table, and which fields are missing, is
    written to the new Parquet table ``report``.
    """
    column_report(tables).coalesce(1).write.parquet(report)
    return current_orders_from(reduce(DataFrame.unionByName, map(as_order_records, tables.values())))
