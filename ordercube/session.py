"""Spark session helpers shared by the jobs and the command line."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "ordercube", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = "16g",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so shuffle partition counts and skewed joins are re-planned
    at run time; the UI is off because batch jobs do not serve pages.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, models and stream checkpoints
    below it, so every executor can reach them and they survive the loss of
    any one machine. A session in local mode without the setting gets a
    fresh scratch folder (one machine is all there is); on a cluster the
    setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="ordercube-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the layout and meaning of the state jobs keep below the
# checkpoint root (models, reports, stream checkpoints). Raising it makes
# every job start from fresh state instead of reusing state written by an
# incompatible build.
STATE_VERSION = "3"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root (not created here)."""
    return "/".join([checkpoint_root(spark), f"ordercube-v{STATE_VERSION}", *parts])


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the checkpoint root for one run."""
    return job_dir(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table below the shared folder and read it back, so that later
    steps start from its rows instead of working them out again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def spread(df, *keys: str):
    """Give a narrow scan enough tasks.

    A landed table stored as a few large row groups reads as a handful of
    tasks, which would run all per-row cleaning on one or two cores. When the
    plan has fewer partitions than the cluster's default parallelism, rows
    are spread over ``spark.sql.shuffle.partitions`` — hash-partitioned by
    ``keys`` when given, so a later group-by, window or de-duplication on
    those keys reuses the partitioning instead of shuffling again. Wide
    inputs (many files) pass through unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    n = int(spark.conf.get("spark.sql.shuffle.partitions", str(target)))
    return df.repartition(max(n, target), *keys) if keys else df.repartition(max(n, target))
