"""Whole-screen jobs: the overview dashboard, the filtered delivery-analytics
report and the algorithm-comparison report.

Each returns one long table ``(section, key, label, value, count)`` so a
screen is a single result; the breakdown sections share one persisted
dimension summary, so the orders are read once for all of them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.operators import aggregates as A
from ordercube.operators import filters as FL
from ordercube.operators import rules as R
from ordercube.plans import mining, scoring
from ordercube.plans.store import orders_for, table_state
from ordercube.session import job_dir, path_exists
from ordercube.sources.tables import table_path

REPORT_SCHEMA = "section string, key string, label string, value double, count bigint"


def _long(df: DataFrame, section: str, key, label, value, count=None) -> DataFrame:
    def c(x, t):
        if x is None:
            return F.lit(None).cast(t)
        return (F.col(x) if isinstance(x, str) else x).cast(t)
    return df.select(F.lit(section).alias("section"), c(key, "string").alias("key"), c(label, "string").alias("label"),
                     c(value, "double").alias("value"), c(count, "bigint").alias("count"))


def _kpi_rows(kpis: DataFrame, section: str) -> DataFrame:
    cols = [c for c in kpis.columns]
    return _long(kpis.unpivot([], cols, "k", "v"), section, "k", None, "v")


def overview_dashboard(spark: SparkSession, base: str) -> DataFrame:
    orders = orders_for(spark, base)
    summary = A.dimension_summary(orders).cache()
    kpis = A.overview_kpis(orders).select(*[F.col(c).cast("double") for c in A.overview_kpis(orders).columns])
    parts = [
        _kpi_rows(kpis, "kpis"),
        _long(A.orders_per_day(orders), "orders_per_day", None, "order_day", None, "orders"),
        _long(A.time_by_hour(orders), "time_by_hour", "hour", "label", "avg_time", "orders"),
        _long(A.time_histogram(orders), "time_histogram", "bin", "label", None, "orders"),
        _long(A.category_counts(summary), "category_counts", "series", "label", "rank", "orders"),
        _long(A.delay_rate_by_dimension(summary), "delay_by_dimension", "series", "label", "delay_pct", "orders"),
        _long(A.mean_by_dimension(summary), "mean_by_dimension", "series", "label", "avg_time", "timed_orders"),
        _long(R.insights(summary, A.distance_time_correlation(orders)), "insights", "rule_id", "subject", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_analytics_report(spark: SparkSession, base: str, filters: dict | None = None,
                              date_from=None, date_to=None) -> DataFrame:
    orders = orders_for(spark, base)
    kept = FL.apply_filters(orders, filters, date_from, date_to)
    summary = A.dimension_summary(kept).cache()
    metrics = FL.delivery_metrics(kept)
    metrics = metrics.select(*[F.col(c).cast("double") for c in metrics.columns])
    parts = [
        _kpi_rows(metrics, "metrics"),
        _long(A.time_by_six_dimensions(summary), "mean_time_series", "series", "label", "avg_time"),
        _long(A.best_worst_levels(summary), "best_worst", F.concat_ws(":", "dimension", "kind"), "label", "avg_time"),
        _long(FL.longest_deliveries(kept), "longest", "rank", "order_code", "distance_km"),
        _long(FL.scatter_sample(kept), "scatter", "order_code", "time_taken_min", "distance_km"),
        _long(FL.filter_options(orders), "filter_options", "dimension", "value", None, "position"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_comparison_report(spark: SparkSession, base: str) -> DataFrame:
    """Classifiers, clusterings, itemset miners and outlier detectors in one
    table, cached per landed data set below the checkpoint folder."""
    key = repr((base.rstrip("/"), table_state(spark, table_path(base, "delivery_orders"))))
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    path = job_dir(spark, "reports", f"model-comparison-{tag}")
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    clf = scoring.classifier_comparison(spark, base)
    clu = mining.partition_clustering_comparison(spark, base)
    mnr = mining.miner_comparison(spark, base)
    agr = mining.detector_agreement(spark, base)
    parts = []
    for m in ["accuracy", "precision", "recall", "f1", "roc_auc", "train_s", "predict_s"]:
        parts.append(_long(clf, "classification", "model", F.lit(m), m))
    for m in ["n_clusters", "within_ss", "silhouette_sq", "davies_bouldin", "calinski_harabasz", "runtime_s"]:
        parts.append(_long(clu, "clustering", "algorithm", F.lit(m), m, "n"))
    for m in ["itemsets", "n_rules", "avg_support", "avg_confidence", "avg_lift", "runtime_s"]:
        parts.append(_long(mnr, "association", "miner", F.lit(m), m))
    for m in ["flagged_a", "flagged_b", "pct_a", "pct_b", "both", "either", "jaccard"]:
        parts.append(_long(agr, "anomaly", F.lit("isolation_forest_vs_lof"), F.lit(m), m, "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
