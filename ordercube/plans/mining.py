"""Mining jobs: baskets and itemsets, rules, k-means clustering and its
indices, outlier detectors and the algorithm-comparison report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.operators import explain as X
from ordercube.operators.filters import hash_sample
from ordercube.operators.mining import clusters as CU
from ordercube.operators.mining import density as DE
from ordercube.operators.mining import itemsets as IT
from ordercube.operators.mining import outliers as OU
from ordercube.plans.store import orders_for
from ordercube.session import keep_table


def basket_items(spark: SparkSession, base: str) -> DataFrame:
    return IT.basket_items(orders_for(spark, base))


def apriori_itemsets(spark: SparkSession, base: str, min_support: float = 0.05, max_len: int = 3) -> DataFrame:
    return IT.apriori(IT.basket_items(orders_for(spark, base)), min_support, max_len)


def fpgrowth_itemsets(spark: SparkSession, base: str, min_support: float = 0.05, max_len: int = 3) -> DataFrame:
    return IT.fpgrowth(IT.basket_items(orders_for(spark, base)), min_support, max_len)


def association_rules(spark: SparkSession, base: str, min_support: float = 0.05,
                      min_confidence: float = 0.4) -> DataFrame:
    sets = IT.apriori(IT.basket_items(orders_for(spark, base)), min_support, 3)
    return IT.rules(sets, min_confidence)


def miner_comparison(spark: SparkSession, base: str) -> DataFrame:
    return IT.compare_miners(IT.basket_items(orders_for(spark, base)))


def _assignments(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    orders = orders_for(spark, base)
    return CU.kmeans(CU.standardise(orders), k=k)


def kmeans_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    orders = orders_for(spark, base)
    if orders.count() < 5 * k:
        return spark.createDataFrame([], "order_code string, cluster int")
    return _assignments(spark, base, k).select("order_code", "cluster")


def cluster_profiles(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    orders = orders_for(spark, base)
    return CU.profiles(_assignments(spark, base, k), orders)


def partition_clustering_comparison(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """k-means beside bisecting k-means over all orders."""
    orders = orders_for(spark, base)
    if orders.count() < 5 * k:
        return spark.createDataFrame([], CU.PARTITION_SCHEMA)
    return CU.compare_partitions(CU.standardise(orders), k)


def _density_clusters(spark: SparkSession, base: str, radius: float, least: int) -> tuple[DataFrame, DataFrame]:
    """Standardised measures of all orders that have all six, and their density clusters."""
    orders = orders_for(spark, base).dropna(subset=CU.CLUSTER_FEATURES)
    z = keep_table(CU.standardise(orders, impute=False), "standardised")
    if z.count() < 50:
        return z, spark.createDataFrame([], "order_code string, cluster int, is_core boolean")
    found = DE.density_clusters(z.select(F.col("order_code").alias("id"), F.array(*CU.CLUSTER_FEATURES).alias("x")), radius, least)
    return z, found.withColumnRenamed("id", "order_code")


def density_clusters(spark: SparkSession, base: str, radius: float = 0.8, least: int = 10) -> DataFrame:
    """Density-based cluster of every order with all six measures; -1 is noise."""
    return _density_clusters(spark, base, radius, least)[1]


def density_clustering_indices(spark: SparkSession, base: str, radius: float = 0.8, least: int = 10) -> DataFrame:
    """Noise share, cluster sizes and structure indices of the density-based clusters."""
    z, found = _density_clusters(spark, base, radius, least)
    return CU.density_indices(z.join(keep_table(found, "density-clusters"), "order_code"))


def cluster_scatter_sample(spark: SparkSession, base: str, k: int = 4, size: int = 600, seed: int = 42) -> DataFrame:
    """Distance, time and cluster of a seeded sample of orders, for a scatter plot."""
    drawn = hash_sample(kmeans_clusters(spark, base, k), size, seed)
    return (drawn.join(orders_for(spark, base), "order_code")
            .select("order_code", "distance_km", "time_taken_min", "cluster"))


def experiment_samples(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    orders = orders_for(spark, base)
    complete = orders.where(F.greatest(*[F.col(c).isNull() for c in CU.CLUSTER_FEATURES]) == F.lit(False))
    parts = [("clustering", complete, 4000), ("itemsets", orders, 10000), ("outliers", orders, 5000)]
    out = None
    for name, df, n in parts:
        s = hash_sample(df.select("order_code"), n, seed).select(F.lit(name).alias("experiment"), "order_code")
        out = s if out is None else out.unionByName(s)
    return out


def _iforest_flags(spark: SparkSession, base: str) -> DataFrame:
    points = OU.impute_median(orders_for(spark, base))
    return OU.top_fraction(OU.isolation_scores(points).cache(), 0.02)


def isolation_outliers(spark: SparkSession, base: str) -> DataFrame:
    flagged = _iforest_flags(spark, base)
    exp = X.expected_by_distance(orders_for(spark, base))
    return (flagged.join(exp, "order_code", "left")
            .select("order_code", "score", "expected_time", "deviation", "note"))


def _lof_flags(spark: SparkSession, base: str) -> DataFrame:
    points = OU.impute_median(orders_for(spark, base))
    return OU.top_fraction(OU.lof_scores(points).cache(), 0.02)


def lof_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Orders flagged by local outlier factor (20 neighbours, top 2 %)."""
    return _lof_flags(spark, base).select("order_code", F.col("score").alias("lof"))


def detector_agreement(spark: SparkSession, base: str) -> DataFrame:
    n = orders_for(spark, base).count()
    return OU.agreement(n, _iforest_flags(spark, base), _lof_flags(spark, base), spark)
