"""Explorer, OLAP, hotspot and explanation jobs over current orders.

Each job takes ``(spark, base)`` (the folder of landed tables) plus its
parameters with their screen defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercube.operators import explain as X
from ordercube.operators import filters as FL
from ordercube.operators import geo as G
from ordercube.operators import olap as OL
from ordercube.plans.store import orders_for


def delivery_filter_metrics(spark: SparkSession, base: str, filters: dict | None = None,
                            date_from=None, date_to=None) -> DataFrame:
    return FL.delivery_metrics(FL.apply_filters(orders_for(spark, base), filters, date_from, date_to))


def orders_search_page(spark: SparkSession, base: str, q: str = "", page: int = 1, size: int = 25,
                       band: str = "", sort: str = "", sla: float = 40.0) -> DataFrame:
    return FL.search_page(orders_for(spark, base), q, page, size, band, sort, sla)


DEFAULT_LOOKUPS = ["0", "-1", "1", "-2"]


def order_lookup(spark: SparkSession, base: str, requested: list[str] | None = None) -> DataFrame:
    return FL.lookup(orders_for(spark, base), requested or DEFAULT_LOOKUPS)


def longest_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return FL.longest_deliveries(orders_for(spark, base))


def scatter_sample(spark: SparkSession, base: str, n: int = 800, seed: int = 42) -> DataFrame:
    return FL.scatter_sample(orders_for(spark, base), n, seed)


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return FL.filter_options(orders_for(spark, base))


def olap_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return OL.dimensions_catalogue(orders_for(spark, base))


def olap_rollup(spark: SparkSession, base: str, dimension: str = "hour", metric: str = "avg_time") -> DataFrame:
    return OL.roll_up(orders_for(spark, base), dimension, metric)


def olap_drilldown(spark: SparkSession, base: str, dimension: str = "hour", metric: str = "avg_time") -> DataFrame:
    return OL.drill_down(orders_for(spark, base), dimension, metric)


def olap_slice_dice(spark: SparkSession, base: str, filters: dict | None = None, dimension: str = "hour",
                    metric: str = "avg_time") -> DataFrame:
    return OL.slice_dice(orders_for(spark, base), filters, dimension, metric)


def olap_pivot(spark: SparkSession, base: str, rows: str = "vehicle_type", columns: str = "weather",
               metric: str = "avg_time") -> DataFrame:
    return OL.pivot(orders_for(spark, base), rows, columns, metric)


def olap_cube(spark: SparkSession, base: str) -> DataFrame:
    return OL.cube(orders_for(spark, base))


def hotspot_grid(spark: SparkSession, base: str) -> DataFrame:
    return G.hotspot_grid(orders_for(spark, base))


def order_peer_gaps(spark: SparkSession, base: str) -> DataFrame:
    return X.peer_gaps(orders_for(spark, base))


def late_factor_shares(spark: SparkSession, base: str) -> DataFrame:
    return X.factor_shares(X.peer_gaps(orders_for(spark, base)))


def order_explanations(spark: SparkSession, base: str) -> DataFrame:
    return X.explanations(orders_for(spark, base))


def expected_by_distance(spark: SparkSession, base: str) -> DataFrame:
    return X.expected_by_distance(orders_for(spark, base))
