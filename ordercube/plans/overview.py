"""Overview jobs: each takes ``(spark, base)`` where ``base`` is the folder of
landed tables, builds current orders and returns one report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercube.operators import advice
from ordercube.operators import aggregates as A
from ordercube.operators import rules as R
from ordercube.plans.store import orders_for


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    return A.overview_kpis(orders_for(spark, base))


def orders_per_day(spark: SparkSession, base: str) -> DataFrame:
    return A.orders_per_day(orders_for(spark, base))


def time_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return A.time_by_hour(orders_for(spark, base))


def delivery_time_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.time_histogram(orders_for(spark, base))


def dimension_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.dimension_summary(orders_for(spark, base))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.category_counts(A.dimension_summary(orders_for(spark, base)))


def delay_rate_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    return A.delay_rate_by_dimension(A.dimension_summary(orders_for(spark, base)))


def mean_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    return A.mean_by_dimension(A.dimension_summary(orders_for(spark, base)))


def time_by_six_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return A.time_by_six_dimensions(A.dimension_summary(orders_for(spark, base)))


def best_worst_levels(spark: SparkSession, base: str) -> DataFrame:
    return A.best_worst_levels(A.dimension_summary(orders_for(spark, base)))


def city_area_table(spark: SparkSession, base: str) -> DataFrame:
    return A.city_area_table(orders_for(spark, base))


def far_distance_delay(spark: SparkSession, base: str) -> DataFrame:
    return A.far_distance_delay(orders_for(spark, base))


def column_statistics(spark: SparkSession, base: str) -> DataFrame:
    return A.column_statistics(orders_for(spark, base))


def distance_time_correlation(spark: SparkSession, base: str) -> DataFrame:
    return A.distance_time_correlation(orders_for(spark, base))


def sla_bands(spark: SparkSession, base: str, sla: float = 40.0) -> DataFrame:
    return A.sla_bands(orders_for(spark, base), sla)


def sla_summary(spark: SparkSession, base: str, sla: float = 40.0) -> DataFrame:
    return A.sla_summary(orders_for(spark, base), sla)


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_arrivals(orders_for(spark, base))


def approx_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_time_quantiles(orders_for(spark, base))


def approx_distinct_couriers(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_couriers(orders_for(spark, base))


def overview_insights(spark: SparkSession, base: str) -> DataFrame:
    orders = orders_for(spark, base)
    return R.insights(A.dimension_summary(orders), A.distance_time_correlation(orders))


def advice_texts(spark: SparkSession, base: str) -> DataFrame:
    """Title, evidence, action and expected impact of every rule that fires."""
    orders = orders_for(spark, base)
    summary = A.dimension_summary(orders)
    return advice.advice_texts(R.insights(summary, A.distance_time_correlation(orders)),
                               R.recommendations(summary, A.far_distance_delay(orders)), R.vehicle_gap(summary))


def recommendations(spark: SparkSession, base: str) -> DataFrame:
    orders = orders_for(spark, base)
    return R.recommendations(A.dimension_summary(orders), A.far_distance_delay(orders))
