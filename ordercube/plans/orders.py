"""Order ETL plans: raw records → cleaned → featured → current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercube.operators.clean import clean_orders
from ordercube.operators.current import latest_versions
from ordercube.operators.features import add_features
from ordercube.sources.tables import read_orders


def featured_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned and enriched order records, one per kept row."""
    return add_features(clean_orders(read_orders(spark, base)))


def current_orders_from(raw: DataFrame) -> DataFrame:
    """Current orders computed from raw records in one plan.

    Repeated-row removal is skipped: exact repeats are collapsed by the
    latest-version pick anyway, so the plan has a single shuffle (by
    order_code) with a map-side limit of one row per key.
    """
    return latest_versions(add_features(clean_orders(raw, dedup=False)))


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """The current-orders table for the landed tables under ``base``."""
    return current_orders_from(read_orders(spark, base))
