"""Courier-planning jobs over current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.operators import history as H
from ordercube.operators import planning as P
from ordercube.plans.orders import featured_orders
from ordercube.plans.store import orders_for
from ordercube.sources.tables import read_orders


def courier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return P.courier_scorecard(orders_for(spark, base))


def orders_under_way_peaks(spark: SparkSession, base: str) -> DataFrame:
    return P.under_way_peaks(orders_for(spark, base))


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return P.demand_forecast(orders_for(spark, base))


def courier_shifts(spark: SparkSession, base: str) -> DataFrame:
    return P.courier_shifts(orders_for(spark, base))


def weekly_delay_drivers(spark: SparkSession, base: str) -> DataFrame:
    return H.weekly_delay_drivers(orders_for(spark, base))


def daily_figures_as_known(spark: SparkSession, base: str) -> DataFrame:
    last = read_orders(spark, base).agg(F.to_date(F.max("landed_at")).alias("last_day"))
    return H.daily_figures_as_known(featured_orders(spark, base), last)
