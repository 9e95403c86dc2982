"""Numbers for planning couriers: scorecards, deliveries under way, demand forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercube.operators.explain import expected_by_distance

PICKED_TIME = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"
#: Same weekdays that a forecast averages.
FORECAST_WEEKS = 8


def courier_scorecard(orders: DataFrame) -> DataFrame:
    """Orders, times, delays and rating of every courier, and how much slower they are
    than all orders of similar distance."""
    rows = expected_by_distance(orders, keep=["courier_code", "order_ts", "is_delayed", "courier_rating"])
    return (rows.where(F.col("courier_code").isNotNull()).groupBy("courier_code")
            .agg(F.count("*").alias("orders"), F.countDistinct(F.to_date("order_ts")).alias("active_days"),
                 F.avg("time_taken_min").alias("avg_time"), (F.avg("is_delayed") * 100).alias("delay_pct"),
                 F.avg("courier_rating").alias("avg_rating"), F.count("deviation").alias("compared_orders"),
                 F.avg("deviation").alias("avg_deviation")))


def _after(time: Column, seconds: Column) -> Column:
    return time + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _minutes(start: Column, end: Column) -> Column:
    """Exact minutes between two times."""
    return (end - start).cast("interval second").cast("decimal(18,6)") / 60


def trips(orders: DataFrame) -> DataFrame:
    """Pick-up and delivery (``start``, ``end``) of every order with a readable pick-up time;
    null without a day or delivery time. A pick-up hour before the order's hour is on the
    next day."""
    hour = F.regexp_extract("time_picked", PICKED_TIME, 1).try_cast("int")
    minute = F.regexp_extract("time_picked", PICKED_TIME, 2).try_cast("int")
    late = F.coalesce((hour < F.col("hour")).cast("int"), F.lit(0))
    picked = _after(F.to_date("order_ts").cast("timestamp_ntz"), (late * 24 + hour) * 3600 + minute * 60)
    return (orders.where(hour.isNotNull()).select("city", "courier_code", picked.alias("start"), "time_taken_min")
            .withColumn("end", _after(F.col("start"), F.col("time_taken_min") * 60)))


def under_way(orders: DataFrame) -> DataFrame:
    """One row per order and calendar day on which it is under way: from its pick-up, or
    midnight, to its delivery. Orders without a city, day, delivery time or readable
    pick-up time are left out."""
    own = trips(orders.where(F.col("city").isNotNull())).where("end > start")
    last = F.to_date(F.col("end") - F.expr("INTERVAL 0.000001 SECOND"))
    return (own.withColumn("day", F.explode(F.sequence(F.to_date("start"), last)))
            .select("city", "courier_code", "day", F.greatest("start", F.col("day").cast("timestamp_ntz")).alias("start"), "end"))


def under_way_peaks(orders: DataFrame) -> DataFrame:
    """The most deliveries under way at one moment, per city and day, and their couriers.

    Pick-ups and deliveries are first added up per moment, so the running count goes
    over the moments of a day, not over its orders.
    """
    own = under_way(orders)
    moments = (own.select("city", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
        .groupBy("city", "day", "e.at").agg(F.sum("e.step").alias("step")))
    so_far = Window.partitionBy("city", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("running", F.sum("step").over(so_far))
    first = Window.partitionBy("city", "day").orderBy(F.desc("running"), "at")
    peaks = (counted.withColumn("place", F.row_number().over(first)).where("place = 1")
             .select("city", "day", F.col("running").alias("peak_orders"), F.col("at").alias("peak_at")))
    return (own.join(peaks, ["city", "day"]).where("start <= peak_at AND peak_at < end")
            .groupBy("city", "day", "peak_orders", "peak_at").agg(F.countDistinct("courier_code").alias("couriers"))
            .select("city", "day", "peak_orders", "peak_at", "couriers"))


def demand_forecast(orders: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Orders per city and day, from ``weeks`` weeks after the first day to a week after
    the last, beside a forecast made a week ahead: the mean of the same weekday in the
    ``weeks`` weeks before."""
    daily = (orders.where(F.col("order_ts").isNotNull() & F.col("city").isNotNull())
             .groupBy("city", F.to_date("order_ts").alias("day")).agg(F.count("*").alias("n")).persist())
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = (daily.select("city").distinct().crossJoin(F.broadcast(span))
            .where(F.date_add("first", 7 * weeks) <= F.date_add("last", 7))
            .select("city", "last", F.explode(F.sequence(F.date_add("first", 7 * weeks), F.date_add("last", 7))).alias("order_day")))
    # Each day's count serves itself (week 0) and the same weekday of the weeks after it.
    serves = (daily.select("city", "n", "day", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
              .groupBy("city", F.date_add("day", F.col("week") * 7).alias("order_day"))
              .agg(F.sum(F.when(F.col("week") == 0, F.col("n"))).alias("orders"),
                   F.sum(F.when(F.col("week") == 1, F.col("n"))).alias("last_week"),
                   F.sum(F.when(F.col("week") > 0, F.col("n"))).alias("before")))
    none = F.lit(0).cast("long")
    return (grid.join(serves, ["city", "order_day"], "left")
            .select("city", "order_day", F.when(F.col("order_day") <= F.col("last"), F.coalesce("orders", none)).alias("orders"),
                    F.coalesce("last_week", none).alias("last_week"), (F.coalesce("before", none) / weeks).alias("forecast")))


def courier_shifts(orders: DataFrame, pause_min: int = 60) -> DataFrame:
    """Working shifts of every courier, with the minutes on a delivery and between them.

    A shift ends when nothing is picked up until ``pause_min`` minutes after the latest
    delivery. Orders are first added up per courier and moment, so that the running
    counts go over moments and not over orders, however many one courier code has.
    """
    own = trips(orders.where(F.col("courier_code").isNotNull())).where("end IS NOT NULL")
    moments = (own.select("courier_code", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("picked"), F.lit(1).alias("step"), F.col("end")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("picked"), F.lit(-1).alias("step"), F.lit(None).cast("timestamp_ntz").alias("end")))).alias("e"))
        .groupBy("courier_code", "e.at").agg(F.sum("e.picked").alias("picked"), F.sum("e.step").alias("step"), F.max("e.end").alias("end")))
    so_far = Window.partitionBy("courier_code").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("courier_code").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rested = F.col("busy_until").isNull() | (F.col("at") > _after(F.col("busy_until"), F.lit(60 * pause_min)))
    added = _minutes(F.greatest("at", "busy_until"), F.greatest("end", "busy_until"))
    return (moments.withColumn("busy_until", F.max("end").over(earlier)).withColumn("under_way", F.sum("step").over(so_far))
            .withColumn("shift", F.sum(((F.col("picked") > 0) & rested).cast("int")).over(so_far))
            .withColumn("busy", F.when(F.col("end") > F.greatest("at", "busy_until"), added).otherwise(0))
            .groupBy("courier_code", "shift")
            .agg(F.min("at").alias("shift_start"), F.max("end").alias("shift_end"), F.sum("picked").alias("orders"),
                 F.sum("busy").cast("double").alias("busy_min"), F.max("under_way").alias("most_at_once"))
            .select("courier_code", "shift_start", "shift_end", "orders", "busy_min",
                    (_minutes(F.col("shift_start"), F.col("shift_end")).cast("double") - F.col("busy_min")).alias("idle_min"), "most_at_once"))
