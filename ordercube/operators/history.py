"""How figures change: from week to week, and as late records and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercube.operators.current import latest_versions

DRIVERS = ["traffic", "weather", "vehicle_type", "order_type", "city", "festival", "hour"]
#: Days after an order day for which its figures are followed.
FOLLOWED_DAYS = 30


def _beside_last_week(weeks: DataFrame, *keys: str) -> DataFrame:
    """Orders and delays of each week and key beside those of the week before."""
    def of(now: int) -> list:
        week = F.col("week_start") if now else F.date_add("week_start", 7)
        counts = [(F.col(c) if mine == now else F.lit(0)).cast("long").alias(name) for mine, c, name in (
            (1, "orders", "orders"), (1, "delayed", "delayed"), (0, "orders", "prev_orders"), (0, "delayed", "prev_delayed"))]
        return [week.alias("week_start"), *keys, *counts]

    both = weeks.select(*of(1)).union(weeks.select(*of(0)))
    return both.groupBy("week_start", *keys).agg(*(F.sum(c).alias(c) for c in ("orders", "delayed", "prev_orders", "prev_delayed")))


def weekly_delay_drivers(orders: DataFrame) -> DataFrame:
    """What moved the delay rate from one week to the next, in percentage points.

    For each value of each condition, ``mix_pp`` is the part due to its share of the
    orders and ``rate_pp`` the part due to its own delay rate; over a condition's values
    they add up to the change of the overall rate. Orders are counted once per week and
    value; everything after that works on these counts.
    """
    rows = orders.where(F.col("order_ts").isNotNull()).select(
        F.to_date(F.date_trunc("week", "order_ts")).alias("week_start"), "is_delayed", *(F.col(c).cast("string").alias(c) for c in DRIVERS))
    values = (rows.unpivot(["week_start", "is_delayed"], DRIVERS, "dimension", "label")
              .groupBy("week_start", "dimension", "label").agg(F.count("*").alias("orders"), F.sum("is_delayed").alias("delayed")))
    weeks = _beside_last_week(rows.groupBy("week_start").agg(F.count("*").alias("orders"), F.sum("is_delayed").alias("delayed")))
    weeks = weeks.where("orders > 0 AND prev_orders > 0").select(
        "week_start", F.col("orders").alias("all_orders"), F.col("prev_orders").alias("all_prev"),
        (100 * F.col("prev_delayed") / F.col("prev_orders")).alias("all_prev_pct"))
    pct = lambda delayed, n: F.when(F.col(n) > 0, 100 * F.col(delayed) / F.col(n))
    share, before = F.col("orders") / F.col("all_orders"), F.col("prev_orders") / F.col("all_prev")
    known = F.coalesce("prev_delay_pct", "all_prev_pct")
    return (_beside_last_week(values, "dimension", "label").join(F.broadcast(weeks), "week_start")
            .withColumn("delay_pct", pct("delayed", "orders")).withColumn("prev_delay_pct", pct("prev_delayed", "prev_orders"))
            .select("week_start", "dimension", "label", "orders", "prev_orders", "delay_pct", "prev_delay_pct",
                    F.round((share - before) * (known - F.col("all_prev_pct")), 6).alias("mix_pp"),
                    F.round(F.coalesce(share * (F.col("delay_pct") - known), F.lit(0.0)), 6).alias("rate_pp")))


def daily_figures_as_known(versions: DataFrame, last: DataFrame) -> DataFrame:
    """Figures of every order day as they were known that evening and on the 30 days after.

    ``versions`` holds every received version of every order, ``last`` one row with the
    last day that records landed on (``last_day``). A version counts from the evening it
    landed until a newer one lands, so it adds its values on one day and takes them back on
    another. These steps are summed per order day before anything is added up over time.
    """
    landed = versions.where(F.col("landed_at").isNotNull()).withColumn("known", F.to_date("landed_at"))
    newer = Window.partitionBy("order_code").orderBy("known")
    held = (latest_versions(landed, ["order_code", "known"])
            .select(F.to_date("order_ts").alias("order_day"), "known", F.lead("known").over(newer).alias("until"), "time_taken_min", "is_delayed")
            .where(F.col("order_day").isNotNull()))
    step = lambda day, sign: F.struct(F.greatest(F.datediff(day, "order_day"), F.lit(0)).alias("days_later"), F.lit(sign).alias("sign"))
    steps = (held.select("*", F.explode(F.array(step("known", 1), step("until", -1))).alias("step"))
             .where((F.col("step.sign") > 0) | F.col("until").isNotNull())
             .groupBy("order_day", "step.days_later")
             .agg(F.sum("step.sign").alias("orders"), F.sum(F.col("step.sign") * F.col("is_delayed")).alias("delayed"),
                  F.sum(F.when(F.col("time_taken_min").isNotNull(), F.col("step.sign"))).alias("timed"),
                  F.sum(F.col("step.sign") * F.col("time_taken_min")).alias("minutes")))
    today = steps.groupBy("order_day").agg(F.sum("orders").alias("today"))
    days = (landed.select(F.to_date("order_ts").alias("order_day")).where("order_day IS NOT NULL").distinct()
            .select("order_day", F.explode(F.sequence(F.lit(0), F.lit(FOLLOWED_DAYS))).alias("days_later"))
            .crossJoin(F.broadcast(last)).where(F.date_add("order_day", F.col("days_later")) <= F.col("last_day")))
    so_far = Window.partitionBy("order_day").orderBy("days_later")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
    return (days.join(steps, ["order_day", "days_later"], "left")
            .select("order_day", "days_later", *map(total, ("orders", "delayed", "timed", "minutes")))
            .join(today, "order_day", "left")
            .select("order_day", "days_later", "orders", F.when(F.col("timed") > 0, F.col("minutes") / F.col("timed")).alias("avg_time"),
                    F.when(F.col("orders") > 0, 100 * F.col("delayed") / F.col("orders")).alias("delay_pct"),
                    F.when(F.col("today") > 0, 100 * F.col("orders") / F.col("today")).alias("complete_pct")))
