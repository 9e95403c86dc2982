"""Rule-based insights and recommendations as typed rows.

Each rule reads the shared dimension summary (or a one-row statistic) and
yields at most one row; numbers stay numbers so rules can be compared and
tested without parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercube.functions import columns as C
from ordercube.operators.aggregates import union_all

INSIGHT_SCHEMA = "rule_id string, subject string, value double, other string, other_value double, severity string"
RECOMMENDATION_SCHEMA = "rule_id string, subject string, value double, baseline double"


def _values(summary: DataFrame, dimension: str) -> DataFrame:
    return (summary.where((F.col("dimension") == dimension) & F.col("label").isNotNull())
            .select("label",
                    F.when(F.col("timed_orders") > 0, F.col("time_sum") / F.col("timed_orders")).alias("avg_time"),
                    (F.col("delayed") / F.col("orders")).cast("double").alias("rate")))


def _pick(df: DataFrame, order) -> DataFrame:
    """First row of a small frame under an explicit total order."""
    return df.withColumn("_r", F.row_number().over(Window.orderBy(*order))).where("_r = 1").drop("_r")


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def insights(summary: DataFrame, correlation: DataFrame) -> DataFrame:
    """Up to five insights: peak hour, traffic impact, distance effect,
    weather risk and city hotspot."""
    hours = (_values(summary, "hour").where(F.col("avg_time").isNotNull())
             .withColumn("h", F.col("label").cast("int")))
    r1 = _pick(hours, [F.desc("avg_time"), F.asc("h")]).select(
        F.lit("R1").alias("rule_id"), F.col("label").alias("subject"), F.col("avg_time").alias("value"),
        F.lit(None).cast("string").alias("other"), F.lit(None).cast("double").alias("other_value"),
        F.lit("warning").alias("severity"))

    traffic = _values(summary, "traffic").where(F.col("avg_time").isNotNull())
    hi = _pick(traffic, [F.desc("avg_time"), F.asc("label")]).select(
        F.col("label").alias("subject"), F.col("avg_time").alias("value"))
    lo = _pick(traffic, [F.asc("avg_time"), F.asc("label")]).select(
        F.col("label").alias("other"), F.col("avg_time").alias("other_value"))
    r2 = (hi.crossJoin(lo).crossJoin(_count(traffic, "n")).where("n >= 2")
          .select(F.lit("R2").alias("rule_id"), "subject", "value", "other", "other_value",
                  F.lit("info").alias("severity")))

    r3 = (correlation.where(F.col("corr").isNotNull())
          .select(F.lit("R3").alias("rule_id"), F.lit(None).cast("string").alias("subject"),
                  F.col("corr").alias("value"), F.lit(None).cast("string").alias("other"),
                  F.lit(None).cast("double").alias("other_value"),
                  F.when(F.col("corr") >= 0.5, "warning").otherwise("info").alias("severity")))

    weather = _values(summary, "weather")
    r4 = _pick(weather, [F.desc("rate"), F.asc("label")]).select(
        F.lit("R4").alias("rule_id"), F.col("label").alias("subject"), F.col("rate").alias("value"),
        F.lit(None).cast("string").alias("other"), F.lit(None).cast("double").alias("other_value"),
        F.when(F.col("rate") > 0.5, "warning").otherwise("info").alias("severity"))

    city = _values(summary, "city")
    c_hi = _pick(city, [F.desc("rate"), F.asc("label")]).select(
        F.col("label").alias("subject"), F.col("rate").alias("value"))
    c_lo = _pick(city, [F.asc("rate"), F.asc("label")]).select(
        F.col("label").alias("other"), F.col("rate").alias("other_value"))
    r5 = (c_hi.crossJoin(c_lo).crossJoin(_count(city, "n")).where("n >= 2")
          .select(F.lit("R5").alias("rule_id"), "subject", "value", "other", "other_value",
                  F.lit("info").alias("severity")))
    return union_all([r1, r2, r3, r4, r5]).orderBy("rule_id")


def vehicle_gap(summary: DataFrame) -> DataFrame:
    """The slowest and the fastest vehicle type with their mean times, if there are
    two and they differ by more than three minutes."""
    vehicle = _values(summary, "vehicle_type").where(F.col("avg_time").isNotNull())
    v_hi = _pick(vehicle, [F.desc("avg_time"), F.asc("label")]).select(
        F.col("label").alias("slow"), F.col("avg_time").alias("value"))
    v_lo = _pick(vehicle, [F.asc("avg_time"), F.asc("label")]).select(
        F.col("label").alias("fast"), F.col("avg_time").alias("baseline"))
    return (v_hi.crossJoin(v_lo).crossJoin(_count(vehicle, "n"))
            .where((F.col("n") >= 2) & (F.col("value") - F.col("baseline") > 3)))


def recommendations(summary: DataFrame, far: DataFrame) -> DataFrame:
    """Recommendations on peak hours, traffic, long distance, vehicle gap and
    weather; a fallback row when no rule fires."""
    hours = _values(summary, "hour").withColumn("h", F.col("label").cast("int"))
    ranked = hours.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("rate"), F.asc("h"))))
    r6 = (ranked.agg(
        F.sort_array(F.collect_list(F.when(F.col("_r") <= 3, F.struct("_r", C.hour_label("h").alias("l")))))
        .alias("top"),
        F.max(F.when(F.col("_r") == 1, F.col("rate"))).alias("value"),
        F.avg("rate").alias("baseline"))
        .where(F.col("value") > 1.1 * F.col("baseline"))
        .select(F.lit("R6").alias("rule_id"),
                F.array_join(F.transform("top", lambda s: s["l"]), ", ").alias("subject"),
                "value", "baseline"))

    traffic = _values(summary, "traffic")
    r7 = (_pick(traffic, [F.desc("rate"), F.asc("label")]).where(F.col("rate") > 0.5)
          .select(F.lit("R7").alias("rule_id"), F.col("label").alias("subject"), F.col("rate").alias("value"),
                  F.lit(None).cast("double").alias("baseline")))

    r8 = (far.where((F.col("far_orders") > 20) & (F.col("far_delay_rate") > 1.2 * F.col("overall_delay_rate")))
          .select(F.lit("R8").alias("rule_id"), F.lit(None).cast("string").alias("subject"),
                  F.col("far_delay_rate").alias("value"), F.col("overall_delay_rate").alias("baseline")))

    r9 = (vehicle_gap(summary).select(F.lit("R9").alias("rule_id"), F.concat_ws(" over ", "slow", "fast").alias("subject"),
                                      "value", "baseline"))

    weather = _values(summary, "weather")
    r10 = (_pick(weather, [F.desc("rate"), F.asc("label")]).where(F.col("rate") > 0.5)
           .select(F.lit("R10").alias("rule_id"), F.col("label").alias("subject"), F.col("rate").alias("value"),
                   F.lit(None).cast("double").alias("baseline")))

    fired = union_all([r6, r7, r8, r9, r10])
    spark = summary.sparkSession
    fallback = (spark.createDataFrame([("R11", None, None, None)], RECOMMENDATION_SCHEMA)
                .join(fired.select("rule_id").limit(1), how="left_anti"))
    return (fired.unionByName(fallback)
            .withColumn("_o", F.substring("rule_id", 2, 3).cast("int")).orderBy("_o").drop("_o"))
