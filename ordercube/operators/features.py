"""Canonical order features derived row by row (narrow, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercube.functions import columns as C
from ordercube.operators.clean import CLEAN_COLUMNS

FEATURE_COLUMNS = ["hour", "year", "month", "day", "weekday", "is_weekend", "is_peak",
                   "speed_kmph", "is_delayed", "delay_band"]

ORDER_COLUMNS = CLEAN_COLUMNS + FEATURE_COLUMNS


def add_features(clean: DataFrame, delay_threshold: float = C.DELAY_THRESHOLD) -> DataFrame:
    """All cleaned columns plus hour, calendar parts, flags, speed and bands."""
    ts = F.col("order_ts")
    t = F.col("time_taken_min")
    d = F.col("distance_km")
    # A projection of its own, so that both columns made from the hour share one parse.
    clean = clean.select(*CLEAN_COLUMNS, C.parse_hour("time_ordered").alias("hour"))
    speed = F.when(t.isNotNull() & d.isNotNull(), F.try_divide(d, t / 60.0))
    return clean.select(
        *[F.col(c) for c in CLEAN_COLUMNS],
        F.col("hour"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.date_format(ts, "EEEE").alias("weekday"),
        F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False)).cast("int").alias("is_weekend"),
        C.is_peak("hour").alias("is_peak"),
        C.finite_or_null(speed.cast("double")).alias("speed_kmph"),
        C.is_delayed(t, delay_threshold).alias("is_delayed"),
        C.delay_band(t, delay_threshold).alias("delay_band"),
    )
