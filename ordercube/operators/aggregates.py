"""Overview and breakdown aggregates over current orders.

Most breakdowns are views of one shared *dimension summary*: a single
unpivot of the categorical columns followed by one partially aggregated
group-by, so a dashboard reads the orders once for all of its series. The
summary has one row per (dimension, value) and is tiny next to the orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercube.functions import columns as C
from ordercube.operators.quantiles import order_statistics

# Dimensions of the shared summary, by column name.
SUMMARY_DIMENSIONS = ["weather", "traffic", "vehicle_type", "order_type", "city", "festival",
                      "delay_band", "hour", "weekday"]

# Series names used by the breakdown charts and the column each reads.
FOUR_SERIES = [("traffic", "traffic"), ("weather", "weather"), ("vehicle", "vehicle_type"),
               ("city", "city")]
SIX_SERIES = FOUR_SERIES + [("hour", "hour"), ("order_type", "order_type")]


def dimension_summary(orders: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Orders, timed orders, time sum, delayed and distance sums per value of
    every dimension (null is its own value)."""
    dims = dimensions or SUMMARY_DIMENSIONS
    base = orders.select(
        F.col("time_taken_min").alias("_t"), F.col("is_delayed").alias("_late"),
        F.col("distance_km").alias("_d"),
        *[C.as_label(d).alias(d) for d in dims])
    long = base.unpivot(["_t", "_late", "_d"], dims, "dimension", "label")
    return long.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_t").alias("timed_orders"),
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("time_sum"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("delayed"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("distance_sum"),
        F.count("_d").alias("distanced_orders"),
    )


def _series(summary: DataFrame, series: list[tuple[str, str]]) -> DataFrame:
    """Summary rows of the chosen dimensions renamed to series names."""
    mapping = F.create_map(*[x for s, d in series for x in (F.lit(d), F.lit(s))])
    return (summary.where(F.col("dimension").isin([d for _, d in series]))
            .withColumn("series", mapping[F.col("dimension")]))


def _rank(order: list[Column], by: str = "series") -> Column:
    return F.row_number().over(Window.partitionBy(by).orderBy(*order))


def category_counts(summary: DataFrame, top: int = 12) -> DataFrame:
    """Twelve most common values per series; null values count as 'Unknown'."""
    s = (_series(summary, [("weather", "weather"), ("traffic", "traffic"),
                           ("vehicle", "vehicle_type"), ("city", "city")])
         .withColumn("label", F.coalesce("label", F.lit("Unknown")))
         .groupBy("series", "label").agg(F.sum("orders").cast("bigint").alias("orders")))
    return (s.withColumn("rank", _rank([F.desc("orders"), F.asc("label")]))
            .where(F.col("rank") <= top)
            .select("series", "label", "orders", F.col("rank").cast("int")))


def delay_rate_by_dimension(summary: DataFrame, top: int = 12) -> DataFrame:
    """Delay percentage per value, top twelve by rate per series."""
    s = (_series(summary, FOUR_SERIES).where(F.col("label").isNotNull())
         .select("series", "label", (F.lit(100.0) * F.col("delayed") / F.col("orders")).alias("delay_pct"),
                 F.col("orders").cast("bigint")))
    return (s.withColumn("rank", _rank([F.desc("delay_pct"), F.asc("label")]))
            .where(F.col("rank") <= top)
            .select("series", "label", "delay_pct", "orders", F.col("rank").cast("int")))


def _avg_time() -> Column:
    return F.when(F.col("timed_orders") > 0, F.col("time_sum") / F.col("timed_orders"))


def mean_by_dimension(summary: DataFrame) -> DataFrame:
    """Mean delivery time and timed-order count per value of four series."""
    return (_series(summary, FOUR_SERIES).where(F.col("label").isNotNull())
            .select("series", "label", _avg_time().alias("avg_time"),
                    F.col("timed_orders").cast("bigint")))


def time_by_six_dimensions(summary: DataFrame) -> DataFrame:
    """Mean delivery time per value of six series in one long table."""
    return (_series(summary, SIX_SERIES).where(F.col("label").isNotNull())
            .select("series", "label", _avg_time().alias("avg_time")))


def best_worst_levels(summary: DataFrame) -> DataFrame:
    """Fastest and slowest value of four dimensions, and the slowest hour."""
    means = time_by_six_dimensions(summary).where(F.col("avg_time").isNotNull())
    four = means.where(F.col("series") != "hour").where(F.col("series") != "order_type")
    best = (four.withColumn("r", _rank([F.asc("avg_time"), F.asc("label")]))
            .where("r = 1").select(F.col("series").alias("dimension"), F.lit("best").alias("kind"),
                                   "label", "avg_time"))
    worst = (four.withColumn("r", _rank([F.desc("avg_time"), F.asc("label")]))
             .where("r = 1").select(F.col("series").alias("dimension"), F.lit("worst").alias("kind"),
                                    "label", "avg_time"))
    hours = means.where(F.col("series") == "hour").withColumn("h", F.col("label").cast("int"))
    peak = (hours.withColumn("r", _rank([F.desc("avg_time"), F.asc("h")]))
            .where("r = 1").select(F.lit("hour").alias("dimension"), F.lit("peak_hour").alias("kind"),
                                   C.hour_label("h").alias("label"), "avg_time"))
    return best.unionByName(worst).unionByName(peak)


def overview_kpis(orders: DataFrame) -> DataFrame:
    """Order count, mean/median time, mean distance/rating/speed, delay rates."""
    row = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("time_taken_min").alias("avg_delivery_time"),
        F.median("time_taken_min").alias("median_delivery_time"),
        F.avg("distance_km").alias("avg_distance"),
        F.avg("courier_rating").alias("avg_rating"),
        F.avg("speed_kmph").alias("avg_speed"),
        F.coalesce(F.sum("is_delayed"), F.lit(0)).cast("bigint").alias("delayed_orders"),
    )
    delay_pct = F.try_divide(F.lit(100.0) * F.col("delayed_orders"), F.col("total_orders"))
    return row.select(
        F.col("total_orders").cast("bigint"), "avg_delivery_time",
        F.col("median_delivery_time").cast("double"), "avg_distance", "avg_rating", "avg_speed",
        "delayed_orders", delay_pct.alias("delay_pct"), (F.lit(100.0) - delay_pct).alias("on_time_pct"))


def orders_per_day(orders: DataFrame, days: int = 60) -> DataFrame:
    """Order counts of the latest ``days`` order days that have orders."""
    per_day = (orders.where(F.col("order_ts").isNotNull())
               .groupBy(F.to_date("order_ts").alias("order_day"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))
    return per_day.orderBy(F.desc("order_day")).limit(days).orderBy("order_day")


def time_by_hour(orders: DataFrame) -> DataFrame:
    """Mean delivery time and order count per hour of order."""
    return (orders.where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.avg("time_taken_min").alias("avg_time"), F.count(F.lit(1)).cast("bigint").alias("orders"))
            .select("hour", C.hour_label("hour").alias("label"), "avg_time", "orders")
            .orderBy("hour"))


def time_histogram(orders: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of delivery time over its observed range.

    Edges e_i = lo + i·step (step = (hi − lo)/bins, last edge = hi); a value
    goes to the bin whose edges enclose it, the last bin being closed. The
    arithmetic estimate of the bin is corrected against the edges so values
    on an edge land exactly where the edge comparison puts them.
    """
    t = F.col("time_taken_min")
    vals = orders.where(t.isNotNull()).select(t.alias("v"))
    stats = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = stats.where(F.col("mn").isNotNull()).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    step = (F.col("hi") - F.col("lo")) / bins

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * step)

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) * (F.lit(bins) / (F.col("hi") - F.col("lo")))),
                               F.lit(0)), F.lit(bins - 1))
    b1 = F.when(F.col("v") < edge(guess), guess - 1).otherwise(guess)
    b2 = F.when((F.col("v") >= edge(b1 + 1)) & (b1 != bins - 1), b1 + 1).otherwise(b1)
    counts = (vals.crossJoin(F.broadcast(stats)).select(b2.cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("orders")))
    spark = orders.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    lo_e = edge(F.col("bin"))
    hi_e = edge(F.col("bin") + 1)
    return (grid.join(counts, "bin", "left")
            .select("bin", lo_e.alias("bin_lo"), hi_e.alias("bin_hi"),
                    F.concat_ws("-", F.bround(lo_e, 0).cast("bigint").cast("string"),
                                F.bround(hi_e, 0).cast("bigint").cast("string")).alias("label"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
            .orderBy("bin"))


def city_area_table(orders: DataFrame) -> DataFrame:
    """Per-city timed orders, mean time, delay %, mean distance and rating."""
    t = (orders.where(F.col("city").isNotNull()).groupBy("city")
         .agg(F.count("time_taken_min").cast("bigint").alias("orders"),
              F.avg("time_taken_min").alias("avg_time"),
              (F.lit(100.0) * F.avg("is_delayed")).alias("delay_pct"),
              F.avg("distance_km").alias("avg_distance"),
              F.avg("courier_rating").alias("avg_rating")))
    w = Window.orderBy(F.desc("delay_pct"), F.asc("city"))
    return t.withColumn("rank", F.row_number().over(w).cast("int"))


def far_distance_delay(orders: DataFrame, q: float = 0.8) -> DataFrame:
    """Delay rate of orders beyond the distance 0.8-quantile vs the overall rate."""
    stats = orders.agg(F.percentile("distance_km", q).alias("p80"),
                       F.avg("is_delayed").alias("overall_delay_rate"))
    far = F.col("distance_km") > F.col("p80")
    out = (orders.select("distance_km", "is_delayed").crossJoin(F.broadcast(stats))
           .agg(F.first("p80").alias("p80"),
                F.count_if(far).cast("bigint").alias("far_orders"),
                F.avg(F.when(far, F.col("is_delayed"))).alias("far_delay_rate"),
                F.first("overall_delay_rate").alias("overall_delay_rate")))
    ratio = F.when(F.col("overall_delay_rate") != 0, F.col("far_delay_rate") / F.col("overall_delay_rate"))
    return out.select(F.col("p80").cast("double"), "far_orders", "far_delay_rate",
                      F.col("overall_delay_rate").cast("double"), ratio.alias("ratio"))


STAT_MEASURES = ["time_taken_min", "distance_km", "courier_rating", "courier_age", "hour",
                 "multiple_deliveries", "speed_kmph"]


def column_statistics(orders: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Exact median, 0.8-quantile and mode of each numeric measure, found without
    holding all values of a measure in one task."""
    measures = measures or STAT_MEASURES
    found = order_statistics(orders, measures, [0.5, 0.8])
    rows = [(m, own.get("non_null", 0), own.get(0.5), own.get(0.8), own.get("mode")) for m in measures for own in [found.get(m, {})]]
    return orders.sparkSession.createDataFrame(rows, "measure string, non_null bigint, median double, p80 double, mode double")


def distance_time_correlation(orders: DataFrame) -> DataFrame:
    """Pearson correlation of distance and delivery time over complete pairs.

    Computed from population moments with guarded division, so a constant
    variable gives null instead of a division error.
    """
    both = F.col("distance_km").isNotNull() & F.col("time_taken_min").isNotNull()
    x = F.when(both, F.col("distance_km"))
    y = F.when(both, F.col("time_taken_min"))
    row = orders.agg(F.count(F.lit(1)).alias("rows"), F.count_if(both).alias("pairs"),
                     F.covar_pop(x, y).alias("cov"), F.stddev_pop(x).alias("sx"),
                     F.stddev_pop(y).alias("sy"))
    ok = (F.col("rows") > 10) & (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    corr = F.when(ok, F.col("cov") / (F.col("sx") * F.col("sy")))
    corr = F.when(corr > 1, 1.0).when(corr < -1, -1.0).otherwise(corr)
    return row.select(F.col("pairs").cast("bigint"), corr.cast("double").alias("corr"))


def sla_bands(orders: DataFrame, sla: float = C.DEFAULT_SLA) -> DataFrame:
    """SLA band of every current order."""
    return orders.select("order_code", "time_taken_min", C.sla_band("time_taken_min", sla).alias("sla_band"))


def sla_summary(orders: DataFrame, sla: float = C.DEFAULT_SLA) -> DataFrame:
    """Count and share per SLA band, all three bands present."""
    spark = orders.sparkSession
    bands = spark.createDataFrame([(b, i + 1) for i, b in enumerate(C.SLA_BANDS)], "band string, band_order int")
    banded = sla_bands(orders, sla)
    counts = banded.groupBy(F.col("sla_band").alias("band")).agg(F.count(F.lit(1)).alias("orders"))
    total = banded.agg(F.count(F.lit(1)).alias("total"))
    return (bands.join(counts, "band", "left").crossJoin(total)
            .select("band", "band_order", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.try_divide(F.lit(100.0) * F.col("orders"), F.col("total")), F.lit(0.0))
                    .alias("pct"))
            .orderBy("band_order"))


def late_arrivals(orders: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """How late records land relative to their order day, per order day."""
    hours = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("landed_at")) / 3.6e9
    return (orders.where(F.col("order_ts").isNotNull())
            .select(F.to_date("order_ts").alias("order_day"), hours.alias("h"))
            .groupBy("order_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.count_if(F.col("h") > late_hours).cast("bigint").alias("late_orders"),
                 F.max("h").cast("double").alias("max_lateness_hours"))
            .select("order_day", "orders", "late_orders",
                    (F.lit(100.0) * F.col("late_orders") / F.col("orders")).alias("late_pct"),
                    "max_lateness_hours"))


def approx_time_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 delivery time per city (rank error ≤ 1/accuracy
    of the group size), in bounded memory per group."""
    q = F.percentile_approx("time_taken_min", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("time_taken_min").isNotNull())
            .groupBy("city")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
            .select("city", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_couriers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct couriers per order day."""
    return (orders.where(F.col("order_ts").isNotNull() & F.col("courier_code").isNotNull())
            .groupBy(F.to_date("order_ts").alias("order_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.approx_count_distinct("courier_code", rsd).cast("bigint").alias("couriers")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
