"""Cleaning of raw order records and its audit outputs.

The cleaning plan is one lazy chain: normalise text → drop repeated rows →
coerce numbers and dates → null out-of-range facts → drop unusable rows.
Repeated-row removal is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercube.functions import columns as C
from ordercube.session import spread
from ordercube.sources.tables import ORDER_FIELDS, RAW_ORDER_COLUMNS

# Order fields that become doubles.
NUMERIC_FIELDS = [
    "courier_age", "courier_rating", "rest_lat", "rest_lon", "drop_lat", "drop_lon",
    "vehicle_condition", "multiple_deliveries", "time_taken_min", "distance_km",
]

# Rows without either are dropped. Spark tests that before all else, on the whole
# expression of the two columns, so these repeat no step.
FACTS = ["time_taken_min", "distance_km"]

TIME_RANGE = (0.0, 180.0)
DISTANCE_RANGE = (0.0, 100.0)

CLEAN_COLUMNS = [
    "order_code", "courier_code", "courier_age", "courier_rating",
    "rest_lat", "rest_lon", "drop_lat", "drop_lon",
    "order_date", "order_ts", "time_ordered", "time_picked",
    "weather", "traffic", "vehicle_condition", "order_type", "vehicle_type",
    "multiple_deliveries", "festival", "city",
    "time_taken_min", "distance_km", "speed_label", "source_file", "landed_at",
]


def normalise(raw: DataFrame) -> DataFrame:
    """Trim every text column and turn null tokens into nulls.

    Rows are keyed by the normalised order code from here on: a narrow
    input is spread by it, so the de-duplication and the latest-version
    pick that follow find their rows already partitioned.
    """
    types = dict(raw.dtypes)
    key = spread(raw.select(C.normalise_text("order_code").alias("_key"), *raw.columns), "_key")
    # Trimmed texts are a projection of their own, so that each is trimmed once.
    plain = [c for c in RAW_ORDER_COLUMNS if types[c] == "string" and c not in ("order_code", *FACTS)]

    def each(change) -> list:
        return [change(c).alias(c) if c in plain else C.compiled_apart(c).alias(c) if c == "landed_at" else F.col(c)
                for c in RAW_ORDER_COLUMNS]

    trimmed = key.withColumns({"order_code": F.col("_key"), **{c: C.normalise_text(c) for c in FACTS if types[c] == "string"}})
    return trimmed.select(*each(C.strip_text)).select(*each(lambda c: F.when(~F.col(c).isin(C.NULL_TOKENS), F.col(c))))


def coerce(norm: DataFrame) -> DataFrame:
    """Typed columns: numbers, order timestamp, fact range checks."""
    numbers = [c for c in NUMERIC_FIELDS if c not in FACTS]
    typed = norm.select(*[
        F.when(F.col(n).rlike(C.PLAIN_NUMBER), F.col(n).try_cast("double")).alias(n) if n in numbers else e.alias(n)
        for n, e in zip(CLEAN_COLUMNS, _clean_exprs())])
    return typed.select(*[F.when(F.abs(n) < float("inf"), F.col(n)).alias(n) if n in numbers else F.col(n)
                          for n in CLEAN_COLUMNS])


def drop_unusable(df: DataFrame) -> DataFrame:
    return df.where(F.col("time_taken_min").isNotNull() | F.col("distance_km").isNotNull())


def clean_orders(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Cleaned order records, one row per kept row (``orders_clean``).

    ``dedup=False`` skips repeated-row removal for callers that collapse rows
    by key afterwards anyway (the current-orders merge), saving a shuffle.
    """
    norm = normalise(raw)
    if dedup:
        norm = norm.dropDuplicates()
    return drop_unusable(coerce(norm))


def etl_metrics(raw: DataFrame) -> DataFrame:
    """One audit row of a cleaning run.

    Repeated rows are counted while they are removed (group by the whole
    normalised row with a multiplicity), so loaded, removed, flagged and
    dropped counts come from a single shuffle and one final aggregate.
    """
    norm = normalise(raw)
    grouped = norm.groupBy(*RAW_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    t = C.plain_number("time_taken_min")
    d = C.plain_number("distance_km")
    t_ok = C.in_range(t, *TIME_RANGE)
    d_ok = C.in_range(d, *DISTANCE_RANGE)
    typed = grouped.select(
        "_copies",
        t.isNotNull().alias("_t_parsed"), t_ok.isNotNull().alias("_t_ok"),
        d.isNotNull().alias("_d_parsed"), d_ok.isNotNull().alias("_d_ok"),
        *[c.alias(n) for n, c in zip(CLEAN_COLUMNS, _clean_exprs())],
    )
    kept = F.col("time_taken_min").isNotNull() | F.col("distance_km").isNotNull()
    null_cells = sum(
        (F.count_if(kept & F.col(n).isNull()) for n in CLEAN_COLUMNS), F.lit(0)
    )
    row = typed.agg(
        F.sum("_copies").alias("rows_loaded"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicates_removed"),
        (F.count_if(F.col("_t_parsed") & ~F.col("_t_ok"))
         + F.count_if(F.col("_d_parsed") & ~F.col("_d_ok"))).alias("invalid_values_flagged"),
        F.count_if(~kept).alias("rows_dropped_unusable"),
        null_cells.alias("null_cells"),
        F.lit(len(CLEAN_COLUMNS)).alias("columns_out"),
        F.count_if(kept).alias("final_rows"),
    )
    return row.select(
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("duplicates_removed"), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.col("invalid_values_flagged").cast("bigint"),
        F.col("rows_dropped_unusable").cast("bigint"),
        F.col("null_cells").cast("bigint"),
        F.col("columns_out").cast("int"),
        F.col("final_rows").cast("bigint"),
    )


def _clean_exprs():
    """Typed expressions of the cleaned columns over normalised columns."""
    out = []
    for name in CLEAN_COLUMNS:
        if name == "order_ts":
            out.append(C.parse_order_date("order_date"))
        elif name == "time_taken_min":
            out.append(C.in_range_number(name, *TIME_RANGE))
        elif name == "distance_km":
            out.append(C.in_range_number(name, *DISTANCE_RANGE))
        elif name in NUMERIC_FIELDS:
            out.append(C.plain_number(name))
        else:
            out.append(F.col(name))
    return out


def invalid_values(raw: DataFrame) -> DataFrame:
    """Every time or distance value cleaning rejects, with its reason.

    One row per (de-duplicated row, rejected field); ``dropped`` tells
    whether the row was then removed as unusable.
    """
    norm = normalise(raw).dropDuplicates()
    t = C.plain_number("time_taken_min")
    d = C.plain_number("distance_km")
    t_ok = C.in_range(t, *TIME_RANGE)
    d_ok = C.in_range(d, *DISTANCE_RANGE)
    dropped = t_ok.isNull() & d_ok.isNull()

    def reason(raw_c, parsed, ok):
        return (F.when(raw_c.isNull(), None)
                .when(parsed.isNull(), "not_a_number")
                .when(ok.isNull(), "out_of_range"))

    rejected = F.array(
        F.struct(F.lit("time_taken_min").alias("field"), F.col("time_taken_min").alias("raw_value"),
                 reason(F.col("time_taken_min"), t, t_ok).alias("reason")),
        F.struct(F.lit("distance_km").alias("field"), F.col("distance_km").alias("raw_value"),
                 reason(F.col("distance_km"), d, d_ok).alias("reason")),
    )
    return (norm
            .select("order_code", "landed_at", "source_file", dropped.alias("dropped"),
                    F.explode(F.filter(rejected, lambda r: r["reason"].isNotNull())).alias("r"))
            .select("order_code", "landed_at", "source_file", "r.field", "r.raw_value",
                    "r.reason", "dropped"))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Per-column profile of the raw table as stored.

    Distinct and null counts come from one unpivot to (column, value) with a
    partially aggregated group-by, rather than 24 separate distinct
    aggregates that Spark would expand into 24 copies of every row.
    """
    cols = RAW_ORDER_COLUMNS
    dtypes = dict(raw.dtypes)
    # spread by the whole row so the repeated-row count reuses the partitioning
    raw = spread(raw, *cols)
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.sum("n").cast("bigint").alias("row_count"),
    )
    dup = (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")))
    spark = raw.sparkSession
    types = spark.createDataFrame([(c, _type_name(dtypes[c])) for c in cols], "column_name string, data_type string")
    return (types.join(F.broadcast(per_col), "column_name", "left")
            .crossJoin(F.broadcast(dup))
            .select("column_name", "data_type",
                    F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    "duplicate_rows"))


def _type_name(simple: str) -> str:
    return {"timestamp_ntz": "timestamp"}.get(simple, simple)


VALUE_FIELDS = ORDER_FIELDS


def data_quality(raw: DataFrame) -> DataFrame:
    """Weighted quality score of the raw value columns as stored.

    completeness, uniqueness, numeric validity and consistency (mean of the
    first two) weighted 0.35 / 0.25 / 0.25 / 0.15.
    """
    cols = VALUE_FIELDS
    k = len(cols)
    # spread by the value columns so the distinct-row count reuses the partitioning
    raw = spread(raw, *cols)
    # Each value is parsed once, in a projection of its own.
    parsed = raw.select(sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).alias("nulls"),
                        *[C.plain_number(C.strip_text(c)).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_cells")]
    for i in range(k):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"p{i}"), F.count_if((v > 0) & (v < 1000)).alias(f"o{i}")]
    stats = parsed.agg(*aggs)
    distinct_rows = raw.select(*cols).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    s = stats.crossJoin(distinct_rows)
    n = F.col("n")
    counted = [F.col(f"p{i}") > F.lit(0.3) * n for i in range(k)]
    checks = sum((F.when(counted[i], F.col(f"p{i}")).otherwise(0) for i in range(k)), F.lit(0))
    ok = sum((F.when(counted[i], F.col(f"o{i}")).otherwise(0) for i in range(k)), F.lit(0))
    completeness = F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("null_cells"), n * k))
    duplicates = n - F.col("distinct_rows")
    uniqueness = F.lit(100.0) * (F.lit(1.0) - F.try_divide(duplicates, n))
    validity = F.when(checks > 0, F.lit(100.0) * ok / checks).otherwise(F.lit(100.0))
    out = s.select(completeness.alias("completeness"), uniqueness.alias("uniqueness"),
                   validity.cast("double").alias("validity"), n.alias("raw_rows"),
                   duplicates.alias("duplicate_rows"), F.col("null_cells"))
    consistency = (F.col("completeness") + F.col("uniqueness")) / 2
    return out.select(
        "completeness", "uniqueness", "validity", consistency.alias("consistency"),
        (0.35 * F.col("completeness") + 0.25 * F.col("uniqueness") + 0.25 * F.col("validity")
         + 0.15 * consistency).alias("score"),
        F.col("raw_rows").cast("bigint"), F.col("duplicate_rows").cast("bigint"),
        F.col("null_cells").cast("bigint"))
