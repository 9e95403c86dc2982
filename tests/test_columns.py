"""Column rules on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordercube.functions import columns as C
from ordercube.operators.clean import coerce, normalise
from ordercube.sources.tables import RAW_ORDER_SCHEMA


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalise_text(spark):
    got = one_col(spark, [" Fog", "Fog ", "NaN ", "nan", "None", "", "  ", "CLOUDY", None, "NaT"],
                  C.normalise_text)
    assert got == ["Fog", "Fog", None, None, None, None, None, "CLOUDY", None, None]


def test_plain_number(spark):
    got = one_col(spark, ["4.5", "4.5d", "4,7", "five", "1_0", "35 min", "1e3", "-4", ".5", "5.", "+2",
                          "NaN", "inf", "1e999", None], C.plain_number)
    assert got == [4.5, None, None, None, None, None, 1000.0, -4.0, 0.5, 5.0, 2.0, None, None, None, None]


def test_values_are_worked_out_once(spark):
    df = spark.createDataFrame([("5",)], "v string").select(C.in_range_number(C.normalise_text("v"), 0, 180).alias("x"))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count(C.PLAIN_NUMBER) == 1 and plan.count("trim(") == 1


def test_trimming(spark):
    got = one_col(spark, ["a", "~", "!", " a", "a\t", "\u00a0a b\u2003", "\x85", "é ", " é", "é", "\x7fa", "a\x00", "", None], C.strip_text)
    assert got == ["a", "~", "!", "a", "a", "a b", "", "é", "é", "é", "\x7fa", "a\x00", "", None]


def test_order_date(spark):
    got = one_col(spark, ["05-01-2026", "05/01/2026", "2026-01-05", "31-02-2026", "bad", "2026/01/05", None],
                  C.parse_order_date)
    day = dt.datetime(2026, 1, 5)
    assert got == [day, day, day, None, None, None, None]


def test_hour(spark):
    got = one_col(spark, ["09:30", "9:30", "24:05", "25:10", "0", "0.9", "23.5", "0.854166667", "12",
                          "x:30", "1_0:00", None, "23"], C.parse_hour)
    assert got == [9, 9, None, None, 0, 21, None, 20, 12, None, None, None, 23]


def test_sla_band(spark):
    got = one_col(spark, [-1.0, 0.0, 30.0, 30.5, 40.0, 40.5, 999.0, 1000.0, None],
                  lambda c: C.sla_band(c, 40), "double")
    assert got == [None, "On Target", "On Target", "At Risk", "At Risk", "SLA Breached", "SLA Breached",
                   None, None]


def test_sla_threshold_is_checked():
    import pytest
    with pytest.raises(ValueError):
        C.check_sla(9)
    with pytest.raises(ValueError):
        C.check_sla(999)


def test_delay_band(spark):
    got = one_col(spark, [None, 25.0, 25.5, 35.0, 35.5, 45.0, 46.0], C.delay_band, "double")
    assert got == ["unknown", "on-time", "at-risk", "at-risk", "delayed", "delayed", "severely-delayed"]


def test_cleaning_interprets_few_columns(spark):
    """Spark interprets higher-order functions; most columns are cleaned by compiled code."""
    raw = spark.createDataFrame([], RAW_ORDER_SCHEMA)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = coerce(normalise(raw))._jdf.queryExecution().analyzed().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("lambdafunction(") < 15


def test_order_date_by_its_separator(spark):
    day = dt.datetime(2022, 2, 1)
    got = one_col(spark, ["01-02-2022", "01/02/2022", "2022-02-01", "01-02/2022", "1-2-2022", "31-02-2022", "", None], C.parse_order_date)
    assert got == [day, day, day, None, None, None, None, None]
