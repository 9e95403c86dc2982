"""Laws of jobs whose result is learned or open: sizes, orderings,
agreement between two methods, and brute-force checks on small input."""

from __future__ import annotations

import csv
import math

import numpy as np
from ordercube.operators.current import merge_latest
from ordercube.plans import mining
from ordercube.plans.orders import featured_orders
from ordercube.plans.store import orders_for
from ordercube.sources.csv_lines import load_order_lines
from ordercube.sources.tables import ORDER_FIELDS


def test_merge_is_idempotent_and_order_free(spark, sf0001):
    rows = featured_orders(spark, sf0001).cache()
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    once = merge_latest(merge_latest(a.limit(0), a), b)
    again = merge_latest(once, b)
    swapped = merge_latest(merge_latest(b.limit(0), b), a)
    key = ["order_code", "landed_at", "time_taken_min"]
    s1 = sorted(map(tuple, once.select(*key).collect()), key=str)
    assert s1 == sorted(map(tuple, again.select(*key).collect()), key=str)
    assert s1 == sorted(map(tuple, swapped.select(*key).collect()), key=str)


def test_csv_loader_against_python_csv(spark):
    # made-up landed lines: a header with odd spellings, quoted commas,
    # doubled quotes, short, long, empty and junk lines
    header = " ID ,Delivery_person_ID,Age,Rating,Restaurant_latitude,Restaurant_longitude," \
             "Delivery_location_latitude,Delivery_location_longitude,Date,Time_Orderd,Time_Order_picked," \
             "Weather,Traffic,Vehicle_condition,Type_of_order,Type_of_vehicle,multiple_deliveries,Festival," \
             "City,\"Time_taken (min)\",Distance,delivery_speed"
    good = "A1,C1,30,4.5,1,2,3,4,05-01-2026,10:00,10:10,Fog,Jam,1,Meal,scooter,1,No,Metro,25,3.1,Fast"
    quoted = 'A2,C2,30,4.5,1,2,3,4,05-01-2026,10:00,10:10,"Fog, light","say ""hi""",1,Meal,scooter,1,No,Metro,NaN,,Fast'
    short = "A3,C3,31"
    long = good + ",extra"
    lines = [(1, header), (2, good), (3, quoted), (4, short), (5, long), (6, ""), (7, "junk line"), (8, good)]
    df = spark.createDataFrame([("f.csv", n, t) for n, t in lines], "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in load_order_lines(df).collect()}
    assert sorted(got) == [2, 3, 4, 7, 8]
    for n, text in lines[1:]:
        if n not in got:
            continue
        fields = next(csv.reader([text]))
        fields += [None] * (22 - len(fields))
        for f, v in zip(ORDER_FIELDS, fields):
            want = None if v in (None, "", "NaN") else v
            assert got[n][f] == want, (n, f)


def test_isolation_forest_flags_two_percent(spark, sf0001):
    out = mining.isolation_outliers(spark, sf0001).toPandas()
    n = orders_for(spark, sf0001).count()
    assert abs(len(out) - 0.02 * n) <= 1
    assert out["score"].between(0, 1).all()


def test_csv_load_matches_python_csv_on_landed_lines(spark, sf0001):
    """Every kept line equals Python's csv reading of it under its file's header."""
    import pandas as pd
    from ordercube.plans.etl import orders_csv_load
    lines = pd.read_parquet(f"{sf0001}/order_csv_lines.parquet")
    nulls = {"", "NaN", "nan", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>"}
    want = {}
    for fname, g in lines.groupby("file_name"):
        width = len(next(csv.reader([g[g.line_no == 1].line.iloc[0]])))
        for r in g[g.line_no > 1].itertuples():
            if r.line == "":
                continue
            fields = next(csv.reader([r.line]))
            if len(fields) > width:
                continue
            fields += [None] * (width - len(fields))
            want[(fname, r.line_no)] = [None if v is None or v in nulls else v for v in fields[:22]]
    got = orders_csv_load(spark, sf0001).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        assert list(r)[2:] == want[(r.file_name, r.line_no)]
