"""Order fields found by the names of a table's columns."""

from __future__ import annotations

from ordercube.plans import etl
from ordercube.session import fresh_dir
from ordercube.sources.order_tables import as_order_records, resolve_columns


def test_names():
    found = resolve_columns(["CITY ", "my Delivery_Location_Lat.deg", "Age", "delivery_person_age", " order_id", "colour", "city"])
    assert {f: p for f, p in found.items() if p is not None} == {"city": 0, "drop_lat": 1, "courier_age": 3, "order_code": 4}


def test_records_and_report(spark):
    # Made-up orders: the second table corrects the first one's order.
    first = spark.createDataFrame([("o1", "30", "2026-01-01 10:00", "x")], ["ID", "Time_taken (min)", "landed_at", "a.b"])
    second = spark.createDataFrame([("2026-01-02 10:00", "44", "o1"), ("2026-01-02 10:00", "12", "o2")], ["landed_at", " DELIVERY_TIME", "Order_ID "])
    row = as_order_records(first).first()
    assert (row["order_code"], row["time_taken_min"], row["festival"]) == ("o1", "30", None)
    report = fresh_dir(spark, "columns")
    tables = {"first": first.withColumn("distance", first["ID"].substr(2, 1)), "second": second.selectExpr("*", "'3' AS distance_km")}
    merged = etl.merge_order_tables(tables, report).collect()
    assert sorted((r["order_code"], r["time_taken_min"]) for r in merged) == [("o1", 44.0), ("o2", 12.0)]
    named = {(r["table"], r["field"]): r["column"] for r in spark.read.parquet(report).collect()}
    assert named["second", "time_taken_min"] == " DELIVERY_TIME" and named["first", "city"] is None and len(named) == 48
