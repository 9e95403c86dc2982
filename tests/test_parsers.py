"""Parsing of landed lines, posted bodies and date bounds. All inputs are made up, some deliberately corrupted."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from ordercube.functions import columns as C
from ordercube.sources.csv_lines import load_order_lines, load_report, split_fields


def test_fields_equal_python_csv(spark):
    lines = ['a,b 12" x,c,d', '"a,b",c', '"say ""hi""",', ",,", "", '"open,to the end', 'x,"closed"tail,y', '""', '"""",b', " \"a\" ,b",
             ",".join(f"f{i}" for i in range(300)), '"' + 'x""' * 20000 + '",z']
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r["i"]: r["fields"] for r in df.select("i", split_fields("line").alias("fields")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == (next(csv.reader([line])) if line else [""]), line[:40]


def test_wide_files_keep_all_fields(spark):
    header = ",".join([f"extra{i}" for i in range(100)] + ["ID", "City"])
    rows = [("w.csv", 1, header), ("w.csv", 2, "," * 100 + "A1,Metro"), ("w.csv", 3, "," * 102 + "too wide")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = load_order_lines(df).collect()
    assert [(r["line_no"], r["order_code"], r["city"]) for r in got] == [(2, "A1", "Metro")]
    report = load_report(df).first()
    assert (report["width"], report["lines"], report["rows"], report["skipped_too_many"]) == (102, 2, 1, 1)


def test_json_is_strict(spark):
    texts = {'{"elements": []}': (True, True), "{'elements': []}": (False, False), '{"elements": []} x': (False, True),
             '{"elements": "[1]"}': (True, False), '{"elements": {"a": 1}}': (True, False), "[1]": (True, False), "1": (True, False),
             "null": (True, False), "": (False, False), '{"a": 1}, {"b": 2}': (False, False), '{"elements": [1': (False, False)}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", C.is_json("t").alias("json"), C.is_json_list("t", "$.elements").alias("items")).collect():
        json, items = texts[r["t"]]
        assert r["json"] == json, r["t"]
        assert not json or bool(r["items"]) == items, r["t"]
