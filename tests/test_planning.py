"""Planning jobs and the file backfill against plain Python over the same orders."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from ordercube.plans import analysis, etl, planning
from ordercube.plans.store import orders_for
from ordercube.session import fresh_dir


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    return [r.asDict() for r in orders_for(spark, sf0001).collect()]


def test_scorecard(spark, sf0001, orders):
    deviation = {r["order_code"]: r["deviation"] for r in analysis.expected_by_distance(spark, sf0001).collect()}
    own = defaultdict(list)
    for o in orders:
        if o["courier_code"] is not None:
            own[o["courier_code"]].append(o)
    mean = lambda values: sum(v) / len(v) if (v := [x for x in values if x is not None]) else None
    got = planning.courier_scorecard(spark, sf0001).collect()
    assert {r["courier_code"] for r in got} == set(own)
    for r in got:
        rows = own[r["courier_code"]]
        off = [deviation[o["order_code"]] for o in rows]
        assert (r["orders"], r["active_days"], r["compared_orders"]) == (
            len(rows), len({o["order_ts"].date() for o in rows if o["order_ts"]}), sum(x is not None for x in off))
        for name, want in (("avg_time", mean(o["time_taken_min"] for o in rows)), ("avg_rating", mean(o["courier_rating"] for o in rows)),
                           ("delay_pct", 100 * mean(o["is_delayed"] for o in rows)), ("avg_deviation", mean(off))):
            assert r[name] == (None if want is None else pytest.approx(want))


def test_peaks(spark, sf0001, orders):
    days = defaultdict(list)
    for o in orders:
        m = re.fullmatch(r"([01]?\d|2[0-3]):([0-5]\d)", o["time_picked"] or "")
        if not m or None in (o["city"], o["order_ts"], o["time_taken_min"]):
            continue
        start = dt.datetime.combine(o["order_ts"].date(), dt.time(int(m[1]), int(m[2])))
        start += dt.timedelta(days=o["hour"] is not None and int(m[1]) < o["hour"])
        end = start + dt.timedelta(minutes=o["time_taken_min"])
        for day in {start.date(), (end - dt.timedelta(microseconds=1)).date()}:
            days[o["city"], day].append((max(start, dt.datetime.combine(day, dt.time())), end, o["courier_code"]))
    got = {(r["city"], r["day"]): r for r in planning.orders_under_way_peaks(spark, sf0001).collect()}
    assert set(got) == set(days)
    for key, trips in days.items():
        count = lambda t: sum(a <= t < b for a, b, _ in trips)
        at = min({a for a, _, _ in trips}, key=lambda t: (-count(t), t))
        couriers = {c for a, b, c in trips if a <= at < b and c is not None}
        assert (got[key]["peak_orders"], got[key]["peak_at"], got[key]["couriers"]) == (count(at), at, len(couriers)), key


def test_forecast(spark, sf001):
    daily = Counter((r["city"], r["order_ts"].date()) for r in orders_for(spark, sf001).select("city", "order_ts").collect()
                    if r["city"] is not None and r["order_ts"] is not None)
    first, last = min(d for _, d in daily), max(d for _, d in daily)
    rows = planning.demand_forecast(spark, sf001).collect()
    assert len(rows) == len({c for c, _ in daily}) * ((last - first).days + 7 - 56 + 1)
    week = dt.timedelta(days=7)
    off = naive = 0.0
    for r in rows:
        city, day = r["city"], r["order_day"]
        assert r["orders"] == (daily[city, day] if day <= last else None) and r["last_week"] == daily[city, day - week]
        assert r["forecast"] == pytest.approx(sum(daily[city, day - k * week] for k in range(1, 9)) / 8)
        if day <= last:
            off += abs(r["orders"] - r["forecast"])
            naive += abs(r["orders"] - r["last_week"])
    assert off < naive


def test_backfill(spark, sf0001, orders):
    target = fresh_dir(spark, "test-backfill")
    merged = etl.orders_backfill_merge(spark, sf0001, target)
    got = {r["order_code"]: r for r in merged.collect()}
    assert merged.count() == len(got) and spark.read.parquet(f"{target}/etl_metrics").count() == 1
    feed = {o["order_code"]: o for o in orders}
    assert {c for c, r in got.items() if r["origin"] == "feed"} == set(feed)
    assert all(got[c]["landed_at"] == o["landed_at"] and got[c]["time_taken_min"] == o["time_taken_min"] for c, o in feed.items())
    lines = {}
    for r in etl.orders_csv_load(spark, sf0001).collect():
        code = (r["order_code"] or "").strip()
        if code and (r["file_name"], r["line_no"]) > lines.get(code, ("", 0)):
            lines[code] = (r["file_name"], r["line_no"])
    filed = {c: r for c, r in got.items() if r["origin"] == "file"}
    assert filed and set(filed) <= set(lines) - set(feed) and all(r["landed_at"] is None for r in filed.values())
