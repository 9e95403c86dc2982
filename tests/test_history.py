"""Shifts and changing figures against plain Python over the same orders."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ordercube.operators.current import latest_versions
from ordercube.operators.planning import trips
from ordercube.plans import planning
from ordercube.plans.orders import featured_orders
from ordercube.plans.store import orders_for

DAY, MINUTE = dt.timedelta(days=1), dt.timedelta(minutes=1)


def near(x):
    return None if x is None else pytest.approx(x, abs=2e-6)


def test_shifts(spark, sf0001):
    own = defaultdict(list)
    for t in trips(orders_for(spark, sf0001)).collect():
        if t["courier_code"] is not None and t["end"] is not None:
            own[t["courier_code"]].append((t["start"], t["end"]))
    want = {}
    for courier, rows in own.items():
        shifts = []
        for start, end in sorted(rows):
            if not shifts or start > max(e for _, e in shifts[-1]) + 60 * MINUTE:
                shifts.append([])
            shifts[-1].append((start, end))
        for shift in shifts:
            busy, until = dt.timedelta(0), shift[0][0]
            for start, end in shift:
                busy += max(end - max(start, until), dt.timedelta(0))
                until = max(until, end)
            want[courier, shift[0][0]] = (until, len(shift), busy / MINUTE, (until - shift[0][0] - busy) / MINUTE,
                                          max(sum(s <= at < e for s, e in shift) for at, _ in shift))
    got = {(r["courier_code"], r["shift_start"]): r for r in planning.courier_shifts(spark, sf0001).collect()}
    assert set(got) == set(want) and any(w[1] > 1 for w in want.values())
    for key, (end, orders, busy, idle, most) in want.items():
        r = got[key]
        assert (r["shift_end"], r["orders"], r["busy_min"], r["idle_min"], r["most_at_once"]) == (end, orders, near(busy), near(idle), most)


def test_weekly_drivers(spark, sf0001):
    weeks = defaultdict(list)
    for o in orders_for(spark, sf0001).collect():
        if o["order_ts"]:
            day = o["order_ts"].date()
            weeks[day - day.weekday() * DAY].append(o)
    pct = lambda rows: 100 * sum(o["is_delayed"] for o in rows) / len(rows) if rows else None
    want = {}
    for week in weeks:
        now, before = weeks[week], weeks.get(week - 7 * DAY)
        for c in ("traffic", "weather", "vehicle_type", "order_type", "city", "festival", "hour") if before else ():
            for value in {o[c] for o in now + before}:
                a, b = ([o for o in rows if o[c] == value] for rows in (now, before))
                known, s, p = pct(before) if not b else pct(b), len(a) / len(now), len(b) / len(before)
                want[week, c, None if value is None else str(value)] = (
                    len(a), len(b), near(pct(a)), near(pct(b)), near((s - p) * (known - pct(before))), near(s * (pct(a) - known) if a else 0))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in planning.weekly_delay_drivers(spark, sf0001).collect()}
    assert got == want and want


def test_figures_as_known(spark, sf0001):
    versions = featured_orders(spark, sf0001).cache()
    got = {(r["order_day"], r["days_later"]): tuple(r)[2:] for r in planning.daily_figures_as_known(spark, sf0001).collect()}
    days = sorted({d for d, _ in got})
    assert {r[0] for r in versions.selectExpr("to_date(order_ts)").distinct().collect()} - {None} >= set(days)

    def orders_of(known):
        found = defaultdict(list)
        for o in latest_versions(known).select("order_ts", "time_taken_min", "is_delayed").collect():
            if o["order_ts"]:
                found[o["order_ts"].date()].append(o)
        return found

    today = orders_of(versions)
    for evening in (days[0] + 3 * DAY, days[len(days) // 2], days[-1], days[-1] + 5 * DAY):
        known = orders_of(versions.where(versions["landed_at"] < dt.datetime.combine(evening + DAY, dt.time())))
        for later in range(31):
            if (key := (evening - later * DAY, later)) in got:
                rows = known.get(key[0], [])
                times = [o["time_taken_min"] for o in rows if o["time_taken_min"] is not None]
                assert got[key] == (len(rows), near(sum(times) / len(times) if times else None),
                                    near(100 * sum(o["is_delayed"] for o in rows) / len(rows) if rows else None),
                                    near(100 * len(rows) / len(today[key[0]]) if today.get(key[0]) else None))
    versions.unpersist()
