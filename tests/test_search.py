"""The order explorer and filters against plain Python over the same orders."""

from __future__ import annotations

import math
import re

import pytest
from ordercube.plans import analysis
from ordercube.plans.store import orders_for


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    return [r.asDict() for r in orders_for(spark, sf0001).collect()]



def test_categorical_filters(spark, sf0001, orders):
    got = analysis.delivery_filter_metrics(spark, sf0001, filters={"city": ["Metro", "Urban"], "traffic": "Jam", "weather": "all"},
                                           date_from="2026-02-01", date_to="2026-03-15").first()
    own = [o for o in orders if o["city"] in ("Metro", "Urban") and o["traffic"] == "Jam" and o["order_ts"] is not None
           and "2026-02-01 00:00:00" <= str(o["order_ts"]) <= "2026-03-15 00:00:00"]
    times = [o["time_taken_min"] for o in own if o["time_taken_min"] is not None]
    assert got["count"] == len(own) > 0 and got["avg_time"] == pytest.approx(sum(times) / len(times))


def test_band_filter(spark, sf0001, orders):
    rows = analysis.orders_search_page(spark, sf0001, band="SLA Breached", size=200).collect()
    late = [o for o in orders if o["time_taken_min"] is not None and o["time_taken_min"] > 40]
    assert rows[0]["total"] == len(late) and all(r["time_taken_min"] > 40 for r in rows)
