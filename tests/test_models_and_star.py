"""Laws of the star schema, approximate aggregates, clustering, the delay
model and the request scoring jobs, with brute-force references on small
tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from ordercube.operators import warehouse as W
from ordercube.plans import analysis, overview, warehouse
from ordercube.plans.store import orders_for


def test_star_fact_resolves_to_one_row_per_dimension(spark, sf0001):
    target = warehouse.build_star(spark, sf0001)
    fact = warehouse.read_fact(spark, target)
    orders = W.star_attributes(orders_for(spark, sf0001))
    assert fact.count() == orders.count()
    for name, (key, natural, extra) in W.DIMENSIONS.items():
        dim = spark.read.parquet(f"{target}/{name}")
        assert dim.groupBy(key).count().where("count > 1").count() == 0
        joined = fact.select("order_code", key).join(dim, key, "left")
        assert joined.where(F.col(natural[0]).isNull() & F.col(key).isNull()).count() == 0
        back = joined.join(orders.select("order_code", *[F.col(c).alias(f"o_{c}") for c in natural]), "order_code")
        cond = F.lit(True)
        for c in natural:
            cond = cond & F.col(c).eqNullSafe(F.col(f"o_{c}"))
        assert back.where(~cond).count() == 0


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = overview.approx_time_quantiles(spark, sf001).toPandas()
    orders = orders_for(spark, sf001).select("city", "time_taken_min").toPandas().dropna(subset=["time_taken_min"])
    for row in got.itertuples():
        vals = np.sort(orders[orders.city.isna()]["time_taken_min"] if row.city is None
                       else orders[orders.city == row.city]["time_taken_min"])
        n = len(vals)
        assert n == row.orders
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = np.searchsorted(vals, v, "left")
            hi = np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
        assert row.p50 <= row.p90 <= row.p99


def test_approx_couriers_within_five_percent(spark, sf001):
    got = overview.approx_distinct_couriers(spark, sf001).toPandas().set_index("order_day")
    exact = (orders_for(spark, sf001).where("order_ts is not null and courier_code is not null")
             .groupBy(F.to_date("order_ts").alias("order_day"))
             .agg(F.countDistinct("courier_code").alias("c")).toPandas().set_index("order_day"))
    joined = got.join(exact)
    assert len(joined) == len(exact)
    err = (joined["couriers"] - joined["c"]).abs()
    assert (err <= np.maximum(0.05 * joined["c"], 1)).all()


def _brute_scenarios(requests, orders):
    """Scenario completion written directly in Python for small inputs."""
    keys = {"distance": ["distance", "_dist"], "rating": ["rating", "_rating"], "hour": ["hour", "_hour"],
            "multiple_deliveries": ["multiple_deliveries", "_multi"], "speed_kmph": ["_speed_kmph"],
            "is_weekend": ["_is_weekend"], "weather": ["weather", "_weather"], "traffic": ["traffic", "_traffic"],
            "vehicle": ["vehicle", "_vehicle"], "order_type": ["order_type", "_order_type"],
            "city": ["city", "_city"], "festival": ["festival", "_festival"]}
    numbers = {"distance": "distance_km", "rating": "courier_rating", "hour": "hour",
               "multiple_deliveries": "multiple_deliveries", "is_weekend": "is_weekend"}
    texts = {"weather": "weather", "traffic": "traffic", "vehicle": "vehicle_type", "order_type": "order_type",
             "city": "city", "festival": "festival"}
    med = {k: float(orders[c].dropna().median()) for k, c in numbers.items()}
    mode = {}
    for k, c in texts.items():
        counts = orders[c].dropna().value_counts()
        mode[k] = sorted(counts[counts == counts.max()].index)[0]
    out = {}
    for r in requests.itertuples():
        try:
            body = json.loads(r.body) if r.body is not None else None
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        scen = {"single": body} if r.endpoint == "predict-delay" else {"current": body.get("current"),
                                                                        "simulated": body.get("simulated")}
        if any(not isinstance(v, dict) for v in scen.values()):
            continue
        for name, obj in scen.items():
            vals = {}
            for field, ks in keys.items():
                v = None
                for k in obj:
                    if k in ks:
                        v = obj[k]
                if v is not None and str(v).strip() == "":
                    v = None
                if field in texts:
                    vals[field] = v if v is not None else mode[field]
                else:
                    try:
                        x = float(str(v).strip()) if v is not None and not isinstance(v, bool) else None
                    except ValueError:
                        x = None
                    if x is not None and not math.isfinite(x):
                        x = None
                    vals[field] = x if x is not None or field not in med else med[field]
            if vals["speed_kmph"] is None:
                vals["speed_kmph"] = vals["distance"] / 0.5
            out[(r.request_id, name)] = vals
    return out


def test_order_lookup_by_code_and_position(spark, sf0001):
    codes = sorted(r[0] for r in orders_for(spark, sf0001).select("order_code").collect())
    got = analysis.order_lookup(spark, sf0001, [codes[3], "0", "-1", "2", "99999999", "x"]).toPandas()
    found = dict(zip(got["requested"], got["order_code"]))
    assert found == {codes[3]: codes[3], "0": codes[0], "-1": codes[-1], "2": codes[2]}
