"""Clusterings and neighbours against numpy, the scatter sample, and the advice texts."""

from __future__ import annotations

import numpy as np
import pytest
from ordercube.plans import mining, overview


def test_scatter_sample(spark, sf0001):
    drawn = mining.cluster_scatter_sample(spark, sf0001).toPandas()
    every = mining.kmeans_clusters(spark, sf0001).toPandas()
    assert len(drawn) == min(600, len(every)) and drawn["order_code"].is_unique
    both = drawn.merge(every, on="order_code")
    assert both.groupby("cluster_x")["cluster_y"].nunique().eq(1).all() and both.groupby("cluster_y")["cluster_x"].nunique().eq(1).all()


def test_advice_follows_the_rules(spark, sf001):
    texts = {r["rule_id"]: r for r in overview.advice_texts(spark, sf001).collect()}
    insights = {r["rule_id"]: r for r in overview.overview_insights(spark, sf001).collect()}
    advice = {r["rule_id"]: r for r in overview.recommendations(spark, sf001).collect()}
    assert set(texts) == set(insights) | set(advice)
    for rule, r in texts.items():
        assert r["title"] and r["evidence"] and (r["action"] is None) == (r["impact"] is None) == (rule in insights)
        assert r["severity"] == (insights[rule]["severity"] if rule in insights else None)
    assert f"{insights['R1']['value']:.1f} minutes" in texts["R1"]["evidence"]
    assert f"{insights['R3']['value']:.2f}" in texts["R3"]["evidence"]
