"""Nearest listed places against all distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from ordercube.operators import nearest as N


def distances(lat, lon, lats, lons):
    """Great-circle metres by the haversine formula."""
    a, b, c, d = map(np.radians, (lat, lon, lats, lons))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(h))


def test_ties_borders_and_empty_boxes(spark, monkeypatch):
    """Many small boxes; equal places, places a hair apart, the date line and the poles, and an
    area without places."""
    monkeypatch.setattr(N, "BOX_PLACES", 8)
    monkeypatch.setattr(N, "ASKED_AT_ONCE", 5)
    draw = np.random.default_rng(6)
    places = [(f"a{i % 2}", f"p{n:03d}", float(lat), float(lon)) for i, n, (lat, lon) in zip(
        range(150), draw.permutation(150), draw.normal((12, 77), (0.5, 0.5), (150, 2)))]
    places += [("a0", "q2", 10.0, 10.0), ("a0", "q1", 10.0, 10.0), ("a0", "q0", 10.0 + 5e-9, 10.0), ("a0", "n", 10.0 + 2e-8, 10.0),
               ("a1", "east", 0.0, 179.9), ("a1", "pole", 89.9, 0.0)]
    asked = [(f"a{i % 3}", float(lat), float(lon)) for i, (lat, lon) in enumerate(draw.normal((12, 77), (2, 2), (120, 2)))]
    asked += [("a0", 10.0, 10.0), ("a1", 0.0, -179.9), ("a1", 89.0, 180.0), ("a0", -10.0, -100.0)]
    got = N.nearest_places(spark.createDataFrame(asked, "area_id string, lat double, lon double"),
                           spark.createDataFrame(places, "area_id string, place_id string, lat double, lon double")).collect()
    assert sorted((r["area_id"], r["lat"], r["lon"]) for r in got) == sorted(a for a in asked if a[0] != "a2")
    for r in got:
        own = [p for p in places if p[0] == r["area_id"]]
        far = distances(r["lat"], r["lon"], np.array([p[2] for p in own]), np.array([p[3] for p in own]))
        ties = {p[1]: d for p, d in zip(own, far) if d <= far.min() + N.TIE_M}
        assert r["place_id"] == min(ties) and r["distance_m"] == pytest.approx(ties[min(ties)], abs=1e-6)


def test_places_of_other_areas_are_no_answer():
    asked = pd.DataFrame({"asked": [1, 2], "x": [[1.0, 0.0, 0.0, 4.0], [1.0, 0.0, 0.0, 8.0]]})
    places = pd.DataFrame({"place_id": ["a", "b"], "x": [[0.0, 1.0, 0.0, 8.0], [0.0, 0.0, 1.0, 12.0]]})
    found = N._search(asked, places)
    assert list(zip(found["asked"], found["place_id"])) == [(2, "a")]
