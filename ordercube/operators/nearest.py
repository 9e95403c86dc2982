"""The listed place nearest to a position on the globe.

Positions become points on the unit sphere, where a shorter chord means a shorter way.
Places are cut into boxes by a k-d tree. A position first finds the nearest place in its own
box; only boxes that can hold a nearer one are searched after that.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercube.operators.mining.neighbours import Boxes
from ordercube.session import keep_table

# The box searches run in Python workers; ship this module with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_M = 6_371_000.0
#: Places that are farther than the nearest one by no more than this tie with it.
TIE_M = 0.001
#: Places in a box, most boxes, places sampled to place a box, and positions a task asks for at once.
BOX_PLACES, MOST_BOXES, SAMPLE_PER_BOX, ASKED_AT_ONCE = 2000, 4096, 32, 20_000
BLOCK = 256

FOUND = "asked long, x array<double>, place_id string, distance_m double"


def on_sphere(area: Column, lat: Column, lon: Column) -> Column:
    """A point whose chords measure distance; areas lie farther apart than any two places of one."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.array(F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi), area * 4.0)


def way(chord: np.ndarray) -> np.ndarray:
    """Metres along the sphere; infinite between areas."""
    return np.where(chord > 2.5, np.inf, 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / 2, 1)))


def chord(metres: np.ndarray) -> np.ndarray:
    """A chord no shorter than that of the given way; infinity reaches the whole area."""
    return 2 * np.sin(np.minimum(metres / EARTH_RADIUS_M, np.pi) / 2) * (1 + 1e-9) + 1e-12


def _search(asked: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """For each asked point the nearest of ``places`` and those that tie with it."""
    found = [pd.DataFrame({"asked": [], "x": [], "place_id": [], "distance_m": []})]
    if len(asked) and len(places):
        points, ids = np.stack(places["x"]), places["place_id"].to_numpy()
        for start in range(0, len(asked), BLOCK):
            part = asked.iloc[start:start + BLOCK]
            distance = way(np.sqrt(((np.stack(part["x"])[:, None] - points) ** 2).sum(-1)))
            # Where all places are of other areas, none is near.
            row, column = np.nonzero((distance <= distance.min(1, keepdims=True) + TIE_M) & np.isfinite(distance))
            found.append(part.iloc[row][["asked", "x"]].assign(place_id=ids[column], distance_m=distance[row, column]))
    return pd.concat(found)


def nearest_places(positions: DataFrame, places: DataFrame) -> DataFrame:
    """``positions`` (area_id, lat, lon; each once) with the nearest of their area's
    ``places`` (area_id, place_id, lat, lon) and the great-circle distance to it.

    Of places that tie, the smallest place_id is taken. Positions in areas without places
    are left out. Returns area_id, lat, lon, place_id, distance_m.
    """
    areas = places.select("area_id").distinct().withColumn("area", F.row_number().over(Window.orderBy("area_id")))
    x = on_sphere(F.col("area"), F.col("lat"), F.col("lon")).alias("x")
    spots = keep_table(places.join(areas, "area_id").groupBy("area", "lat", "lon").agg(F.min("place_id").alias("place_id"))
                       .select("place_id", x), "places")
    asked = keep_table(positions.join(areas, "area_id").select("area_id", "lat", "lon", x)
                       .withColumn("asked", F.monotonically_increasing_id()), "positions")
    depth = int(np.ceil(np.log2(min(max(spots.count() / BOX_PLACES, 1), MOST_BOXES))))
    sample = [r["x"] for r in spots.orderBy(F.xxhash64("x"), "place_id").select("x").limit(SAMPLE_PER_BOX << depth).collect()]
    if not sample:
        return asked.select("area_id", "lat", "lon", F.lit("").alias("place_id"), F.lit(0.0).alias("distance_m")).limit(0)
    boxes = Boxes()
    boxes.grow(np.array(sample), depth, np.full(4, -np.inf), np.full(4, np.inf))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(box=boxes.of(np.stack(b["x"])))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Other boxes that can hold a place as near as the one found at home."""
        for b in batches:
            for start in range(0, len(b), BLOCK):
                part = b.iloc[start:start + BLOCK]
                x = np.stack(part["x"])
                row, box = boxes.reached(x, chord(part["distance_m"].to_numpy() + TIE_M))
                away = boxes.of(x)[row] != box
                row, box = row[away], box[away]
                yield part.iloc[row][["asked", "x"]].assign(box=box)

    def search(wanted: DataFrame) -> DataFrame:
        """Each position in its ``box``; a box that many ask for is searched by several tasks."""
        wanted = keep_table(wanted, "asked")
        turns = wanted.groupBy("box").agg(F.ceil(F.count("*") / ASKED_AT_ONCE).cast("int").alias("turns"))
        dealt = wanted.join(turns, "box").withColumn("turn", F.pmod(F.xxhash64("asked"), F.col("turns")).cast("int"))
        held = placed.join(turns, "box").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
        return (dealt.select("asked", "x", "box", "turn").groupBy("box", "turn").cogroup(held.groupBy("box", "turn"))
                .applyInPandas(_search, FOUND))

    placed = spots.mapInPandas(place, "place_id string, x array<double>, box int")
    home = keep_table(search(asked.select("asked", "x").mapInPandas(place, "asked long, x array<double>, box int")), "found")
    # A box without places, or with another area's only, leaves a position to search everywhere.
    nearest = asked.select("asked", "x").join(home.groupBy("asked").agg(F.min("distance_m").alias("distance_m")), "asked", "left")
    others = search(nearest.fillna(float("inf"), "distance_m").mapInPandas(visit, "asked long, x array<double>, box int"))
    both = keep_table(home.union(others).where(F.col("distance_m") < float("inf")).select("asked", "place_id", "distance_m"), "found")
    least = both.groupBy("asked").agg(F.min("distance_m").alias("least"))
    best = (both.join(least, "asked").where(F.col("distance_m") <= F.col("least") + TIE_M)
            .groupBy("asked").agg(F.min(F.struct("place_id", "distance_m")).alias("best")))
    return asked.join(best, "asked").select("area_id", "lat", "lon", "best.place_id", "best.distance_m")


def order_nearest_listing(orders: DataFrame, areas: DataFrame, listed: DataFrame) -> DataFrame:
    """The listed place nearest to each order's restaurant, one row for each area whose box
    (bounds included) holds the restaurant. Orders without a position, or outside all areas,
    have none."""
    inside = F.col("rest_lat").between(F.col("south"), F.col("north")) & F.col("rest_lon").between(F.col("west"), F.col("east"))
    found = orders.select("order_code", "rest_lat", "rest_lon").join(F.broadcast(areas), inside).select(
        "order_code", "area_id", F.col("rest_lat").alias("lat"), F.col("rest_lon").alias("lon"))
    near = nearest_places(found.select("area_id", "lat", "lon").distinct(), listed)
    return (found.join(near, ["area_id", "lat", "lon"])
            .join(listed.select("area_id", "place_id", "name", "category", "cuisine"), ["area_id", "place_id"])
            .select("order_code", "area_id", "place_id", "name", "category", "cuisine", "distance_m"))
