"""Nearest places and boroughs against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.operators.nearest import nearest_places
from crashlens.plans.jobs import borough_from_location, latest_crash_version
from crashlens.plans.places import borough_from_location as from_crashes

PLACES = "id long, latitude double, longitude double"


def distances(place, others):
    """Kilometres from a place to many others, to a micrometre."""
    (lat1, lon1), (lat2, lon2) = np.radians(place), np.radians(np.array(others).T)
    h = np.sin((lat1 - lat2) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
    return np.round(2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(h))), 9)


def check(spark, queries, places):
    rows = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(queries)]
    found = nearest_places(spark.createDataFrame(rows, PLACES), spark.createDataFrame(places, PLACES), "id")
    found = {(r.latitude, r.longitude): (r.id, r.distance_km) for r in found.collect()}
    assert set(found) == {(float(lat), float(lon)) for lat, lon in queries}
    for query, (place, km) in found.items():
        expected = min(zip(distances(query, [p[1:] for p in places]), [p[0] for p in places]))
        assert (place, km) == (expected[1], pytest.approx(expected[0], rel=1e-6, abs=1e-6))


def test_nearest_place_equals_brute_force_all_over_the_globe(spark):
    """Invented places: a dense town, places near it, a thin spread everywhere, both poles and the 180th meridian."""
    rng = random.Random(1)
    town = [(40.7 + rng.gauss(0, 0.02), -73.9 + rng.gauss(0, 0.02)) for _ in range(900)]
    globe = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    edges = [(10.0, 179.99), (10.0, -179.99), (-20.0, 180.0), (90.0, 0.0), (-90.0, 50.0), (89.9, 120.0)]
    spots = town + globe + edges
    rng.shuffle(spots)
    places = [(1000 - i, lat, lon) for i, (lat, lon) in enumerate(spots)]
    queries = [(40.7 + rng.gauss(0, 0.2), -73.9 + rng.gauss(0, 0.2)) for _ in range(150)]
    queries += [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(150)]
    queries += [(10.0, 180.0), (10.0, -180.0), (90.0, 33.0), (-89.99, -170.0), (-20.0, -179.999), *town[:5], *edges]
    check(spark, queries, places)


def test_ties_go_to_the_smallest_id(spark):
    square = [(7, 10.1, 20.0), (5, 9.9, 20.0), (6, 9.9, 20.0), (9, -10.0, 20.1), (8, -10.0, 19.9)]
    check(spark, [(10.0, 20.0), (-10.0, 20.0), (9.9, 20.0)], square)


def test_crashes_without_place_or_partner(spark):
    rows = [
        (1, " Queens ", 40.7, -73.8), (2, None, 40.71, -73.8), (3, "unspecified ", 0.0, 0.0), (4, "", None, None),
        (5, " ", float("nan"), -73.8), (6, None, 40.7, 200.0), (7, "BRONX", 0.0, 0.0),
    ]
    crashes = spark.createDataFrame(rows, "collision_id long, borough string, latitude double, longitude double")
    crashes = crashes.withColumn("ingested_at", F.current_timestamp())
    found = {r.collision_id: tuple(r)[1:3] for r in from_crashes(crashes).collect()}
    assert found == {2: ("QUEENS", 1), 3: (None, None), 4: (None, None), 5: (None, None), 6: (None, None)}
    assert from_crashes(crashes.where("collision_id = 2")).first().distance_km is None


def test_boroughs_of_dirty_crashes_equal_brute_force(spark, odd_dir):
    crashes = latest_crash_version(spark, odd_dir).collect()
    place = lambda r: (r.latitude, r.longitude)
    usable = lambda r: None not in place(r) and abs(r.latitude) <= 90 and abs(r.longitude) <= 180 and place(r) != (0, 0)
    name = lambda r: (r.borough or "").strip(" ").upper().replace("UNSPECIFIED", "")
    known = [r for r in crashes if name(r) and usable(r)]
    found = {r.collision_id: r for r in borough_from_location(spark, odd_dir).collect()}
    unknown = [r for r in crashes if not name(r)]
    spots, ids, boroughs = [place(r) for r in known], [r.collision_id for r in known], {r.collision_id: name(r) for r in known}
    assert sorted(found) == sorted(r.collision_id for r in unknown)
    for r in unknown:
        got = found[r.collision_id]
        if not usable(r):
            assert (got.borough, got.nearest_collision_id, got.distance_km) == (None, None, None)
            continue
        km, best = min(zip(distances(place(r), spots), ids))
        assert (got.nearest_collision_id, got.borough) == (best, boroughs[best])
        assert got.distance_km == pytest.approx(km, rel=1e-6, abs=1e-6)
