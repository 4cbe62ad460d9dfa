"""Similar names and near places against comparing all pairs, on rows made up for the tests."""

import math
import random

import pytest

from brewlake.operators.nearest import nearest_neighbours
from brewlake.plans.places import nearest_breweries


def _parts(name):
    return {name[i : i + 3] for i in range(len(name) - 2)} or {name}


def _distance(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def test_nearest_places_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(48 + rng.gauss(0, 0.02), 11 + rng.gauss(0, 0.02)) for _ in range(80)]  # a city
    spots += [(10.0, 179.999), (10.0, -179.999), (10.01, 180.0), (90.0, 0.0), (90.0, 120.0), (-89.99, 5.0)] + [(52.5, 13.4)] * 9
    places = [(f"b{rng.randrange(10**6)}-{i}", *s) for i, s in enumerate(spots)]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(places, "id string, lat double, lon double"), 5).collect():
        found.setdefault(r.id, []).append((r.rank, r.neighbour_id, r.distance_km))
    assert len(found) == len(places)
    for name, *spot in places:
        want = sorted((round(_distance(spot, s), 6), other) for other, *s in places if other != name)[:5]
        got = sorted(found[name])
        assert [rank for rank, *_ in got] == [1, 2, 3, 4, 5]
        assert [(round(d, 6), n) for _, n, d in got] == want


def test_few_places_and_unusable_coordinates(spark):
    rows = [("a", "48.0", "11.0"), ("b", " 4.80e1 ", "+11"), ("c", "91", "0"), ("d", None, "0"), ("e", "12,5", "0"), (None, "48", "11"), ("f", "-48", "-169")]
    found = nearest_breweries(spark.createDataFrame(rows, "id string, latitude string, longitude string")).collect()
    far = round(math.pi * 6371.0088, 3)
    assert sorted((r.id, r.rank, r.neighbour_id, round(r.distance_km, 3)) for r in found) == [
        ("a", 1, "b", 0.0), ("a", 2, "f", far), ("b", 1, "a", 0.0), ("b", 2, "f", far), ("f", 1, "a", far), ("f", 2, "b", far)]
    assert nearest_breweries(spark.createDataFrame([], "id string, latitude string, longitude string")).collect() == []
