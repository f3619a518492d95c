"""Nearest stores against all distances worked out one by one.  All positions are made up."""

from __future__ import annotations

import math
import random

import pytest

from pricebook.operators.nearby import nearest_stores


def distance(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_same_as_all_distances(spark):
    rng = random.Random(3)
    rows = [(f"city-{i}", -34.6 + rng.gauss(0, 0.05), -58.4 + rng.gauss(0, 0.05)) for i in range(60)]
    rows += [(f"far-{i}", rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(25)]
    rows += [("east", 10.0, 179.99), ("west", 10.0, -179.99), ("pole", 90.0, 5.0)]
    rows += [(f"mall-{i}", -31.0, -64.0) for i in range(8)] + [("city-0", 50.0, 8.0), ("city-1", -34.6, -58.4)] * 2
    got = {}
    for r in nearest_stores(spark.createDataFrame(rows, "store_id string, latitud double, longitud double"), 4).collect():
        got.setdefault(r.store_id, {})[r["rank"]] = (r.neighbour_id, r.distance_km)
    places = {}
    for store, *place in rows:
        places.setdefault(store, set()).add(tuple(place))
    assert got.keys() == places.keys()
    for store, own in places.items():
        all_ = sorted((min(distance(a, b) for a in own for b in there), other) for other, there in places.items() if other != store)
        assert [got[store][rank][0] for rank in range(1, 5)] == [other for _, other in all_[:4]], store
        assert [got[store][rank][1] for rank in range(1, 5)] == pytest.approx([d for d, _ in all_[:4]], abs=1e-6)


def test_few_stores(spark):
    schema = "store_id string, latitud double, longitud double"
    assert nearest_stores(spark.createDataFrame([], schema)).isEmpty()
    assert nearest_stores(spark.createDataFrame([("a", 1.0, 1.0)], schema)).isEmpty()
    assert nearest_stores(spark.createDataFrame([("a", 1.0, 1.0), ("b", -1.0, -179.0)], schema)).count() == 2
