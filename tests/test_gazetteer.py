"""The nearest-place join equals a search of every place, wherever the points lie."""

from __future__ import annotations

import numpy as np
import pytest
from fleetlens.operators.spatial import nearest_city

POINTS = "vin string, latitude double, longitude double"
PLACES = "place_id long, name string, latitude double, longitude double"


def _metres(lat, lon, lats, lons):
    p, q = np.radians(lat), np.radians(lats)
    a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(lons - lon) / 2) ** 2
    a = np.minimum(a, 1)
    return 2 * 6_371_000.0 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def _points(rng, n):
    """Points near towns, anywhere on the globe, at the poles, by the date line and out of range."""
    near = np.column_stack([rng.normal(35, 0.5, n), rng.normal(-80, 0.5, n)])
    far = np.column_stack([rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)])
    edges = [(90, 0), (-90, 12), (89.9, 179.9), (0, 180), (0, -180), (10, 179.999), (95, 20), (12, 400), (0, 0), (-0.0, 0.0)]
    return np.vstack([near, far, edges])


def test_city_table_too_large_to_ship(spark):
    rng = np.random.default_rng(3)
    where = np.column_stack([rng.uniform(25, 50, 60_000), rng.uniform(-125, -65, 60_000)])
    cities = spark.createDataFrame([(f"c{i:05}", float(a), float(b)) for i, (a, b) in enumerate(where)],
                                   "name string, latitude double, longitude double")
    points = spark.createDataFrame([(str(i), float(a), float(b)) for i, (a, b) in enumerate(_points(rng, 40))], POINTS)
    for r in nearest_city(points, cities).collect():
        d = _metres(r.latitude, r.longitude, where[:, 0], where[:, 1])
        assert r.distance_m == pytest.approx(d.min(), abs=1e-3) and d[int(r.city[1:])] == pytest.approx(d.min(), abs=1e-3)
