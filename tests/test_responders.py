"""Vehicles nearest to crashes equal a search of every vehicle."""

from __future__ import annotations

import math

import numpy as np

from fleetlens.operators.responders import nearest_responders
from fleetlens.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _metres(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, x) for x in (a, b))
    s = min(1.0, math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2)
    return 2 * 6_371_000 * math.atan2(math.sqrt(s), math.sqrt(1 - s))


def test_responders_equal_a_search_of_all(spark):
    """Made up: crowds, lone vehicles on both sides of the 180 degree meridian, long silences and fixes with equal times."""
    rng = np.random.default_rng(5)
    fixes = []
    for v in range(120):
        home = [(40.0, -74.0), (51.5, 0.0), (-17.0, 179.99), (-17.0, -179.99)][v % 4 if v % 7 else 2]
        times = np.cumsum(rng.choice([0.0, 30.0, 90.0, 5000.0, 4e6], rng.integers(1, 9))) + float(rng.integers(0, 20_000))
        fixes += [(f"v{v:03}", float(t), int(rng.integers(0, 3)), home[0] + float(rng.normal()) * 0.2, home[1] + float(rng.normal()) * 0.2) for t in times]
    fixes += [("w1", 100.0, 0, 40.0, -74.0), ("w2", 100.0, 0, 40.0, -74.0), ("w3", 100.0, 0, 40.0, -74.0), ("w4", 100.0, 0, 40.0, -74.0), ("w0", -5e8, 0, 89.9, 10.0)]
    fixes = sorted(set(fixes))
    crashes = {f[0]: f for f in fixes if f[0] in ("w1", "w0") or f[0].startswith("v") and int(f[0][1:]) % 5 == 0}
    table = spark.createDataFrame(fixes, "vin string, time double, sequence long, latitude double, longitude double")
    struck = spark.createDataFrame([(c[0], c[1], c[3], c[4]) for c in crashes.values()], "vin string, time double, latitude double, longitude double")
    for k in (1, 3, 200):
        found = {}
        for r in nearest_responders(struck, table, k).collect():
            found.setdefault(r.vin, []).append((r["rank"], r.responder, r.last_seen, r.distance_m))
        assert set(found) == set(crashes)
        for vin, crash in crashes.items():
            seen = {f[0]: f for f in fixes if f[1] <= crash[1] and not (f[0] in crashes and crashes[f[0]][1] <= crash[1])}
            near = sorted((_metres(crash[3:], f[3:]), f[0], f[1]) for f in seen.values())[:k]
            got = sorted(found[vin], key=lambda r: r[0] or 0)
            if not near:
                assert got == [(None,) * 4]
                continue
            assert [(r[1], r[2]) for r in got] == [(n[1], n[2]) for n in near] and [r[0] for r in got] == list(range(1, len(near) + 1))
            assert np.allclose([r[3] for r in got], [n[0] for n in near], atol=1e-3)


def test_responders_of_the_large_log(spark):
    """Crashes occur only in the large tables."""
    tables = f"{data_root()}/sf0.1"
    found = reports.crash_responders(spark, tables)
    assert found.count() > 0
    assert_same_rows(found, tables, reports.CRASH_RESPONDERS_SQL)


def test_no_crashes(spark):
    table = spark.createDataFrame([("a", 1.0, 0, 1.0, 1.0)], "vin string, time double, sequence long, latitude double, longitude double")
    assert nearest_responders(table.limit(0), table).collect() == []
    assert nearest_responders(table, table.limit(0)).count() == 1
