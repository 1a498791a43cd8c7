"""Sites of all sizes: the lookup equals a search of every site, and visits don't depend on slices."""

from __future__ import annotations

import random

from fleetlens.operators.sites import _grids, site_visits, smallest_sites


def made_up(spark):
    """Yards on a fine raster, many at one point, regions, one site around the world, and fixes on edges."""
    rng, sites = random.Random(5), [(0, 400.0, -200.0, 200.0, -200.0, 200.0), (1, 0.0, 5.0, 5.0, 5.0, 5.0)]
    for i in range(2, 400):
        size = rng.choice([0.01, 0.25, 0.25, 3.0, 40.0])
        la, lo = (rng.randrange(-8, 9) / 4 for _ in range(2)) if i % 3 else (1.0, 1.0)
        sites.append((i, size, la - size, la + size, lo - 2 * size, lo + size))
    fixes = [(f"v{i % 4}", 20.0 * (i // 8), i % 3, rng.randrange(-40, 41) / 16, rng.randrange(-40, 41) / 16) for i in range(600)]
    return (sites, sorted(set(fixes)), spark.createDataFrame(sites, "site_id long, size double, min_latitude double, max_latitude double, min_longitude double, max_longitude double"),
            spark.createDataFrame(sorted(set(fixes)), "vin string, time double, sequence long, latitude double, longitude double"))


def test_lookup_and_visits(spark):
    sites, fixes, site_table, fix_table = made_up(spark)
    inside = lambda la, lo: min(((s[1], s[0]) for s in sites if s[2] < la < s[3] and s[4] < lo < s[5]))[1]
    found = {(r.latitude, r.longitude): r.site_id for r in smallest_sites(fix_table, site_table).collect()}
    assert found == {(la, lo): inside(la, lo) for *_, la, lo in fixes}
    visits = []
    for vin, time, _, la, lo in fixes:
        site = inside(la, lo)
        if visits and visits[-1][:2] == [vin, site]:
            visits[-1][3:] = [time, visits[-1][4] + 1]
        else:
            visits.append([vin, site, time, time, 1])
    for width in (20.0, 300.0, 1e9):
        assert sorted(map(list, site_visits(fix_table, site_table, width).collect())) == sorted(visits)
    assert site_visits(fix_table, site_table.limit(0)).collect() == []


def test_widths_share_grids_and_size_need_not_follow_width(spark):
    rng, sites = random.Random(9), []
    for i in range(300):
        half, la, lo = 2.0 ** rng.randrange(-8, 3), rng.uniform(-20, 20), rng.uniform(-20, 20)
        sites.append((i, float(rng.randrange(5)), la - half, la + half, lo - half, lo + half))
    table = spark.createDataFrame(sites, "site_id long, size double, min_latitude double, max_latitude double, min_longitude double, max_longitude double")
    levels = table.selectExpr("*", "int(round(log2(max_latitude - min_latitude))) level")
    assert len(_grids(levels, 8)) < levels.select("level").distinct().count() / 2
    points = [(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(200)]
    expected = {p: min((s[1], s[0]) for s in inside)[1] for p in points
                if (inside := [s for s in sites if s[2] < p[0] < s[3] and s[4] < p[1] < s[5]])}
    for cell_sites in (0, 8):
        found = smallest_sites(spark.createDataFrame(points, "latitude double, longitude double"), table, cell_sites)
        assert {(r.latitude, r.longitude): r.site_id for r in found.collect()} == expected
