"""Golden values and edge cases on small rows built here.

Every input row below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.functions.geo import haversine_m, with_dms_degrees
from fleetlens.functions.timecols import event_ts, local_date
from fleetlens.operators import motion
from fleetlens.operators import pings as P
from fleetlens.operators.spatial import area_lookup, nearest_city
from fleetlens.schemas import ALPHA_LINES, BETA_PAGES, PING_LOG
from fleetlens.sources import alpha, beta

TS = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (None, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert round(got[0], 3) == 111194.927
    assert got[1] is None


def test_degrees_minutes_seconds(spark):
    df = spark.createDataFrame([("41 53 34",), ("-87 37 60",), ("-0 30 0",), ("41 x 3",), ("41 53",)], "t string")
    got = [r["v"] for r in with_dms_degrees(df, "t", "v").collect()]
    assert round(got[0], 6) == 41.892778 and round(got[1], 6) == -87.633333 and got[2] == -0.5
    assert got[3] is None and got[4] is None


def test_alpha_lines(spark):
    rows = [(1, "vin,latitude,longitude,time"), (2, ""), (3, "A1, 40.5 , -87.25,1575313565.5\r"),
            (4, "A1,40.5,-87.25,1575313565.5,extra"), (5, "A1,N/A,-87.25,1575313565.5"), (6, "A1,40"),
            (7, "A1,40.5,-87.25,1575313565.5"), (8, "  ,40.5,-87.25,1575313565.5"), (9, "A1,1e3,-87,15")]
    lines = spark.createDataFrame([(i, "A1.csv", i, line, TS) for i, line in rows], ALPHA_LINES)
    parsed = alpha.parse_alpha_lines(lines)
    ok = {r["line_id"]: r for r in alpha.alpha_pings(parsed).collect()}
    assert sorted(ok) == [3, 7, 9]
    assert (ok[3]["vin"], ok[3]["latitude"], ok[3]["time"], ok[3]["sequence"]) == ("A1", 40.5, 1575313565.5, 0)
    assert ok[3]["obd_codes"] is None and ok[3]["source"] == "alpha"
    assert sorted(r["record_id"] for r in alpha.alpha_rejects(parsed).collect()) == [1, 2, 4, 5, 6, 8]


def test_beta_pages(spark):
    good = ('[{"vin": "B1", "latitude": 41.5, "longitude": -87, "time": 1.7730145E9, "sequence": 7,'
            ' "obd_codes": ["B0001"], "hdop": 3}, {"vin": 5, "latitude": 1, "longitude": 1, "time": 1, "sequence": 8},'
            ' {"vin": "B2", "latitude": "41", "longitude": 1, "time": 1, "sequence": 9}, 17,'
            ' {"vin": "B3", "latitude": 1, "longitude": 2, "time": 1773014500, "sequence": 10, "obd_codes": null}]')
    pages = spark.createDataFrame([
        (1, 0, 200, TS, 200, good), (2, 10, 200, TS, 503, None), (3, 10, 200, TS, 503, "<html>busy</html>"),
        (4, 10, 200, TS, 200, '[{"vin": "B1", "lat'), (5, 10, 200, TS, 200, "[]"), (6, 10, 200, TS, 200, '{"a": 1}'),
    ], BETA_PAGES)
    parsed = beta.parse_beta_pages(pages)
    elements = beta.beta_elements(parsed)
    ok = {r["element"]: r for r in beta.beta_pings(elements).collect()}
    assert sorted(ok) == [0, 4]
    assert ok[0]["time"] == 1773014500.0 and ok[0]["obd_codes"] == ["B0001"] and ok[0]["longitude"] == -87.0
    assert ok[4]["obd_codes"] is None and ok[4]["sequence"] == 10
    assert sorted(r["element"] for r in beta.beta_element_rejects(elements).collect()) == [1, 2, 3]
    assert sorted(r["record_id"] for r in beta.beta_page_rejects(parsed).collect()) == [2, 3, 4, 6]


def test_nearest_city_ties_and_no_cities(spark):
    cities = spark.createDataFrame([("West", 0.0, -1.0), ("East", 0.0, 1.0), ("Far", 50.0, 50.0)],
                                   "name string, latitude double, longitude double")
    pts = spark.createDataFrame([("mid", 0.0, 0.0), ("w", 0.0, -0.9), ("n", None, 0.0)],
                                "vin string, latitude double, longitude double")
    got = {r["vin"]: (r["city"], r["distance_m"]) for r in nearest_city(pts, cities).collect()}
    assert got["mid"][0] == "East" and round(got["mid"][1], 3) == 111194.927
    assert got["w"][0] == "West" and got["n"] == (None, None)
    empty = cities.where("false")
    assert {r["city"] for r in nearest_city(pts, empty).collect()} == {None}


def test_window_speed_of_the_documented_pings(spark):
    rows = [(40.98444444444444, -87.21777777777778, 1575313565.115486),
            (40.97885492479379, -87.20985686559924, 1575313595.115486),
            (40.97326540514313, -87.20193595342069, 1575313625.115486),
            (40.967675885492476, -87.19401504124214, 1575313655.115486),
            (40.96208636584182, -87.18609412906359, 1575313685.115486)]
    fixes = spark.createDataFrame([("1B3AS56C649JGV72N", t, 0, la, lo) for la, lo, t in rows],
                                  "vin string, time double, sequence bigint, latitude double, longitude double")
    speeds = motion.window_speed(fixes).where("pings = 5").collect()
    assert speeds and all(round(r["distance_m"], 3) == 3640.898 and r["seconds"] == 120.0 for r in speeds)
    assert round(speeds[0]["speed"], 3) == 30.341
    # 16 windows per ping; the five pings span 8 slides of 15 s, so 8 + 16 distinct windows
    assert motion.window_speed(fixes).count() == 24


def test_eastern_days(spark):
    df = spark.createDataFrame([(1704171599.0,), (1704171600.0,), (1772946000.0,), (1773028799.0,)], "time double")
    got = [str(r[0]) for r in df.select(local_date(event_ts("time"))).collect()]
    assert got == ["2024-01-01", "2024-01-02", "2026-03-08", "2026-03-08"]


def test_late_pings_exactly_at_the_watermark(spark):
    log = spark.createDataFrame([
        ("v", 1.0, 1.0, 100.0, 0, None, "alpha", TS), ("v", 1.0, 1.0, 80.0, 0, None, "alpha", TS + dt.timedelta(1)),
        ("v", 1.0, 1.0, 79.5, 0, None, "alpha", TS + dt.timedelta(2)), ("w", 1.0, 1.0, 5.0, 0, None, "alpha", TS),
    ], PING_LOG)
    got = sorted((r["time"], r["watermark"], r["on_time"]) for r in P.arrival_watermarks(log).collect())
    assert got == [(5.0, None, True), (79.5, 80.0, False), (80.0, 80.0, True), (100.0, None, True)]


def test_registry_csv_lines(spark):
    from fleetlens.sources.registry import key_range_predicates, parse_registry_lines

    lines = spark.createDataFrame([
        ("1B4HR48NX2F154342,2002,DODGE,DURANGO",), ("",), ("vin,year,make",), (" V2 , 20x1 ,\tFord ,  ",),
        ("V3,2001,JEEP,A,B",), ("V4,,Jeep, Wrangler\r",), ("1B4HR48NX2F154342,2003,DODGE,DAKOTA",),
    ], "value string")
    got = {r["vin"]: (r["year"], r["make"], r["model"]) for r in parse_registry_lines(lines).collect()}
    assert got == {"1B4HR48NX2F154342": (2003, "DODGE", "DAKOTA"), "V2": (None, "Ford", None),
                   "V4": (None, "Jeep", "Wrangler")}
    preds = key_range_predicates("vin", ["M", "A"])
    assert preds == ["vin < 'A'", "vin >= 'A' AND vin < 'M'", "vin >= 'M'", "vin IS NULL"]
