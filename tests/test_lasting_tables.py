"""Jobs that append to a table add nothing when they run again."""

from __future__ import annotations

import os

import duckdb
from fleetlens.plans import monitors, state, vehicles
from fleetlens.sources.tables import append_missing, read_table


def test_append_missing_counts_repeats(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "a string, b double"
    first = [("x", 1.0), ("x", 1.0), (None, None)]
    assert append_missing(spark.createDataFrame(first, schema), path).count() == 3
    assert append_missing(spark.createDataFrame(first, schema), path).count() == 3
    grown = append_missing(spark.createDataFrame([*first, ("x", 1.0), ("y", None)], schema), path).collect()
    assert sorted(map(tuple, grown), key=str) == sorted([*first, ("x", 1.0), ("y", None)], key=str)
    assert append_missing(spark.createDataFrame([], schema), path).count() == 5


def test_alerts_are_logged_once(spark, tables_small, tmp_path):
    path = str(tmp_path / "alerts")
    first = sorted(state.alert_log(spark, tables_small, path).collect())
    assert first and sorted(state.alert_log(spark, tables_small, path).collect()) == first


def test_maintenance_job_runs_twice(spark, tables_medium, tmp_path):
    lines, registry = (read_table(spark, tables_medium, t) for t in ("notice_lines", "vehicle_registry"))
    counts = []
    for _ in range(2):
        paths = vehicles.maintenance_job(spark, lines, registry, str(tmp_path))
        counts.append([spark.read.parquet(p).count() for p in paths.values()])
    assert counts[0] == counts[1] and all(counts[0])


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_vehicle_is_dispatched_once_for_good(spark, tmp_path):
    """Made up: a crash whose nearest city changes when the city map grows."""
    ping = ("v", 10.0, 10.0, 5.0, 0, ["B0001"], "beta", "2026-03-02 12:00:00")
    schema = "vin string, latitude double, longitude double, time double, sequence long, obd_codes array<string>, source string, ingested_at string"
    log = spark.createDataFrame([ping], schema)
    log.withColumn("ingested_at", log.ingested_at.cast("timestamp")).write.parquet(f"{tmp_path}/ping_log.parquet")
    found = []
    for line in ("Far,12 0 0,12 0 0", "Near,10 0 0,10 0 0"):
        spark.createDataFrame([(len(found), line)], "line_no int, line string").write.mode("append").parquet(f"{tmp_path}/city_lines.parquet")
        found.append(rows(monitors.crash_dispatch(spark, str(tmp_path), f"{tmp_path}/dispatched")))
    assert len(found[0]) == 1 and found[0] == found[1] and "Far" in found[0][0]
