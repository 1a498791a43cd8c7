"""What is sent between tasks grows with the input, not with what is made from it."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import motion, pings
from fleetlens.sources.tables import read_table

FIXES = "vin string, time double, sequence long, latitude double, longitude double, watermark double"


def _plan(df) -> str:
    """The physical plan, from the result down to the input."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_counted_windows_are_combined_where_they_are_made(spark):
    plan = _plan(motion.window_speed_counted(spark.createDataFrame([("a", 0.0, 1, 35.0, -80.0, None)], FIXES)))
    # The copies for overlapping windows are made above the last exchange.
    assert plan.index("Generate explode(sequence(_begin") < plan.index("Exchange")


def test_windows_are_combined_where_they_are_made(spark):
    plan = _plan(motion.window_speed(spark.createDataFrame([("a", 0.0, 1, 35.0, -80.0, None)], FIXES)))
    assert plan.index("Generate explode(sequence(_begin") < plan.index("Exchange")


def test_ordered_rows_are_sent_once(spark):
    rows = spark.createDataFrame([("a", 100.0 * n, n, 35.0, n / 1000, None) for n in range(9)], FIXES).drop("watermark")
    legs = motion.leg_distances(rows)
    legs.collect()
    # The summaries of the slices of time read what the rows' exchange has written.
    assert "ReusedExchange" in _plan(legs)


def test_late_fixes_count_in_the_windows_still_open(spark):
    rows = [("a", 14.0, 1, 35.0, -80.0, None), ("a", 1.0, 2, 35.0, -80.1, 60.0), ("a", 2.0, 3, 35.0, -80.2, 239.5), ("a", 3.0, 4, 35.0, -80.3, 240.0)]
    got = motion.window_speed_counted(spark.createDataFrame(rows, FIXES)).selectExpr("unix_seconds(window_end) e", "pings", "seconds").collect()
    expected = {end: (1 + (end > 60) + (end > 239.5), 13.0 if end > 60 else 0.0) for end in range(15, 241, 15)}
    assert {r.e: (r.pings, r.seconds) for r in got} == expected


def test_repeated_fixes_meet_where_their_windows_are_made(spark):
    speeds = motion.window_speed(spark.createDataFrame([("a", 0.0, 1, 35.0, -80.0, None)] * 3, FIXES))
    assert _plan(speeds).count("Exchange") == 1
    assert [r.pings for r in speeds.collect()] == [1] * 16


def test_whole_watermarks_leave_the_log_where_it_is(spark, tables_odd):
    log = read_table(spark, tables_odd, "ping_log")
    got = pings.whole_watermarks(log, 15)
    assert "hashpartitioning" not in _plan(got)
    want = pings.arrival_watermarks(log).withColumn("watermark", F.floor(F.col("watermark") / 15) * 15.0).drop("on_time")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_pings_on_time_are_those_of_the_exact_watermark(spark, tables_odd):
    log = read_table(spark, tables_odd, "ping_log")
    got, want = pings.on_time_pings(log), pings.arrival_watermarks(log).where("on_time").select(*log.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # Only pings close to the watermark are brought together by their arrival.
    assert "Union" in _plan(got)
