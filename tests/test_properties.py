"""Results do not depend on bucket widths, partition counts or row order.

The per-vehicle ordered helpers split each vehicle's rows into time buckets
and stitch the bucket boundaries; very small buckets stress the stitching and
one huge bucket is a plain per-vehicle window, so all must agree.
"""

from __future__ import annotations

import pytest

from fleetlens.operators import motion
from fleetlens.operators import pings as P
from fleetlens.operators.spatial import area_lookup
from fleetlens.plans import monitors
from fleetlens.sources.tables import read_table


def _rows(df):
    """Rows as sorted tuples; floats rounded, since sums may be added in another order."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def log(spark, tables_odd):
    return read_table(spark, tables_odd, "ping_log").cache()


@pytest.mark.parametrize("width", [7, 300, 10**12])
def test_leg_distances_independent_of_bucket_width(spark, log, width):
    fixes = P.distinct_fixes(log)
    assert _rows(motion.leg_distances(fixes, bucket_seconds=width)) == _rows(
        motion.leg_distances(fixes, bucket_seconds=45))


@pytest.mark.parametrize("width", [1, 10**9])
def test_arrival_watermarks_independent_of_slices(spark, log, width):
    assert _rows(P.arrival_watermarks(log, bucket_seconds=width)) == _rows(P.arrival_watermarks(log))


@pytest.mark.parametrize("partitions", [1, 13])
def test_results_independent_of_partition_count(spark, log, tables_odd, partitions):
    expected = {name: _rows(q(spark, tables_odd)) for name, q in (
        ("window_speed", monitors.window_speed), ("daily_mileage", monitors.daily_mileage),
        ("sliding_speed_stream", monitors.sliding_speed_stream))}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        shuffled = log.repartition(partitions + 2)
        assert _rows(motion.window_speed(P.distinct_fixes(shuffled))) == expected["window_speed"]
        assert _rows(monitors.daily_mileage(spark, tables_odd)) == expected["daily_mileage"]
        assert _rows(monitors.sliding_speed_stream(spark, tables_odd)) == expected["sliding_speed_stream"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
