"""Reports equal their reference SQL; delay quantiles hold their rank."""

from __future__ import annotations

import pandas as pd
import pytest

from fleetlens.operators.coverage import runs_of_equal_receipt
from fleetlens.operators.trips import trips
from fleetlens.plans import reports
from fleetlens.plans.monitors import leg_distances
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
@pytest.mark.parametrize("query, sql", [(reports.feed_health_report, reports.FEED_HEALTH_REPORT_SQL),
                                        (reports.maintenance_report, reports.MAINTENANCE_REPORT_SQL),
                                        (reports.trip_log, reports.TRIP_LOG_SQL),
                                        (reports.area_usage_report, reports.AREA_USAGE_REPORT_SQL),
                                        (reports.speeding_report, reports.SPEEDING_REPORT_SQL),
                                        (reports.beta_gap_report, reports.BETA_GAP_REPORT_SQL),
                                        (reports.crash_responders, reports.CRASH_RESPONDERS_SQL),
                                        (reports.city_balance_report, reports.CITY_BALANCE_REPORT_SQL)])
def test_report_equals_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), tables, sql)


def test_delay_quantiles(spark, tables_medium):
    log = pd.read_parquet(f"{tables_medium}/ping_log.parquet", columns=["source", "ingested_at", "time"])
    log["ingested_at"] = pd.to_datetime(log.ingested_at, utc=True).dt.tz_localize(None)
    log["delay"] = log.ingested_at.astype("datetime64[us]").astype("int64") / 1e6 - log.time
    hours = dict(list(log.groupby(["source", log.ingested_at.dt.floor("h")])["delay"]))
    for row in reports.feed_health_report(spark, tables_medium).toPandas().itertuples():
        delays = hours[row.source, row.hour]
        for p, value in ((0.5, row.delay_p50), (0.95, row.delay_p95)):
            assert (delays < value - 1e-6).mean() <= p + 0.01 and (delays <= value + 1e-6).mean() >= p - 0.01


def test_trips_do_not_depend_on_slices(spark, tables_small):
    legs = leg_distances(spark, tables_small).cache()
    exact = ["vin", "start_time", "end_time", "pings", "from_latitude", "to_latitude"]
    found = [sorted(trips(legs, bucket_seconds=s).select(*exact).collect()) for s in (7, 300, 1e9)]
    assert found[0] == found[1] == found[2]
    assert sum(r.pings for r in found[0]) == legs.count()


def test_runs_do_not_depend_on_buckets(spark):
    rows = [(n, n // 7 % 3, None, None) for n in range(-20, 200) if n % 31]
    numbers = spark.createDataFrame(rows, "number long, pages long, first_asked timestamp, last_asked timestamp")
    found = [sorted((r.first, r.last, r.pages) for r in runs_of_equal_receipt(numbers, width).collect()) for width in (1, 5, 7, 1000)]
    assert found[0] == found[1] == found[2] == found[3]
    assert sorted(n for first, last, _ in found[0] for n in range(first, last + 1)) == [n for n, *_ in rows]
