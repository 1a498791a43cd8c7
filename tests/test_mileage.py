"""The kept mileage table: equal to its reference SQL, however often and on whatever part of a day the job runs."""

from __future__ import annotations

import pytest

from fleetlens.plans import mileage
from fleetlens.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_mileage_equals_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(mileage.mileage_upkeep(spark, tables), tables, mileage.MILEAGE_UPKEEP_SQL)


def test_runs_in_the_middle_of_a_day(spark, tables_small, tmp_path):
    log = read_table(spark, tables_small, "ping_log")
    log.where("ingested_at < '2026-03-04 17:00:00'").write.parquet(f"{tmp_path}/early/ping_log.parquet")
    table = f"{tmp_path}/mileage"
    mileage.keep_daily_mileage(spark, f"{tmp_path}/early", table)
    assert_same_rows(mileage.keep_daily_mileage(spark, tables_small, table), tables_small, mileage.MILEAGE_UPKEEP_SQL)
    runs = len(mileage.journal(spark, table))
    again = mileage.keep_daily_mileage(spark, tables_small, table)
    assert len(mileage.journal(spark, table)) == runs, "nothing new, no run"
    assert_same_rows(again, tables_small, mileage.MILEAGE_UPKEEP_SQL)
    mileage.run_date(table, mileage.journal(spark, table)[-1].run_date, log)
    assert mileage.journal(spark, table)[-1].mileage_days == [], "a date run again changes nothing"
