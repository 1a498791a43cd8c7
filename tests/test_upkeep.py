"""The kept vehicle table equals a replay by hand, and running days again changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from fleetlens.plans import state, upkeep
from fleetlens.sources.tables import read_table

VIEW = list(state.STATE_VIEW)


def _day(instant):
    return instant.date()


def _low(value):
    return (value is not None, value if value is not None else 0)


def test_finished_days_are_not_run_again(spark, tables_small, tmp_path):
    first = sorted(upkeep.keep_vehicle_state(spark, tables_small, str(tmp_path)).collect(), key=str)
    runs, events = upkeep.finished_runs(spark, str(tmp_path)), upkeep.status_events(spark, str(tmp_path)).count()
    assert sorted(upkeep.keep_vehicle_state(spark, tables_small, str(tmp_path)).collect(), key=str) == first
    assert upkeep.finished_runs(spark, str(tmp_path)) == runs and events == upkeep.status_events(spark, str(tmp_path)).count()


def _part(tables, folder, hours):
    """A copy of the tables with what had arrived some hours before the last day of pings."""
    os.makedirs(folder)
    for name in ("vehicle_snapshot", "city_lines"):
        os.symlink(f"{tables}/{name}.parquet", f"{folder}/{name}.parquet")
    con = duckdb.connect()
    last = f"(SELECT date_trunc('day', max(ingested_at)) - INTERVAL {hours} HOUR FROM '{tables}/ping_log.parquet')"
    for name, instant in (("ping_log", "ingested_at"), ("operator_commands", "issued_at")):
        con.execute(f"COPY (SELECT * FROM '{tables}/{name}.parquet' WHERE {instant} < {last}) TO '{folder}/{name}.parquet'")
    return folder


def test_runs_within_a_day_equal_one_run(spark, tables_odd, tmp_path):
    rows = lambda df: sorted(map(str, df.collect()))
    once = rows(upkeep.vehicle_state_upkeep(spark, tables_odd))
    table = str(tmp_path / "table")
    early = rows(upkeep.keep_vehicle_state(spark, _part(tables_odd, str(tmp_path / "early"), 33), table))
    assert early != once
    assert rows(upkeep.keep_vehicle_state(spark, tables_odd, table)) == once
    runs = len(upkeep.journal(spark, table))
    assert rows(upkeep.keep_vehicle_state(spark, tables_odd, table)) == once and len(upkeep.journal(spark, table)) == runs


def test_changes_lead_from_the_first_to_the_last_state(spark, tables_odd):
    values = list(upkeep.VALUES)
    state_ = {r.vin: [r[c] for c in values] for r in state.state_json_import(spark, tables_odd).collect()}
    changes = upkeep.vehicle_change_feed(spark, tables_odd).join(
        read_table(spark, tables_odd, "operator_commands").select("command_id", "issued_at"), "command_id", "left").collect()
    step = {"position": 0, "crash": 1, "select": 2, "deselect": 2}
    for r in sorted(changes, key=lambda r: (r.run_date, step[r.writer], str(r.issued_at), r.command_id or 0)):
        old, new = [r[f"old_{c}"] for c in values], [r[c] for c in values]
        assert (r.op == "ADDED") == (r.vin not in state_) and old == state_.get(r.vin, [None] * 6)
        assert old != new or r.op == "ADDED"
        state_[r.vin] = new
    assert {r.writer for r in changes} >= {"position", "select"}
    last = upkeep.vehicle_state_upkeep(spark, tables_odd).collect()
    assert state_ == {r.vin: [r[c] for c in values] for r in last}
