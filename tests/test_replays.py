"""Queries stated as sequential replays, checked against brute-force step-by-step versions."""

from __future__ import annotations

import json
from fleetlens.plans import monitors, state
from fleetlens.sources.tables import read_table


def _fold_by_hand(spark, tables):
    """Replay crash, select, deselect and speed events per vehicle in event time."""
    merged = {r["vin"]: r.asDict() for r in state.vehicle_position_merge(spark, tables).collect()}
    crashes = {r["vin"]: r.asDict() for r in monitors.crash_dispatch_rows(spark, tables).collect()}
    commands = read_table(spark, tables, "operator_commands")
    matches = state.console_replay(state._state_view(spark, tables), commands)
    marks = state.user_marks(matches, commands).collect()
    speeds = monitors.window_verdicts(monitors.window_speed(spark, tables)).collect()
    events: dict[str, list] = {}
    for vin, c in crashes.items():
        events.setdefault(vin, []).append((c["time"], 0, -1, "crash", "CRASHED"))
    for m in marks:
        events.setdefault(m["vin"], []).append((m["time"], 0, m["seq"], "user", m["status"]))
    for s in speeds:
        if s["speed"] is not None:
            events.setdefault(s["vin"], []).append((s["time"], -1, 0, "speed", s["speed"]))
    result = {}
    for vin in set(merged) | set(events):
        status = merged.get(vin, {}).get("status")
        for _, _, _, kind, value in sorted(events.get(vin, []), key=lambda e: (e[0], e[1], e[2])):
            if kind in ("crash", "user"):
                status = value
            elif status != "CRASHED":
                if value > 33.528:
                    status = "SPEEDING"
                elif status in ("SPEEDING", "SELECTED"):
                    status = ""
        note = crashes[vin]["note"] if vin in crashes and crashes[vin]["note"] is not None \
            else merged.get(vin, {}).get("note")
        result[vin] = (vin, "" if status is None else status, note)
    return sorted(result.values(), key=str)


def test_vehicle_status_fold_matches_step_by_step(spark, tables_medium):
    got = sorted((tuple(r) for r in state.vehicle_status_fold(spark, tables_medium).collect()), key=str)
    assert got == _fold_by_hand(spark, tables_medium)


def test_fleet_status_keeps_positions_of_the_merge(spark, tables_small):
    fleet = {r["vin"]: r for r in state.fleet_status(spark, tables_small).collect()}
    merged = {r["vin"]: r for r in state.vehicle_position_merge(spark, tables_small).collect()}
    assert set(fleet) >= set(merged)
    for vin, m in merged.items():
        assert (fleet[vin]["latitude"], fleet[vin]["time"]) == (m["latitude"], m["time"])
        assert fleet[vin]["status"] is not None


def test_ping_json_export_round_trips(spark, tables_odd):
    log = read_table(spark, tables_odd, "ping_log")
    exported = monitors.ping_json_export(spark, tables_odd).collect()
    original = log.select("vin", "latitude", "longitude", "time", "sequence", "obd_codes").collect()
    assert len(exported) == len(original)
    fields = ("vin", "latitude", "longitude", "time", "sequence", "obd_codes")
    decoded = sorted((tuple(json.loads(r["json"]).get(f) for f in fields) for r in exported), key=repr)
    expected = sorted((tuple(list(v) if isinstance(v, list) else v for v in r) for r in original), key=repr)
    assert decoded == expected
    assert all("null" not in r["json"] for r in exported)


def test_state_audit_log_lines(spark, tables_odd):
    pairs = state.state_change_pairs(spark, tables_odd).collect()
    lines = state.state_audit_log(spark, tables_odd).collect()
    assert len(lines) == len(pairs)
    for r in lines:
        prefix = f"PUT {r['vin']} : "
        assert r["line"].startswith(prefix)
        doc = json.loads(r["line"][len(prefix):])
        assert doc["vin"] == r["vin"] and doc["time"] == r["time"]


def test_vehicle_status_fold_with_crashes_matches_step_by_step(spark):
    """The large tables are the ones holding crash pings, so crash and speed writes meet there."""
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), "sf0.1")
    got = sorted((tuple(r) for r in state.vehicle_status_fold(spark, tables).collect()), key=str)
    want = _fold_by_hand(spark, tables)
    assert got == want
    assert any(r[1] == "CRASHED" for r in got)
