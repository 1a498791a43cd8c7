"""Physical plans: built-in expressions, pruned scans, pushed filters, no single-task stages on ping data."""

from __future__ import annotations

import re

import pytest

from fleetlens.plans import ingest, monitors, state, vehicles

BATCH_QUERIES = {
    "leg_distances": monitors.leg_distances, "window_speed": monitors.window_speed,
    "sliding_speed_stream": monitors.sliding_speed_stream, "daily_mileage": monitors.daily_mileage,
    "area_transitions": monitors.area_transitions, "area_membership": monitors.area_membership,
    "state_change_pairs": state.state_change_pairs, "vehicle_latest_state": state.vehicle_latest_state,
    "unregistered_vins": vehicles.unregistered_vins, "ping_enrichment": vehicles.ping_enrichment,
    "beta_cursor_feed": ingest.beta_cursor_feed, "map_layer_delta": monitors.map_layer_delta,
    "nearest_city": monitors.nearest_city,
}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_row_at_a_time_python(spark, tables_small, name):
    plan = _plan(BATCH_QUERIES[name](spark, tables_small))
    assert "BatchEvalPython" not in plan
    if name != "nearest_city":
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["leg_distances", "window_speed", "state_change_pairs", "area_transitions"])
def test_no_single_partition_stage_on_pings(spark, tables_small, name):
    plan = _plan(BATCH_QUERIES[name](spark, tables_small))
    assert "SinglePartition" not in plan


def test_scans_are_pruned_and_filtered(spark, tables_small):
    plan = _plan(vehicles.unregistered_vins(spark, tables_small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<vin:string,time:double>" in schemas
    plan = _plan(monitors.leg_distances(spark, tables_small))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan
    assert "obd_codes" not in "".join(re.findall(r"ReadSchema: struct<[^>]*>", plan))
