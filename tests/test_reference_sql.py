"""Each query equals its reference SQL (DuckDB) on the medium tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import ingest, monitors, state, vehicles
from tests.compare import assert_same_rows

CASES = {
    "alpha_csv_ingest": (ingest.alpha_csv_ingest, ingest.ALPHA_CSV_INGEST_SQL),
    "beta_json_ingest": (ingest.beta_json_ingest, ingest.BETA_JSON_INGEST_SQL),
    "beta_cursor_feed": (ingest.beta_cursor_feed, ingest.BETA_CURSOR_FEED_SQL),
    "ingest_rejects": (ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL),
    "ping_union": (ingest.ping_union, ingest.PING_UNION_SQL),
    "gps_ingest": (ingest.gps_ingest, ingest.GPS_INGEST_SQL),
    "event_time_assignment": (ingest.event_time_assignment, ingest.EVENT_TIME_ASSIGNMENT_SQL),
    "city_dimension_load": (monitors.cities, monitors.CITY_DIMENSION_LOAD_SQL),
    "area_dimension_load": (monitors.areas, monitors.AREA_DIMENSION_LOAD_SQL),
    "crash_code_filter": (monitors.crash_code_filter, monitors.CRASH_CODE_FILTER_SQL),
    "grid_cell_assignment": (monitors.grid_cell_assignment, monitors.GRID_CELL_ASSIGNMENT_SQL),
    "resent_ping_dedup": (monitors.resent_ping_dedup, monitors.RESENT_PING_DEDUP_SQL),
    "late_ping_handling": (monitors.late_ping_handling, monitors.LATE_PING_HANDLING_SQL),
    "nearest_city": (monitors.nearest_city, monitors.NEAREST_CITY_SQL),
    "nearest_gazetteer_place": (monitors.nearest_gazetteer_place, monitors.NEAREST_GAZETTEER_PLACE_SQL),
    "area_lookup": (monitors.area_lookup, monitors.AREA_LOOKUP_SQL),
    "first_crash_per_vehicle": (monitors.first_crash_per_vehicle, monitors.FIRST_CRASH_PER_VEHICLE_SQL),
    "first_crash_stream": (monitors.first_crash_stream, monitors.FIRST_CRASH_STREAM_SQL),
    "crash_dispatch": (monitors.crash_dispatch, monitors.CRASH_DISPATCH_SQL),
    "leg_distances": (monitors.leg_distances, monitors.LEG_DISTANCES_SQL),
    "window_speed": (monitors.window_speed, monitors.WINDOW_SPEED_SQL),
    "sliding_speed_stream": (monitors.sliding_speed_stream, monitors.SLIDING_SPEED_STREAM_SQL),
    "speed_status_update": (monitors.speed_status_update, monitors.SPEED_STATUS_UPDATE_SQL),
    "speeder_detection": (monitors.speeder_detection, monitors.SPEEDER_DETECTION_SQL),
    "daily_mileage": (monitors.daily_mileage, monitors.DAILY_MILEAGE_SQL),
    "mileage_limit_alerts": (monitors.mileage_limit_alerts, monitors.MILEAGE_LIMIT_ALERTS_SQL),
    "mileage_stream": (monitors.mileage_stream, monitors.MILEAGE_STREAM_SQL),
    "area_transitions": (monitors.area_transitions, monitors.AREA_TRANSITIONS_SQL),
    "geofence_events": (monitors.geofence_events, monitors.GEOFENCE_EVENTS_SQL),
    "geofence_stream": (monitors.geofence_stream, monitors.GEOFENCE_STREAM_SQL),
    "area_membership": (monitors.area_membership, monitors.AREA_MEMBERSHIP_SQL),
    "map_layer_delta": (monitors.map_layer_delta, monitors.MAP_LAYER_DELTA_SQL),
    "notice_file_load": (vehicles.notice_file_load, vehicles.NOTICE_FILE_LOAD_SQL),
    "notice_left_join": (vehicles.notice_left_join, vehicles.NOTICE_LEFT_JOIN_SQL),
    "maintenance_alerts": (vehicles.maintenance_alerts, vehicles.MAINTENANCE_ALERTS_SQL),
    "vehicle_type_keys": (vehicles.vehicle_type_keys, vehicles.VEHICLE_TYPE_KEYS_SQL),
    "ping_enrichment": (vehicles.ping_enrichment, vehicles.PING_ENRICHMENT_SQL),
    "premium_vehicle_pings": (vehicles.premium_vehicle_pings, vehicles.PREMIUM_VEHICLE_PINGS_SQL),
    "unregistered_vins": (vehicles.unregistered_vins, vehicles.UNREGISTERED_VINS_SQL),
    "state_json_import": (state.state_json_import, state.STATE_JSON_IMPORT_SQL),
    "vehicle_latest_state": (state.vehicle_latest_state, state.VEHICLE_LATEST_STATE_SQL),
    "vehicle_position_merge": (state.vehicle_position_merge, state.VEHICLE_POSITION_MERGE_SQL),
    "crash_status_update": (state.crash_status_update, state.CRASH_STATUS_UPDATE_SQL),
    "select_vehicles": (state.select_vehicles, state.SELECT_VEHICLES_SQL),
    "deselect_vehicles": (state.deselect_vehicles, state.DESELECT_VEHICLES_SQL),
    "adhoc_query": (state.adhoc_query, state.ADHOC_QUERY_SQL),
    "map_layer": (state.map_layer, state.MAP_LAYER_SQL),
    "state_change_feed": (state.state_change_feed, state.STATE_CHANGE_FEED_SQL),
    "state_change_pairs": (state.state_change_pairs, state.STATE_CHANGE_PAIRS_SQL),
    "alert_log": (state.alert_log, state.ALERT_LOG_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_query_matches_reference_sql(spark, tables_medium, tables_odd, name, which):
    tables = tables_medium if which == "medium" else tables_odd
    if not os.path.isdir(tables):
        pytest.skip(f"no tables at {tables}")
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables), tables, sql)


# Crash pings occur only in the large tables, so the crash-dependent queries are
# also compared there.
CRASH_CASES = ["crash_code_filter", "first_crash_per_vehicle", "first_crash_stream", "crash_dispatch",
               "crash_status_update"]


@pytest.mark.parametrize("name", CRASH_CASES)
def test_crash_queries_on_large_tables(spark, name):
    from tests.conftest import data_root

    tables = os.path.join(data_root(), "sf0.1")
    query, sql = CASES[name]
    result = query(spark, tables)
    assert result.count() > 0
    assert_same_rows(result, tables, sql)
