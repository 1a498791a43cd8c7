"""Vehicle state queries, the operator console and the whole fleet status job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import epoch_seconds
from fleetlens.operators import console, status
from fleetlens.operators import state as S
from fleetlens.operators.alerts import alert_rows
from fleetlens.operators.maplayer import map_layer as layer
from fleetlens.plans import _sql
from fleetlens.plans import monitors as M
from fleetlens.plans.vehicles import NOTICE_CTES, maintenance_alerts
from fleetlens.session import work_path
from fleetlens.sources.snapshot import import_state_docs
from fleetlens.sources.tables import append_missing, read_table

# The predicate used when none is given: a box around the Charlotte region.
DEFAULT_PREDICATE = "latitude between 35 and 37 and longitude between -84 and -80"
STATE_VIEW = ("vin", "latitude", "longitude", "time", "sequence", "status", "note")


def state_json_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return import_state_docs(read_table(spark, tables_dir, "vehicle_snapshot"))


def vehicle_latest_state(spark, tables_dir):
    return S.latest_state(read_table(spark, tables_dir, "ping_log"))


def vehicle_position_merge(spark, tables_dir):
    return S.position_merge(state_json_import(spark, tables_dir), vehicle_latest_state(spark, tables_dir))


def crash_status_update(spark, tables_dir):
    return S.crash_status_update(vehicle_position_merge(spark, tables_dir), M.crash_dispatch_rows(spark, tables_dir))


def state_change_pairs(spark, tables_dir):
    return S.state_change_pairs(read_table(spark, tables_dir, "ping_log"))


def state_audit_log(spark, tables_dir):
    return S.audit_lines(state_change_pairs(spark, tables_dir))


def state_change_feed(spark, tables_dir, start=None):
    """Every logged change from ``start`` (an instant; None for the whole log) on."""
    log = read_table(spark, tables_dir, "ping_log")
    return log if start is None else log.where(F.col("ingested_at") >= F.lit(start).cast("timestamp"))


def map_layer(spark, tables_dir):
    return layer(state_json_import(spark, tables_dir))


def _state_view(spark, tables_dir):
    return vehicle_position_merge(spark, tables_dir).select(*STATE_VIEW)


def record_status_events(events: DataFrame, path: str) -> None:
    """Append status writes (``vin, time, seq, status``) to the status event table.

    The vehicle table is rebuilt from the ping log and these events, so an
    operator write is never an in-place update that another writer could lose.
    """
    events.select("vin", "time", F.col("seq").cast("bigint").alias("seq"), "status") \
        .write.mode("append").parquet(path)


def _mark_job(spark, tables_dir, predicate: str, new_status: str) -> DataFrame:
    view = _state_view(spark, tables_dir).checkpoint()
    events = status.matching(view, predicate).select(
        "vin", epoch_seconds(F.current_timestamp()).alias("time"), F.lit(0).cast("bigint").alias("seq"),
        F.lit(new_status).alias("status"))
    record_status_events(events, work_path(spark, "status_events"))
    return status.mark_where(view, predicate, new_status)


def select_vehicles(spark, tables_dir, predicate: str = DEFAULT_PREDICATE):
    """Mark matching vehicles SELECTED; the writes are appended as status events."""
    return _mark_job(spark, tables_dir, predicate, status.SELECTED)


def deselect_vehicles(spark, tables_dir, predicate: str = DEFAULT_PREDICATE):
    """Reset the status of matching vehicles to ""; the writes are appended as status events."""
    return _mark_job(spark, tables_dir, predicate, status.CLEARED)


def adhoc_query(spark, tables_dir, predicate: str = DEFAULT_PREDICATE):
    return status.matching(_state_view(spark, tables_dir), predicate)


def console_replay(state: DataFrame, commands: DataFrame, per_pass: int = console.COMMANDS_PER_PASS) -> DataFrame:
    """Replay console command lines against the state: matches per command, in order.

    Commands whose predicate is empty or does not analyse are rejected and
    change nothing.  The acting commands are read to the driver to compile their
    predicates; each distinct predicate is compiled once.
    """
    return replay_parsed(state, console.parse_commands(commands), per_pass)


def replay_parsed(state: DataFrame, parsed: DataFrame, per_pass: int = console.COMMANDS_PER_PASS) -> DataFrame:
    """``console_replay`` of lines that ``console.parse_commands`` has read."""
    acting = (parsed.where(F.col("verb").isin(*console.ACTING_VERBS))
              .select("command_id", "issued_at", "verb", "predicate")
              .orderBy("issued_at", "command_id").collect())
    errors = console.predicate_errors(state, [r["predicate"] for r in acting])
    valid = [(r["command_id"], r["verb"], r["predicate"]) for r in acting if errors[r["predicate"]] is None]
    return console.replay_commands(state, valid, per_pass)


def query_client_replay(spark, tables_dir):
    """Console replay; select and deselect matches are appended as status events."""
    commands = read_table(spark, tables_dir, "operator_commands")
    matches = console_replay(_state_view(spark, tables_dir).checkpoint(), commands).checkpoint()
    record_status_events(user_marks(matches, commands), work_path(spark, "status_events"))
    return matches


def user_marks(matches: DataFrame, commands: DataFrame) -> DataFrame:
    """Status events of select and deselect matches: ``vin, time, seq, status``."""
    return (matches.where(F.col("verb").isin("select", "deselect"))
            .join(commands.select("command_id", "issued_at"), "command_id")
            .select("vin", epoch_seconds("issued_at").alias("time"), F.col("command_id").alias("seq"), "status"))


def _fold(spark, tables_dir, speeds):
    # The merged state (one row per vehicle) feeds the console replay, the fold
    # and the output; a reliable checkpoint computes it once and cuts lineage.
    merged = vehicle_position_merge(spark, tables_dir).checkpoint()
    commands = read_table(spark, tables_dir, "operator_commands")
    matches = console_replay(merged.select(*STATE_VIEW), commands)
    crashes = M.crash_dispatch_rows(spark, tables_dir).checkpoint()
    return merged, status.status_fold(
        merged.select("vin", "status", "note"),
        crashes.select("vin", "time", "note"),
        user_marks(matches, commands),
        M.window_verdicts(speeds),
    )


def vehicle_status_fold(spark, tables_dir):
    return _fold(spark, tables_dir, M.window_turns(spark, tables_dir))[1]


def alert_log_rows(spark, tables_dir, geofence=None, crashes=None, mileage=None):
    return alert_rows(
        crash=M.crash_dispatch_rows(spark, tables_dir) if crashes is None else crashes,
        maintenance=maintenance_alerts(spark, tables_dir),
        geofence=M.geofence_events(spark, tables_dir) if geofence is None else geofence,
        mileage=M.mileage_limit_alerts(spark, tables_dir) if mileage is None else mileage,
    )


def alert_log(spark, tables_dir, table_dir: str | None = None):
    """Brings the alert table in ``table_dir`` (default: a new one) up to date with every monitor and returns it.

    A vehicle's crash is logged once for good, even if another city is nearest by now.
    """
    path, crashes = table_dir or work_path(spark, "alert_log"), M.crash_dispatch_rows(spark, tables_dir)
    logged = append_missing(spark.createDataFrame([], "kind string, vin string, message string"), path)
    new = crashes.join(logged.where("kind = 'crash'").select("vin"), "vin", "left_anti")
    return append_missing(alert_log_rows(spark, tables_dir, crashes=new), path)


def fleet_status(spark, tables_dir):
    """Whole monitor job in batch: positions from the merge, statuses from every writer.

    Speed verdicts come from the watermarked (streaming) windows.  The alerts
    of the same run are appended to the alert table.
    """
    merged, folded = _fold(spark, tables_dir, M.counted_turns(spark, tables_dir))
    out = work_path(spark, "fleet_status")
    alert_rows(
        crash=M.crash_dispatch_rows(spark, tables_dir),
        geofence=M.geofence_stream(spark, tables_dir),
        mileage=M.mileage_stream(spark, tables_dir),
    ).write.mode("append").parquet(f"{out}/alerts")
    pos = merged.select("vin", "latitude", "longitude", "time", "sequence", "obd_codes")
    result = folded.join(pos, "vin", "left").select(*S.STATE_COLUMNS)
    result.write.mode("overwrite").parquet(f"{out}/vehicles")
    return spark.read.parquet(f"{out}/vehicles")


# --- reference SQL (DuckDB, tables as views) ---------------------------------

STATE_JSON_IMPORT_SQL = f"WITH {_sql.STATE_IMPORT} SELECT * FROM state_import"

VEHICLE_LATEST_STATE_SQL = f"WITH {_sql.LATEST} SELECT * FROM latest"

VEHICLE_POSITION_MERGE_SQL = f"WITH {_sql.MERGE} SELECT * FROM merged"

_CRASHED = f"""{_sql.MERGE}, {_sql.crash_dispatch(_sql.FIRST_CRASH_ARRIVAL)},
crashed AS (
  SELECT coalesce(m.vin, d.vin) AS vin, m.latitude, m.longitude, m.time, m.sequence, m.obd_codes,
         CASE WHEN d.vin IS NOT NULL THEN 'CRASHED' ELSE m.status END AS status,
         CASE WHEN d.vin IS NOT NULL THEN coalesce(d.note, m.note) ELSE m.note END AS note
  FROM merged m FULL OUTER JOIN dispatch d ON m.vin = d.vin)"""

CRASH_STATUS_UPDATE_SQL = f"WITH {_CRASHED} SELECT * FROM crashed"

_DEFAULT_HIT = f"coalesce(({DEFAULT_PREDICATE}), false)"

SELECT_VEHICLES_SQL = f"""WITH {_sql.MERGE} SELECT vin, latitude, longitude, time, sequence,
  CASE WHEN {_DEFAULT_HIT} THEN 'SELECTED' ELSE status END AS status, note FROM merged"""

DESELECT_VEHICLES_SQL = f"""WITH {_sql.MERGE} SELECT vin, latitude, longitude, time, sequence,
  CASE WHEN {_DEFAULT_HIT} THEN '' ELSE status END AS status, note FROM merged"""

ADHOC_QUERY_SQL = f"""WITH {_sql.MERGE} SELECT vin, latitude, longitude, time, sequence, status, note FROM merged
WHERE {DEFAULT_PREDICATE}"""

MAP_LAYER_SQL = f"""WITH {_sql.STATE_IMPORT} SELECT vin, latitude, longitude, status,
  CASE WHEN status IS NULL OR status = '' THEN 'blue' WHEN status = 'CRASHED' THEN 'red'
       WHEN status = 'SELECTED' THEN 'green' ELSE 'yellow' END AS colour,
  CASE WHEN status IS NULL OR status = '' THEN 6 WHEN status = 'CRASHED' THEN 10
       WHEN status = 'SELECTED' THEN 6 ELSE 10 END AS size
FROM state_import"""

STATE_CHANGE_FEED_SQL = "SELECT * FROM ping_log"

STATE_CHANGE_PAIRS_SQL = f"""WITH keyed AS (
  SELECT *, {{'t': time, 's': sequence, 'la': coalesce(latitude, {_sql.NEG_INF}),
             'lo': coalesce(longitude, {_sql.NEG_INF})}} AS k FROM ping_log),
replay AS (
  SELECT *, max(k) OVER (PARTITION BY vin ORDER BY ingested_at, time, sequence, latitude NULLS FIRST,
                         longitude NULLS FIRST, obd_codes NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM keyed)
SELECT vin, ingested_at, prior.t AS old_time, prior.s AS old_sequence,
       nullif(prior.la, {_sql.NEG_INF}) AS old_latitude, nullif(prior.lo, {_sql.NEG_INF}) AS old_longitude,
       time, sequence, latitude, longitude, obd_codes
FROM replay WHERE prior IS NULL OR k > prior"""

ALERT_LOG_SQL = f"""WITH {_sql.crash_dispatch(_sql.FIRST_CRASH_ARRIVAL)}, {_sql.AREAS},
{_sql.located(_sql.fixes())}, {_sql.TRANSITIONS}, {_sql.GEOFENCE_EVENTS}, {_sql.mileage_alerts('ping_log')},
{NOTICE_CTES}
SELECT 'crash' AS kind, vin, message FROM dispatch WHERE message IS NOT NULL
UNION ALL SELECT 'maintenance', vin, message FROM maintenance
UNION ALL SELECT 'geofence', vin, message FROM geo_events
UNION ALL SELECT 'mileage', vin, message FROM mileage"""
