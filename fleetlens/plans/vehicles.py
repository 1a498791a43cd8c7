"""Registry queries and the maintenance notice job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import vehicles as V
from fleetlens.plans import _sql
from fleetlens.session import work_path
from fleetlens.sources.notices import notice_rejects, parse_notice_lines, valid_notices
from fleetlens.sources.tables import append_missing, read_table


def _registry(spark, d):
    return read_table(spark, d, "vehicle_registry")


def vehicle_type_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vehicle_type_keys(_registry(spark, tables_dir))


def notice_file_load(spark, tables_dir):
    return valid_notices(parse_notice_lines(read_table(spark, tables_dir, "notice_lines")))


def notice_left_join(spark, tables_dir):
    return V.notice_vehicle_join(notice_file_load(spark, tables_dir), _registry(spark, tables_dir), "left")


def maintenance_alert_rows(notices: DataFrame, registry: DataFrame) -> DataFrame:
    return V.maintenance_alerts(V.notice_vehicle_join(notices, registry, "inner"))


def maintenance_job(spark: SparkSession, notice_lines: DataFrame, registry: DataFrame, out_dir: str) -> dict[str, str]:
    """Batch maintenance job: parse notices, reject bad lines, match vehicles, append new alerts.

    Returns when the alerts are written, so the caller waits for the job.  Running it again
    over the same notices adds nothing.
    """
    parsed = parse_notice_lines(notice_lines)
    paths = {"alerts": f"{out_dir}/alerts", "rejects": f"{out_dir}/rejects"}
    append_missing(notice_rejects(parsed), paths["rejects"])
    append_missing(maintenance_alert_rows(valid_notices(parsed), registry), paths["alerts"])
    return paths


def maintenance_alerts(spark, tables_dir):
    """Maintenance job over the stored notice lines and registry; returns the alerts written."""
    paths = maintenance_job(spark, read_table(spark, tables_dir, "notice_lines"), _registry(spark, tables_dir),
                            work_path(spark, "maintenance"))
    return spark.read.parquet(paths["alerts"])


def ping_enrichment(spark, tables_dir):
    log = read_table(spark, tables_dir, "ping_log").select(
        "vin", "latitude", "longitude", "time", "sequence", "source", "ingested_at")
    return V.enrich_pings(log, _registry(spark, tables_dir))


def premium_vehicle_pings(spark, tables_dir):
    return V.premium_pings(read_table(spark, tables_dir, "ping_log"), _registry(spark, tables_dir))


def unregistered_vins(spark, tables_dir):
    return V.unregistered_vins(read_table(spark, tables_dir, "ping_log"), _registry(spark, tables_dir))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

NOTICE_CTES = rf"""
notice_fields AS (
  SELECT line_id, regexp_extract(line, '(?s)^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', ['a', 'b', 'c', 'd', 'e']) AS f,
         regexp_matches(line, '(?s)^[^,]*,[^,]*,[^,]*,[^,]*,') AS five
  FROM notice_lines),
notices AS (
  SELECT line_id, {_sql.integer("f.a")} AS notice_num,
         CAST({_sql.integer("f.b")} AS VARCHAR) || '|' || lower({_sql.strip("f.c")}) || '|' || lower({_sql.strip("f.d")})
           AS vehicle_type, f.e AS note
  FROM notice_fields
  WHERE five AND {_sql.integer("f.a")} IS NOT NULL AND {_sql.integer("f.b")} IS NOT NULL
    AND {_sql.strip("f.c")} <> '' AND {_sql.strip("f.d")} <> ''),
keyed AS (
  SELECT vin, year, make, model,
         CAST(year AS VARCHAR) || '|' || lower({_sql.strip("make")}) || '|' || lower({_sql.strip("model")}) AS vehicle_type
  FROM vehicle_registry WHERE year IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL),
notice_join AS (
  SELECT n.line_id, n.notice_num, n.vehicle_type, n.note, k.vin, k.year, k.make, k.model
  FROM notices n LEFT JOIN keyed k ON n.vehicle_type = k.vehicle_type),
maintenance AS (
  SELECT line_id, notice_num, vin, vehicle_type,
         'MAINTENANCE NOTICE: ' || printf('%03d', notice_num) || ' FOR ' || vin || ' (' || vehicle_type || ') - ' || note
           AS message
  FROM notice_join WHERE vin IS NOT NULL)"""

NOTICE_FILE_LOAD_SQL = f"WITH {NOTICE_CTES} SELECT * FROM notices"

NOTICE_LEFT_JOIN_SQL = f"WITH {NOTICE_CTES} SELECT * FROM notice_join"

MAINTENANCE_ALERTS_SQL = f"WITH {NOTICE_CTES} SELECT * FROM maintenance"

VEHICLE_TYPE_KEYS_SQL = f"""SELECT vin, CASE WHEN year IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL THEN
  CAST(year AS VARCHAR) || '|' || lower({_sql.strip("make")}) || '|' || lower({_sql.strip("model")}) END AS vehicle_type
FROM vehicle_registry"""

PING_ENRICHMENT_SQL = """SELECT p.vin, p.latitude, p.longitude, p.time, p.sequence, p.source, p.ingested_at,
  r.year, r.make, r.model FROM ping_log p LEFT JOIN vehicle_registry r ON p.vin = r.vin"""

PREMIUM_VEHICLE_PINGS_SQL = f"""SELECT * FROM ping_log WHERE vin IN (
  SELECT vin FROM vehicle_registry WHERE lower({_sql.strip("make")}) = 'mercedes-benz')"""

UNREGISTERED_VINS_SQL = """SELECT vin, count(*) AS pings, min(time) AS first_time, max(time) AS last_time
FROM ping_log WHERE vin NOT IN (SELECT vin FROM vehicle_registry) GROUP BY vin"""

REGISTRY_JDBC_SCAN_SQL = "SELECT vin, year, make, model FROM vehicle_registry"

REGISTRY_CSV_LOAD_SQL = f"""SELECT {_sql.strip("vin")} AS vin, year, nullif({_sql.strip("make")}, '') AS make,
  nullif({_sql.strip("model")}, '') AS model FROM vehicle_registry"""
