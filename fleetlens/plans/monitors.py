"""Monitors over the ping log: crash, speed, geofence, mileage, lateness and map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import epoch_seconds
from fleetlens.plans import _sql
from fleetlens.operators import crash, geofence, motion, status
from fleetlens.operators import pings as P
from fleetlens.operators.gazetteer import nearest_place
from fleetlens.operators.panes import verdict_turns
from fleetlens.operators.spatial import area_lookup as lookup_area
from fleetlens.operators.spatial import nearest_city as nearest
from fleetlens.operators.vehicles import premium_pings
from fleetlens.session import work_path
from fleetlens.sources.areas import valid_areas
from fleetlens.sources.cities import city_table, parse_city_lines
from fleetlens.sources.snapshot import import_state_docs
from fleetlens.sources.tables import append_new, read_table


def _log(spark, d):
    return read_table(spark, d, "ping_log")


def cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_table(parse_city_lines(read_table(spark, tables_dir, "city_lines")))


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_areas(read_table(spark, tables_dir, "geofences"))


# --- pings -----------------------------------------------------------------

def crash_code_filter(spark, tables_dir):
    return P.crash_pings(_log(spark, tables_dir))


def grid_cell_assignment(spark, tables_dir, size: float = 1.0):
    return P.grid_cells(_log(spark, tables_dir), size)


def ping_json_export(spark, tables_dir):
    return P.ping_json(_log(spark, tables_dir))


def resent_ping_dedup(spark, tables_dir):
    return P.resent_ping_groups(_log(spark, tables_dir))


def late_ping_handling(spark, tables_dir):
    return P.arrival_watermarks(_log(spark, tables_dir))


def nearest_city(spark, tables_dir):
    pings = _log(spark, tables_dir).select("vin", "time", "latitude", "longitude")
    return nearest(pings, cities(spark, tables_dir))


def nearest_gazetteer_place(spark, tables_dir):
    """The nearest place that can send help for every ping, from a gazetteer too large for one task."""
    pings = _log(spark, tables_dir).select("vin", "time", "latitude", "longitude")
    return nearest_place(pings, read_table(spark, tables_dir, "places"))


def area_lookup(spark, tables_dir):
    return lookup_area(P.distinct_fixes(_log(spark, tables_dir)), areas(spark, tables_dir))


# --- crash -----------------------------------------------------------------

def first_crash_per_vehicle(spark, tables_dir):
    return crash.first_crash_per_vehicle(_log(spark, tables_dir))


def first_crash_stream(spark, tables_dir):
    """Batch form of the streaming crash filter: each VIN's first crash ping to arrive."""
    return crash.first_crash_arrivals(_log(spark, tables_dir))


def crash_dispatch_rows(spark, tables_dir):
    return crash.dispatch(first_crash_stream(spark, tables_dir), cities(spark, tables_dir))


def crash_dispatch(spark, tables_dir, table_dir: str | None = None):
    """Crash job: brings the dispatch table in ``table_dir`` (default: a new one) up to date and returns it.

    A vehicle is dispatched once for good, even if another city is nearest by now.
    """
    return append_new(crash_dispatch_rows(spark, tables_dir), table_dir or work_path(spark, "crash_dispatch"), "vin")


# --- motion ----------------------------------------------------------------

def leg_distances(spark, tables_dir):
    return motion.leg_distances(P.positioned(_log(spark, tables_dir)))


def _window_speed(spark, tables_dir, spans=False):
    return motion.window_speed(P.positioned(_log(spark, tables_dir)), spans=spans)


def window_speed(spark, tables_dir):
    return _window_speed(spark, tables_dir)


def _counted_speed(spark, tables_dir, spans=False):
    # Windows end at multiples of the slide, so which of them a watermark has closed is known from its whole slides.
    marked = P.whole_watermarks(_log(spark, tables_dir), motion.SLIDE_SECONDS)
    return motion.window_speed_counted(P.positioned(marked), spans=spans)


def sliding_speed_stream(spark, tables_dir):
    """Window speed as a 20 s-watermarked stream in arrival order leaves it once all windows close."""
    return _counted_speed(spark, tables_dir)


def window_turns(spark, tables_dir):
    """The windows of ``window_speed`` that can change a status: those where a vehicle's verdict begins or ends."""
    return verdict_turns(_window_speed(spark, tables_dir, spans=True))


def counted_turns(spark, tables_dir):
    """The windows of ``sliding_speed_stream`` that can change a status."""
    return verdict_turns(_counted_speed(spark, tables_dir, spans=True))


def _start_status(spark, tables_dir):
    return import_state_docs(read_table(spark, tables_dir, "vehicle_snapshot")).select("vin", "status")


def speed_status_update(spark, tables_dir):
    return status.speed_status_changes(window_turns(spark, tables_dir), _start_status(spark, tables_dir))


def speeder_detection(spark, tables_dir):
    return status.speed_status_changes(counted_turns(spark, tables_dir), _start_status(spark, tables_dir))


def daily_mileage(spark, tables_dir):
    return motion.daily_mileage(leg_distances(spark, tables_dir))


def _premium_log(spark, tables_dir, log=None):
    log = _log(spark, tables_dir) if log is None else log
    return premium_pings(log, read_table(spark, tables_dir, "vehicle_registry"))


def mileage_limit_alerts(spark, tables_dir):
    legs = motion.leg_distances(P.positioned(_premium_log(spark, tables_dir)))
    return motion.mileage_limit_alerts(legs)


def on_time_log(ping_log: DataFrame) -> DataFrame:
    """Pings a watermarked stream in arrival order would use; too-late pings are dropped."""
    return P.on_time_pings(ping_log)


def mileage_stream(spark, tables_dir):
    """Final alerts of the continuous mileage monitor: too-late pings are not used."""
    used = _premium_log(spark, tables_dir, on_time_log(_log(spark, tables_dir)))
    return motion.mileage_limit_alerts(motion.leg_distances(P.positioned(used)))


# --- geofence --------------------------------------------------------------

def _transitions(spark, tables_dir, log):
    located = lookup_area(P.positioned(log).select(*P.FIX_COLUMNS), areas(spark, tables_dir))
    return geofence.area_transitions(located)


def area_transitions(spark, tables_dir):
    return _transitions(spark, tables_dir, _log(spark, tables_dir))


def geofence_events(spark, tables_dir):
    return geofence.geofence_events(area_transitions(spark, tables_dir))


def area_membership(spark, tables_dir):
    return geofence.area_membership(P.distinct_fixes(_log(spark, tables_dir)), areas(spark, tables_dir))


def geofence_stream(spark, tables_dir):
    """Final events of the continuous geofence monitor: too-late pings create no transition."""
    return geofence.geofence_events(_transitions(spark, tables_dir, on_time_log(_log(spark, tables_dir))))


# --- map -------------------------------------------------------------------

def map_layer_delta(spark, tables_dir):
    from fleetlens.operators.maplayer import map_layer_delta as delta
    return delta(_log(spark, tables_dir))


def window_verdicts(speeds: DataFrame) -> DataFrame:
    """Speed verdicts as ``(vin, time, speed)`` at each window's end, in epoch seconds."""
    return speeds.select("vin", epoch_seconds("window_end").alias("time"), "speed")



# --- reference SQL (DuckDB, tables as views) ---------------------------------

CITY_DIMENSION_LOAD_SQL = f"WITH {_sql.CITIES} SELECT * FROM cities"

AREA_DIMENSION_LOAD_SQL = f"WITH {_sql.AREAS} SELECT * FROM areas"

CRASH_CODE_FILTER_SQL = "SELECT * FROM ping_log WHERE list_contains(obd_codes, 'B0001')"

GRID_CELL_ASSIGNMENT_SQL = """SELECT vin, time, latitude, longitude, CAST(floor(latitude / 1.0) AS BIGINT) AS cell_lat,
  CAST(floor(longitude / 1.0) AS BIGINT) AS cell_lon FROM ping_log"""

RESENT_PING_DEDUP_SQL = """SELECT vin, latitude, longitude, time, sequence, obd_codes, source,
  min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM ping_log GROUP BY vin, latitude, longitude, time, sequence, obd_codes, source"""

LATE_PING_HANDLING_SQL = f"WITH {_sql.arrival_marks()} SELECT * FROM marked"

NEAREST_CITY_SQL = f"""WITH {_sql.CITIES},
p AS (SELECT row_number() OVER () AS rid, vin, time, latitude, longitude FROM ping_log),
best AS (
  SELECT p.rid, min({{'d': {_sql.hav("p.latitude", "p.longitude", "c.latitude", "c.longitude")}, 'n': c.name}}) AS b
  FROM p JOIN cities c ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL GROUP BY p.rid)
SELECT p.vin, p.time, p.latitude, p.longitude, best.b.n AS city, best.b.d AS distance_m
FROM p LEFT JOIN best ON p.rid = best.rid"""

NEAREST_GAZETTEER_PLACE_SQL = f"""WITH spots AS (
  SELECT latitude, longitude, min({{'n': name, 'i': place_id}}) AS place FROM places
  WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
points AS (SELECT DISTINCT latitude, longitude FROM ping_log WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
best AS (
  SELECT p.latitude, p.longitude,
         min({{'d': {_sql.hav("p.latitude", "p.longitude", "s.latitude", "s.longitude")}, 'p': s.place}}) AS b
  FROM points p JOIN spots s ON true GROUP BY ALL)
SELECT l.vin, l.time, l.latitude, l.longitude, b.p.i AS place_id, b.p.n AS city, b.d AS distance_m
FROM ping_log l LEFT JOIN best ON l.latitude = best.latitude AND l.longitude = best.longitude"""

AREA_LOOKUP_SQL = f"WITH {_sql.AREAS}, {_sql.located(_sql.fixes())} SELECT * FROM located"

FIRST_CRASH_PER_VEHICLE_SQL = """SELECT vin, f.t AS time, f.s AS sequence, f.la AS latitude, f.lo AS longitude FROM (
  SELECT vin, min({'t': time, 's': sequence, 'la': latitude, 'lo': longitude}) AS f FROM ping_log
  WHERE list_contains(obd_codes, 'B0001') AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY vin)"""

FIRST_CRASH_STREAM_SQL = _sql.FIRST_CRASH_ARRIVAL

CRASH_DISPATCH_SQL = f"WITH {_sql.crash_dispatch(_sql.FIRST_CRASH_ARRIVAL)} SELECT * FROM dispatch"

LEG_DISTANCES_SQL = f"WITH {_sql.legs(_sql.fixes())} SELECT * FROM legs"

WINDOW_SPEED_SQL = f"WITH {_sql.window_speed(_sql.fixes())} SELECT * FROM speeds"

_COUNTED_FIXES = f"""
{_sql.arrival_marks()},
counted AS (
  SELECT vin, time, sequence, latitude, longitude,
         nullif(min(coalesce(watermark, {_sql.NEG_INF})), {_sql.NEG_INF}) AS wm
  FROM marked WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY vin, time, sequence, latitude, longitude)"""

SLIDING_SPEED_STREAM_SQL = f"""WITH {_COUNTED_FIXES}, {_sql.window_speed("SELECT * FROM counted", counted=True)}
SELECT * FROM speeds"""


def status_steps(speeds_cte: str) -> str:
    """Step-by-step replay of the speed rules with a recursive CTE (one step per verdict)."""
    return f"""WITH RECURSIVE {speeds_cte}, {_sql.STATE_IMPORT},
verdicts AS (
  SELECT vin, window_end, speed, row_number() OVER (PARTITION BY vin ORDER BY window_end) AS rn
  FROM speeds WHERE speed IS NOT NULL),
steps(vin, rn, window_end, speed, old_status, new_status) AS (
  SELECT v.vin, v.rn, v.window_end, v.speed, s.status,
         CASE WHEN s.status = 'CRASHED' THEN s.status WHEN v.speed > 33.528 THEN 'SPEEDING'
              WHEN s.status IN ('SPEEDING', 'SELECTED') THEN '' ELSE s.status END
  FROM verdicts v LEFT JOIN state_import s ON v.vin = s.vin WHERE v.rn = 1
  UNION ALL
  SELECT v.vin, v.rn, v.window_end, v.speed, st.new_status,
         CASE WHEN st.new_status = 'CRASHED' THEN st.new_status WHEN v.speed > 33.528 THEN 'SPEEDING'
              WHEN st.new_status IN ('SPEEDING', 'SELECTED') THEN '' ELSE st.new_status END
  FROM steps st JOIN verdicts v ON v.vin = st.vin AND v.rn = st.rn + 1)
SELECT vin, window_end, speed, old_status, new_status FROM steps WHERE old_status IS DISTINCT FROM new_status"""


SPEED_STATUS_UPDATE_SQL = status_steps(_sql.window_speed(_sql.fixes()))

SPEEDER_DETECTION_SQL = status_steps(
    f"{_COUNTED_FIXES}, {_sql.window_speed('SELECT * FROM counted', counted=True)}")

DAILY_MILEAGE_SQL = f"""WITH {_sql.legs(_sql.fixes())}
SELECT vin, {_sql.local_day("time")} AS day, sum(metres) AS metres, count(*) AS legs
FROM legs WHERE metres IS NOT NULL GROUP BY vin, day"""

MILEAGE_LIMIT_ALERTS_SQL = f"WITH {_sql.mileage_alerts('ping_log')} SELECT * FROM mileage"

MILEAGE_STREAM_SQL = f"""WITH {_sql.arrival_marks()}, used AS (SELECT * EXCLUDE (watermark, on_time) FROM marked
  WHERE on_time), {_sql.mileage_alerts('used')} SELECT * FROM mileage"""

AREA_TRANSITIONS_SQL = f"WITH {_sql.AREAS}, {_sql.located(_sql.fixes())}, {_sql.TRANSITIONS} SELECT * FROM transitions"

GEOFENCE_EVENTS_SQL = (f"WITH {_sql.AREAS}, {_sql.located(_sql.fixes())}, {_sql.TRANSITIONS}, "
                       f"{_sql.GEOFENCE_EVENTS} SELECT * FROM geo_events")

GEOFENCE_STREAM_SQL = (f"WITH {_sql.arrival_marks()}, used AS (SELECT * FROM marked WHERE on_time), {_sql.AREAS}, "
                       f"{_sql.located(_sql.fixes('used'))}, {_sql.TRANSITIONS}, {_sql.GEOFENCE_EVENTS} "
                       f"SELECT * FROM geo_events")

AREA_MEMBERSHIP_SQL = f"""WITH {_sql.AREAS},
last_fix AS (
  SELECT vin, f.la AS latitude, f.lo AS longitude FROM (
    SELECT vin, max({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS f
    FROM ({_sql.fixes()}) GROUP BY vin)),
members AS (
  SELECT min(a.name) AS area, l.vin FROM last_fix l JOIN areas a
    ON a.min_latitude < l.latitude AND l.latitude < a.max_latitude
   AND a.min_longitude < l.longitude AND l.longitude < a.max_longitude
  GROUP BY l.vin)
SELECT area, vin FROM members
UNION ALL
SELECT name, CAST(NULL AS VARCHAR) FROM areas WHERE name NOT IN (SELECT area FROM members)"""

MAP_LAYER_DELTA_SQL = """SELECT vin, tick, l.la AS latitude, l.lo AS longitude, l.t AS time, changes FROM (
  SELECT vin, date_trunc('second', ingested_at) AS tick, count(*) AS changes,
         max_by({'la': latitude, 'lo': longitude, 't': time},
                {'ia': ingested_at, 't': time, 's': sequence, 'la': coalesce(latitude, -'inf'::DOUBLE),
                 'lo': coalesce(longitude, -'inf'::DOUBLE)}) AS l
  FROM ping_log GROUP BY vin, tick)"""
