"""Fragments for the reference SQL of the queries (DuckDB dialect).

The reference SQL states what a query returns in plain SQL over the stored
tables, registered as views under their table names.  The tests compare each
Spark query with it.  Fragments shared by several statements live here.
"""

DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
NEG_INF = "(-'inf'::DOUBLE)"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def dec(x: str) -> str:
    """Finite double of trimmed decimal text, else NULL."""
    v = f"TRY_CAST({x} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({x}, '{DECIMAL_RE}') AND isfinite({v}) THEN {v} END)"


def integer(x: str) -> str:
    t = strip(x)
    return f"(CASE WHEN regexp_matches({t}, '{INTEGER_RE}') THEN TRY_CAST({t} AS INTEGER) END)"


def hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    raw = (f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
           f" * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    a = f"(CASE WHEN {raw} > 1 THEN 1.0 ELSE {raw} END)"
    return f"(2 * 6371000.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


def ts(seconds: str) -> str:
    return f"make_timestamp(CAST(round(({seconds}) * 1e6) AS BIGINT))"


def local_day(seconds: str) -> str:
    return f"CAST(timezone('America/New_York', to_timestamp(round(({seconds}) * 1e6) / 1e6)) AS DATE)"


def fixes(log: str = "ping_log") -> str:
    return (f"SELECT DISTINCT vin, time, sequence, latitude, longitude FROM {log} "
            f"WHERE latitude IS NOT NULL AND longitude IS NOT NULL")


def dms(field: str) -> str:
    parts = rf"regexp_split_to_array({field}, '\s+')"
    d, m, s = (dec(f"{parts}[{i}]") for i in (1, 2, 3))
    sign = f"(CASE WHEN starts_with({field}, '-') THEN -1.0 ELSE 1.0 END)"
    return (f"(CASE WHEN len({parts}) = 3 AND {d} IS NOT NULL AND {m} IS NOT NULL AND {s} IS NOT NULL "
            f"THEN {sign} * (abs({d}) + {m} / 60.0 + {s} / 3600.0) END)")


CITIES = f"""
city_fields AS (
  SELECT line_no, len(string_split(line, ',')) AS n, {strip("string_split(line, ',')[1]")} AS name,
         {strip("string_split(line, ',')[2]")} AS lat_text, {strip("string_split(line, ',')[3]")} AS lon_text
  FROM city_lines WHERE line IS NOT NULL),
city_values AS (
  SELECT line_no, name, {dms("lat_text")} AS latitude, {dms("lon_text")} AS longitude
  FROM city_fields WHERE n >= 3 AND name <> ''),
cities AS (
  SELECT name, max_by(latitude, line_no) AS latitude, max_by(longitude, line_no) AS longitude
  FROM city_values WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY name)"""

AREAS = """
areas AS (
  SELECT name, min_latitude, max_latitude, min_longitude, max_longitude FROM geofences
  WHERE min_latitude < max_latitude AND min_longitude < max_longitude)"""


def json_num(doc: str, field: str, sql_type: str = "DOUBLE") -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{field}') IN {NUMBER_JSON_TYPES} "
            f"THEN TRY_CAST(json_extract({doc}, '$.{field}') AS {sql_type}) END)")


STATE_IMPORT = f"""
state_import AS (
  SELECT vin,
    CASE WHEN ok THEN {json_num("doc", "latitude")} END AS latitude,
    CASE WHEN ok THEN {json_num("doc", "longitude")} END AS longitude,
    CASE WHEN ok THEN {json_num("doc", "time")} END AS time,
    CASE WHEN ok THEN {json_num("doc", "sequence", "BIGINT")} END AS sequence,
    CASE WHEN ok AND json_type(doc, '$.status') = 'VARCHAR' THEN json_extract_string(doc, '$.status') END AS status,
    CASE WHEN ok AND json_type(doc, '$.note') = 'VARCHAR' THEN json_extract_string(doc, '$.note') END AS note,
    CASE WHEN ok AND json_type(doc, '$.obd_codes') = 'ARRAY' THEN json_extract_string(doc, '$.obd_codes[*]') END
      AS obd_codes
  FROM (SELECT vin, doc, coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false) AS ok FROM vehicle_snapshot))"""

LATEST = f"""
latest AS (
  SELECT vin, s.latitude, s.longitude, s.time, s.sequence, s.obd_codes, s.source, s.ingested_at FROM (
    SELECT vin, max_by(struct_pack(latitude, longitude, time, sequence, obd_codes, source, ingested_at),
                       struct_pack(t := time, s := sequence, la := coalesce(latitude, {NEG_INF}),
                                   lo := coalesce(longitude, {NEG_INF}), ia := ingested_at)) AS s
    FROM ping_log GROUP BY vin))"""

MERGE = f"""{STATE_IMPORT},{LATEST},
merged AS (
  SELECT coalesce(b.vin, n.vin) AS vin,
    CASE WHEN n.vin IS NOT NULL AND (b.time IS NULL OR n.time >= b.time) THEN n.latitude ELSE b.latitude END AS latitude,
    CASE WHEN n.vin IS NOT NULL AND (b.time IS NULL OR n.time >= b.time) THEN n.longitude ELSE b.longitude END AS longitude,
    CASE WHEN n.vin IS NOT NULL AND (b.time IS NULL OR n.time >= b.time) THEN n.time ELSE b.time END AS time,
    CASE WHEN n.vin IS NOT NULL AND (b.time IS NULL OR n.time >= b.time) THEN n.sequence ELSE b.sequence END AS sequence,
    CASE WHEN n.vin IS NOT NULL AND (b.time IS NULL OR n.time >= b.time) THEN n.obd_codes ELSE b.obd_codes END AS obd_codes,
    b.status, b.note
  FROM state_import b FULL OUTER JOIN latest n ON b.vin = n.vin)"""


def arrival_marks(log: str = "ping_log") -> str:
    """CTEs ``arrivals`` and ``marked``: each row with the watermark at its arrival."""
    return f"""
arrivals AS (
  SELECT ingested_at, max(max_time) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - 20 AS watermark
  FROM (SELECT ingested_at, max(time) AS max_time FROM {log} GROUP BY ingested_at)),
marked AS (
  SELECT p.*, a.watermark, (a.watermark IS NULL OR p.time >= a.watermark) AS on_time
  FROM {log} p JOIN arrivals a ON p.ingested_at = a.ingested_at)"""


def slice_marks(seconds: int, log: str = "ping_log") -> str:
    """CTE ``counted``: distinct fixes with the least watermark (``wm``) of their copies, one watermark per slice of arrival time."""
    return f"""
slices AS (
  SELECT floor(epoch(ingested_at) / {seconds}) AS slice, max(time) AS latest FROM {log} GROUP BY slice),
slice_watermarks AS (
  SELECT slice, max(latest) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20 AS wm FROM slices),
counted AS (
  SELECT vin, time, sequence, latitude, longitude, nullif(min(coalesce(wm, {NEG_INF})), {NEG_INF}) AS wm
  FROM {log} JOIN slice_watermarks ON slice = floor(epoch(ingested_at) / {seconds})
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY vin, time, sequence, latitude, longitude)"""


def window_speed(fix_rows: str, counted: bool = False) -> str:
    """CTE ``speeds`` over ``fix_rows`` (which has a ``wm`` column when ``counted``)."""
    keep = "WHERE wm IS NULL OR (ws_us + 240000000) / 1e6 > wm" if counted else ""
    return f"""
win AS (
  SELECT f.*, (floor(round(time * 1e6) / 15000000) - k) * 15000000 AS ws_us
  FROM ({fix_rows}) f, range(16) r(k)),
speed_agg AS (
  SELECT vin, ws_us, count(*) AS pings,
         min({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS f,
         max({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS l
  FROM win {keep} GROUP BY vin, ws_us),
speeds AS (
  SELECT vin, make_timestamp(CAST(ws_us AS BIGINT)) AS window_start,
         make_timestamp(CAST(ws_us + 240000000 AS BIGINT)) AS window_end, pings,
         {hav("f.la", "f.lo", "l.la", "l.lo")} AS distance_m, l.t - f.t AS seconds,
         CASE WHEN l.t - f.t <> 0 THEN {hav("f.la", "f.lo", "l.la", "l.lo")} / (l.t - f.t) END AS speed
  FROM speed_agg)"""


def legs(fix_rows: str) -> str:
    return f"""
legs AS (
  SELECT vin, time, sequence, latitude, longitude,
         lag(time) OVER w AS prev_time,
         {hav("lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude")} AS metres
  FROM ({fix_rows}) f
  WINDOW w AS (PARTITION BY vin ORDER BY time, sequence, latitude, longitude))"""


def located(fix_rows: str) -> str:
    return f"""
located AS (
  SELECT f.vin, f.time, f.sequence, f.latitude, f.longitude, min(a.name) AS area
  FROM ({fix_rows}) f LEFT JOIN areas a
    ON a.min_latitude < f.latitude AND f.latitude < a.max_latitude
   AND a.min_longitude < f.longitude AND f.longitude < a.max_longitude
  GROUP BY f.vin, f.time, f.sequence, f.latitude, f.longitude)"""


TRANSITIONS = """
transitions AS (
  SELECT * FROM (
    SELECT vin, time, sequence, latitude, longitude,
           lag(area) OVER (PARTITION BY vin ORDER BY time, sequence, latitude, longitude) AS old_area,
           area AS new_area FROM located)
  WHERE old_area IS DISTINCT FROM new_area)"""

GEOFENCE_EVENTS = """
geo_events AS (
  SELECT vin, time, sequence, latitude, longitude, 'LEFT' AS event, old_area AS area,
         'GEOFENCE: ' || vin || ' LEFT ' || old_area AS message FROM transitions WHERE old_area IS NOT NULL
  UNION ALL
  SELECT vin, time, sequence, latitude, longitude, 'ENTERED', new_area,
         'GEOFENCE: ' || vin || ' ENTERED ' || new_area FROM transitions WHERE new_area IS NOT NULL)"""


def mileage_alerts(log: str) -> str:
    """CTE ``mileage`` over the premium pings of ``log``."""
    premium = (f"SELECT p.* FROM {log} p WHERE p.vin IN (SELECT vin FROM vehicle_registry "
               f"WHERE lower({strip('make')}) = 'mercedes-benz')")
    return f"""
premium_log AS ({premium}),{legs(fixes("premium_log"))},
runs AS (
  SELECT vin, {local_day("time")} AS day, time, sequence, latitude, longitude,
         sum(metres) OVER (PARTITION BY vin, {local_day("time")} ORDER BY time, sequence, latitude, longitude
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM legs WHERE metres IS NOT NULL),
mileage AS (
  SELECT vin, day, f.time AS time, f.run AS metres,
         'MILEAGE LIMIT REACHED: ' || vin || ' ON ' || strftime(day, '%Y-%m-%d') AS message
  FROM (SELECT vin, day, min({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude, 'time': time, 'run': run}})
               AS f FROM runs WHERE run >= 20000 GROUP BY vin, day))"""


def crash_dispatch(first_crash_rows: str) -> str:
    return f"""{CITIES},
first_crash AS ({first_crash_rows}),
crash_near AS (
  SELECT fc.vin, min({{'d': {hav("fc.latitude", "fc.longitude", "c.latitude", "c.longitude")}, 'n': c.name}}) AS b
  FROM first_crash fc JOIN cities c ON true GROUP BY fc.vin),
dispatch AS (
  SELECT fc.vin, fc.time, fc.latitude, fc.longitude, cn.b.n AS city,
         'CRASH DETECTED: ' || fc.vin || ' HELP DISPATCHED FROM: ' || cn.b.n AS message,
         'help dispatched from ' || cn.b.n AS note
  FROM first_crash fc LEFT JOIN crash_near cn ON fc.vin = cn.vin)"""


FIRST_CRASH_ARRIVAL = """
  SELECT vin, f.t AS time, f.s AS sequence, f.la AS latitude, f.lo AS longitude, f.ia AS ingested_at FROM (
    SELECT vin, min({'ia': ingested_at, 't': time, 's': sequence, 'la': latitude, 'lo': longitude}) AS f
    FROM ping_log WHERE list_contains(obd_codes, 'B0001') AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY vin)"""
