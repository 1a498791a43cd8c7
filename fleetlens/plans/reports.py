"""Reports over the ping log: feed health, maintenance, trips, areas, speeding, help for crashes and vehicles by city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.ordering import PING_ORDER
from fleetlens.operators.balance import city_balance, last_fix_of_days
from fleetlens.operators.coverage import receipts, runs_of_equal_receipt
from fleetlens.operators.crash import first_crash_per_vehicle
from fleetlens.operators.geofence import area_visits, busiest_instant
from fleetlens.operators.motion import SLIDE_SECONDS
from fleetlens.operators.panes import panes, window_speeds
from fleetlens.operators.pings import arrival_watermarks, distinct_fixes, resent_ping_groups
from fleetlens.operators.responders import nearest_responders
from fleetlens.operators.spatial import nearest_city
from fleetlens.operators.status import SPEED_LIMIT_MS
from fleetlens.operators.trips import TRIP_GAP_SECONDS, trips
from fleetlens.plans import _sql
from fleetlens.plans.ingest import BETA_PARSE_CTES, beta_json_ingest
from fleetlens.plans.monitors import area_transitions, areas, cities, leg_distances
from fleetlens.plans.vehicles import NOTICE_CTES, maintenance_alert_rows, notice_file_load
from fleetlens.sources.tables import read_table, stored

CRASH_CODE = "B0001"


def _hour(instant: Column) -> Column:
    """The full UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def feed_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed and hour of arrival: volume, repeats, lost fixes, late pings and delay quantiles.

    Counts are exact; a delay quantile is the delay of one of the hour's pings, within a
    thousandth of its rank.
    """
    log = read_table(spark, tables_dir, "ping_log")
    delay = F.percentile_approx(F.unix_micros("ingested_at") / 1e6 - F.col("time"), [0.5, 0.95], 1000)
    hours = arrival_watermarks(log).groupBy("source", _hour(F.col("ingested_at")).alias("hour")).agg(
        F.count("*").alias("received"), F.count_distinct("vin").alias("vehicles"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_fix"),
        F.count_if(~F.col("on_time")).alias("too_late"), delay.alias("delay"))
    distinct = (resent_ping_groups(log).groupBy("source", _hour(F.col("first_ingested_at")).alias("hour"))
                .agg(F.count("*").alias("pings")))
    return hours.join(distinct, ["source", "hour"], "left").select(
        "source", "hour", "received", (F.col("received") - F.coalesce("pings", F.lit(0))).alias("repeats"), "vehicles", "no_fix",
        "too_late", F.col("delay")[0].alias("delay_p50"), F.col("delay")[1].alias("delay_p95"))


def maintenance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered vehicles with a maintenance notice or a diagnostic code, and where each was last seen.

    The crash code is no reason for maintenance.  ``city`` is the nearest to the vehicle's
    last fix; a vehicle without a fix has null position and city.
    """
    log, registry = read_table(spark, tables_dir, "ping_log"), read_table(spark, tables_dir, "vehicle_registry")
    notices = (maintenance_alert_rows(notice_file_load(spark, tables_dir), registry)
               .groupBy("vin").agg(F.count_distinct("notice_num").alias("notices")))
    codes = (log.select("vin", "time", F.explode("obd_codes").alias("code")).where(F.col("code") != CRASH_CODE)
             .groupBy("vin").agg(F.sort_array(F.collect_set("code")).alias("codes"), F.max("time").alias("last_code_time")))
    due = (registry.select("vin", "year", "make", "model").join(notices, "vin", "left").join(codes, "vin", "left")
           .where("notices is not null or codes is not null"))
    located = log.where("latitude is not null and longitude is not null").join(due.select("vin"), "vin", "left_semi")
    last = located.groupBy("vin").agg(F.max(F.struct(*PING_ORDER)).alias("last")).select("vin", "last.latitude", "last.longitude")
    seen = nearest_city(last, cities(spark, tables_dir)).drop("distance_m")
    return due.join(seen, "vin", "left").select(
        "vin", "year", "make", "model", F.coalesce("notices", F.lit(0).cast("long")).alias("notices"),
        F.coalesce("codes", F.array().cast("array<string>")).alias("codes"), "last_code_time", "latitude", "longitude", "city")


def trip_log(spark: SparkSession, tables_dir: str, gap_seconds: float = TRIP_GAP_SECONDS) -> DataFrame:
    """Each vehicle's trips: times, pings, metres driven and the cities nearest to both ends."""
    found, towns = trips(leg_distances(spark, tables_dir), gap_seconds), cities(spark, tables_dir)
    for end in ("from", "to"):
        found = (nearest_city(found, towns, f"{end}_latitude", f"{end}_longitude")
                 .withColumnRenamed("city", f"{end}_city").drop("distance_m"))
    return found.select("vin", "start_time", "end_time", "pings", "metres", "from_city", "to_city")


def area_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each geofence area is used: visits, vehicles, seconds spent there and the most vehicles at once.

    A visit still under way is measured up to the last event time in the log.
    """
    log_end = read_table(spark, tables_dir, "ping_log").agg(F.max("time")).first()[0]
    visits = stored(area_visits(stored(area_transitions(spark, tables_dir), "area_transitions")), "area_visits")
    totals = visits.groupBy("area").agg(
        F.count("*").alias("visits"), F.count_distinct("vin").alias("vehicles"),
        F.sum(F.coalesce("end", F.lit(log_end).cast("double")) - F.col("begin")).alias("seconds"))
    used = totals.join(busiest_instant(visits), "area", "left")
    return (areas(spark, tables_dir).select(F.col("name").alias("area")).join(used, "area", "left")
            .fillna(0, ["visits", "vehicles", "seconds", "peak"])
            .select("area", "visits", "vehicles", "seconds", "peak", "peak_time"))


def speeding_report(spark: SparkSession, tables_dir: str, ceiling: float = 100.0) -> DataFrame:
    """Each incident of a vehicle over the speed limit: when, how fast, near which city, and what vehicle.

    An incident is a run of speed windows over the limit without a break.  Speeds above
    ``ceiling``, in metres per second, come from false fixes and are none.
    """
    log = read_table(spark, tables_dir, "ping_log").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    speeds = window_speeds(panes(log.withColumn("watermark", F.lit(float("-inf")))), float("-inf"), float("inf"))
    fast = speeds.where((F.col("speed") > SPEED_LIMIT_MS) & (F.col("speed") <= ceiling))
    # A vehicle has one window in each slide, however many pings.
    nth = F.row_number().over(Window.partitionBy("vin").orderBy("window_end"))
    incidents = (fast.withColumn("run", F.unix_seconds("window_end") - nth * SLIDE_SECONDS).groupBy("vin", "run")
                 .agg(F.min("window_end").alias("first_window_end"), F.max("window_end").alias("last_window_end"), F.count("*").alias("windows"),
                      F.max("speed").alias("top_speed"), F.min_by("latitude", "window_end").alias("latitude"),
                      F.min_by("longitude", "window_end").alias("longitude")).drop("run"))
    registry = read_table(spark, tables_dir, "vehicle_registry").select("vin", "year", "make", "model")
    return nearest_city(incidents, cities(spark, tables_dir)).drop("distance_m").join(registry, "vin", "left")


def beta_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sequences of the Beta feed never arrived, arrived once or again and again, and when they were asked for."""
    pages = read_table(spark, tables_dir, "beta_pages")
    since = F.col("since")
    asked = pages.select((since + 1).alias("first"), (since + F.col("page_limit")).alias("last"), F.col("fetched_at").alias("at"))
    received = beta_json_ingest(spark, tables_dir).select(F.col("page_id").alias("page"), F.col("sequence").alias("number"))
    runs = runs_of_equal_receipt(stored(receipts(asked, received), "receipts"))
    return runs.select(F.col("first").alias("first_sequence"), F.col("last").alias("last_sequence"), "pages", "first_asked", "last_asked")


def _registered_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = read_table(spark, tables_dir, "vehicle_registry").select("vin")
    return read_table(spark, tables_dir, "ping_log").join(registered, "vin", "left_semi")


def crash_responders(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each crashed vehicle of the fleet, the ``k`` others that were nearest when it crashed."""
    log = _registered_log(spark, tables_dir)
    return nearest_responders(first_crash_per_vehicle(log, CRASH_CODE), distinct_fixes(log), k)


def city_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vehicles of the fleet each city gained, lost and held, by where they ended their days."""
    fixes = _registered_log(spark, tables_dir).where("latitude is not null and longitude is not null")
    return city_balance(nearest_city(last_fix_of_days(fixes), cities(spark, tables_dir)).select("vin", "day", "city"))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

FEED_HEALTH_REPORT_SQL = f"""WITH {_sql.arrival_marks()},
hours AS (
  SELECT source, date_trunc('hour', ingested_at) AS hour, count(*) AS received, count(DISTINCT vin) AS vehicles,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_fix, count(*) FILTER (WHERE NOT on_time) AS too_late
  FROM marked GROUP BY ALL),
pings AS (
  SELECT source, date_trunc('hour', first) AS hour, count(*) AS pings FROM (
    SELECT source, min(ingested_at) AS first FROM ping_log GROUP BY vin, latitude, longitude, time, sequence, obd_codes, source) GROUP BY ALL)
SELECT h.source, h.hour, received, received - coalesce(pings, 0) AS repeats, vehicles, no_fix, too_late
FROM hours h LEFT JOIN pings p ON h.source = p.source AND h.hour = p.hour"""

MAINTENANCE_REPORT_SQL = f"""WITH {NOTICE_CTES}, {_sql.CITIES},
told AS (SELECT vin, count(DISTINCT notice_num) AS notices FROM maintenance GROUP BY vin),
coded AS (
  SELECT vin, list_sort(list(DISTINCT code)) AS codes, max(time) AS last_code_time
  FROM (SELECT vin, time, unnest(obd_codes) AS code FROM ping_log) WHERE code <> 'B0001' GROUP BY vin),
due AS (
  SELECT r.*, coalesce(notices, 0) AS notices, coalesce(codes, []) AS codes, last_code_time
  FROM vehicle_registry r LEFT JOIN told t ON r.vin = t.vin LEFT JOIN coded c ON r.vin = c.vin
  WHERE t.vin IS NOT NULL OR c.vin IS NOT NULL),
seen AS (
  SELECT vin, latitude, longitude FROM ping_log WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY time DESC, sequence DESC, latitude DESC, longitude DESC) = 1)
SELECT d.vin, d.year, d.make, d.model, d.notices, d.codes, d.last_code_time, s.latitude, s.longitude,
       (SELECT c.name FROM cities c WHERE s.latitude IS NOT NULL
        ORDER BY {_sql.hav("s.latitude", "s.longitude", "c.latitude", "c.longitude")}, c.name LIMIT 1) AS city
FROM due d LEFT JOIN seen s ON d.vin = s.vin"""


TRIP_LOG_SQL = f"""WITH {_sql.CITIES}, {_sql.legs(_sql.fixes())},
numbered AS (
  SELECT *, prev_time IS NULL OR time - prev_time > 300 AS starts,
         count(*) FILTER (WHERE prev_time IS NULL OR time - prev_time > 300) OVER (
           PARTITION BY vin ORDER BY time, sequence, latitude, longitude ROWS UNBOUNDED PRECEDING) AS trip FROM legs),
trips AS (
  SELECT vin, count(*) AS pings, coalesce(sum(metres) FILTER (WHERE NOT starts), 0) AS metres,
         min({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS f,
         max({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS l
  FROM numbered GROUP BY vin, trip),
ends AS (SELECT DISTINCT unnest([f.la, l.la]) AS la, unnest([f.lo, l.lo]) AS lo FROM trips),
near AS (
  SELECT e.la, e.lo, min({{'d': {_sql.hav("e.la", "e.lo", "c.latitude", "c.longitude")}, 'n': c.name}}).n AS city
  FROM ends e JOIN cities c ON true GROUP BY ALL)
SELECT vin, f.t AS start_time, l.t AS end_time, pings, metres, a.city AS from_city, b.city AS to_city
FROM trips LEFT JOIN near a ON f.la = a.la AND f.lo = a.lo LEFT JOIN near b ON l.la = b.la AND l.lo = b.lo"""

AREA_USAGE_REPORT_SQL = f"""WITH {_sql.AREAS}, {_sql.located(_sql.fixes())}, {_sql.TRANSITIONS},
visits AS (
  SELECT new_area AS area, vin, time AS begin_time,
         lead(time) OVER (PARTITION BY vin ORDER BY time, sequence, latitude, longitude) AS end_time FROM transitions
  QUALIFY new_area IS NOT NULL),
totals AS (
  SELECT area, count(*) AS visits, count(DISTINCT vin) AS vehicles,
         sum(coalesce(end_time, (SELECT max(time) FROM ping_log)) - begin_time) AS seconds FROM visits GROUP BY area),
instants AS (
  SELECT i.area, i.begin_time AS instant, count(*) AS inside FROM (SELECT DISTINCT area, begin_time FROM visits) i
  JOIN visits v ON v.area = i.area AND v.begin_time <= i.begin_time AND (v.end_time IS NULL OR v.end_time > i.begin_time) GROUP BY ALL),
busiest AS (SELECT area, inside, instant FROM instants QUALIFY row_number() OVER (PARTITION BY area ORDER BY inside DESC, instant) = 1)
SELECT a.name AS area, coalesce(visits, 0) AS visits, coalesce(vehicles, 0) AS vehicles, coalesce(seconds, 0) AS seconds,
       coalesce(inside, 0) AS peak, instant AS peak_time
FROM areas a LEFT JOIN totals t ON a.name = t.area LEFT JOIN busiest b ON a.name = b.area"""

BETA_GAP_REPORT_SQL = f"""WITH {BETA_PARSE_CTES},
received AS (SELECT sequence AS n, count(DISTINCT page_id) AS pages FROM beta_ok GROUP BY sequence),
asked AS (
  SELECT n, min(fetched_at) AS first_asked, max(fetched_at) AS last_asked
  FROM (SELECT unnest(range(since + 1, since + page_limit + 1)) AS n, fetched_at FROM beta_pages) GROUP BY n),
covered AS (
  SELECT coalesce(r.n, a.n) AS n, coalesce(pages, 0) AS pages, first_asked, last_asked
  FROM received r FULL JOIN asked a ON r.n = a.n WHERE coalesce(r.n, a.n) <= (SELECT max(n) FROM received)),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY pages ORDER BY n) AS island FROM covered)
SELECT min(n) AS first_sequence, max(n) AS last_sequence, pages, min(first_asked) AS first_asked, max(last_asked) AS last_asked
FROM islands GROUP BY pages, island"""

SPEEDING_REPORT_SQL = f"""WITH {_sql.CITIES}, {_sql.window_speed(_sql.fixes())},
fast AS (
  SELECT s.*, a.l, epoch(window_end) - 15 * row_number() OVER (PARTITION BY s.vin ORDER BY window_end) AS run
  FROM speeds s JOIN speed_agg a ON s.vin = a.vin AND s.window_start = make_timestamp(CAST(a.ws_us AS BIGINT))
  WHERE speed > 33.528 AND speed <= 100),
incidents AS (
  SELECT vin, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
         max(speed) AS top_speed, arg_min(l, window_end) AS l FROM fast GROUP BY vin, run),
near AS (
  SELECT i.vin, first_window_end, min({{'d': {_sql.hav("i.l.la", "i.l.lo", "c.latitude", "c.longitude")}, 'n': c.name}}) AS b
  FROM incidents i, cities c GROUP BY ALL)
SELECT i.vin, i.first_window_end, last_window_end, windows, top_speed, l.la AS latitude, l.lo AS longitude, b.n AS city, year, make, model
FROM incidents i LEFT JOIN near n ON i.vin = n.vin AND i.first_window_end = n.first_window_end
LEFT JOIN vehicle_registry r ON r.vin = i.vin"""

REGISTERED_FIXES = f"SELECT * FROM ({_sql.fixes()}) WHERE vin IN (SELECT vin FROM vehicle_registry)"

CRASH_RESPONDERS_SQL = f"""WITH fixes AS ({REGISTERED_FIXES}),
crashes AS (
  SELECT vin, min({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS p FROM ping_log
  WHERE list_contains(obd_codes, 'B0001') AND latitude IS NOT NULL AND longitude IS NOT NULL AND vin IN (SELECT vin FROM vehicle_registry)
  GROUP BY vin),
seen AS (
  SELECT c.vin, c.p, f.vin AS responder, max({{'t': f.time, 's': f.sequence, 'la': f.latitude, 'lo': f.longitude}}) AS l
  FROM crashes c JOIN fixes f ON f.vin <> c.vin AND f.time <= c.p.t
  WHERE NOT EXISTS (SELECT 1 FROM crashes o WHERE o.vin = f.vin AND o.p.t <= c.p.t)
  GROUP BY ALL),
measured AS (SELECT vin, responder, l.t AS last_seen, {_sql.hav("p.la", "p.lo", "l.la", "l.lo")} AS distance_m FROM seen),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vin ORDER BY distance_m, responder) AS rank FROM measured)
SELECT c.vin, c.p.t AS crash_time, rank, responder, last_seen, distance_m
FROM crashes c LEFT JOIN (SELECT * FROM ranked WHERE rank <= 3) r ON r.vin = c.vin"""

CITY_BALANCE_REPORT_SQL = f"""WITH {_sql.CITIES},
nights AS (
  SELECT vin, {_sql.local_day("time")} AS day, max({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) AS l
  FROM ({REGISTERED_FIXES}) GROUP BY ALL),
placed AS (
  SELECT n.vin, n.day, min({{'d': {_sql.hav("n.l.la", "n.l.lo", "c.latitude", "c.longitude")}, 'n': c.name}}).n AS city
  FROM nights n CROSS JOIN cities c GROUP BY ALL),
moves AS (
  SELECT * FROM (SELECT *, lag(city) OVER (PARTITION BY vin ORDER BY day) AS old_city FROM placed) WHERE city IS DISTINCT FROM old_city),
counted AS (
  SELECT city, day, sum(came) AS arrived, sum(1 - came) AS departed
  FROM (SELECT city, day, 1 AS came FROM moves UNION ALL SELECT old_city, day, 0 FROM moves WHERE old_city IS NOT NULL) GROUP BY ALL)
SELECT *, sum(arrived - departed) OVER (PARTITION BY city ORDER BY day) AS held FROM counted"""
