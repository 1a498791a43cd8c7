"""The daily job that keeps each vehicle's mileage, and revises days that late pings change.

A mileage table is a folder with a journal, one row per run.  It holds the distinct pings
seen so far and one row per vehicle and day, both filed by day.  A run reads the pings that
arrived on its date, keeps those that are new, measures only the days they belong to, and
writes anew only the days on which a vehicle's row changed.  It enters its files in the
journal last, so a run that was interrupted leaves no trace and can be started again.  A
date that has got no new input is not run again; one that has adds only what is new.
"""

from __future__ import annotations

import datetime as dt
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_m
from fleetlens.functions.ordering import PING_ORDER
from fleetlens.functions.timecols import FLEET_TIME_ZONE, event_ts, local_date
from fleetlens.operators.motion import leg_distances
from fleetlens.operators.pings import FIX_COLUMNS, distinct_fixes
from fleetlens.plans import _sql
from fleetlens.session import work_path
from fleetlens.sources.tables import read_table, stored

JOURNAL = "run_date date, version long, n_rows long, run string, ping_days array<date>, mileage_days array<date>"
PINGS = "vin string, time double, sequence long, latitude double, longitude double, day date"
PLACE = "struct<time: double, sequence: bigint, latitude: double, longitude: double>"
#: ``first`` and ``last`` are the day's pings at either end, ``before`` is the vehicle's last one of an earlier day.
DAYS = (f"vin string, day date, first {PLACE}, last {PLACE}, before {PLACE}, within_metres double, within_legs long, "
        "metres double, legs long, booked_on date, booked_metres double, revisions long, revised_on date")
RESULT = ("vin", "day", "metres", "legs", "booked_on", "booked_metres", "revisions", "revised_on")


def journal(spark: SparkSession, table_dir: str) -> list[Row]:
    """Every run so far, in order; an empty journal is made if there is none."""
    path = f"{table_dir}/journal"
    spark.createDataFrame([], JOURNAL).write.mode("ignore").parquet(path)
    return spark.read.schema(JOURNAL).parquet(path).orderBy("version").collect()


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write_by_day(rows: DataFrame, path: str) -> None:
    rows.withColumn("of", F.col("day")).repartition("of", F.pmod(F.xxhash64("vin", "day"), F.lit(16))).write.partitionBy("of").parquet(path)


def saved_pings(spark: SparkSession, table_dir: str, runs: list[Row], days: list[dt.date]) -> DataFrame:
    """The distinct pings of some days that earlier runs have seen."""
    wanted = set(days)
    return _read(spark, PINGS, [f"{table_dir}/pings/{r.run}/of={d}" for r in runs for d in r.ping_days if d in wanted])


def saved_days(spark: SparkSession, table_dir: str, runs: list[Row]) -> DataFrame:
    """One row per vehicle and day with pings; each day is read from the last run that wrote it."""
    newest = {d: r.run for r in runs for d in r.mileage_days}
    return _read(spark, DAYS, [f"{table_dir}/days/{run}/of={d}" for d, run in newest.items()])


def _within_days(pings: DataFrame) -> DataFrame:
    """Ends, metres and legs of whole days, without the leg that leads into a day."""
    legs = leg_distances(pings.select(*FIX_COLUMNS)).withColumn("day", local_date(event_ts("time")))
    inside = F.col("prev_time").isNotNull() & (local_date(event_ts("prev_time")) == F.col("day"))
    place = F.struct(*PING_ORDER)
    return legs.groupBy("vin", "day").agg(
        F.min(place).alias("new_first"), F.max(place).alias("new_last"), F.sum(F.when(inside, F.col("metres")).otherwise(0.0)).alias("new_metres"),
        F.count_if(inside).alias("new_legs"))


def _revised(old: DataFrame, measured: DataFrame, date: dt.date) -> DataFrame:
    """The rows of all days after a run, and whether the run ``altered`` them.

    A new ping always begins or ends a leg of the day it belongs to, if that day has legs,
    and a day's first leg changes when it begins at another ping.
    """
    touched, today = F.col("new_first").isNotNull(), F.lit(date)
    both = old.join(measured, ["vin", "day"], "full").select(
        "*", touched.alias("touched"), F.lag(F.coalesce("new_last", "last")).over(Window.partitionBy("vin").orderBy("day")).alias("now_before"))
    first = F.coalesce("new_first", "first")
    into = haversine_m("now_before.latitude", "now_before.longitude", first.latitude, first.longitude)
    legs = F.coalesce("new_legs", "within_legs") + F.col("now_before").isNotNull().cast("long")
    both = both.withColumns({
        "now_metres": F.coalesce("new_metres", "within_metres") + F.coalesce(into, F.lit(0.0)), "now_legs": legs,
        "altered": F.col("touched") | ~F.col("now_before").eqNullSafe(F.col("before"))})
    books = F.col("altered") & (F.col("now_legs") > 0) & (F.col("booked_on").isNull() | (F.col("booked_on") == today))
    revises = F.col("altered") & F.col("booked_on").isNotNull() & (F.col("booked_on") != today)
    again = F.coalesce(F.col("revised_on") == today, F.lit(False))
    return both.select(
        "vin", "day", first.alias("first"), F.coalesce("new_last", "last").alias("last"), F.col("now_before").alias("before"),
        F.coalesce("new_metres", "within_metres").alias("within_metres"), F.coalesce("new_legs", "within_legs").alias("within_legs"),
        F.when(F.col("altered"), F.col("now_metres")).otherwise(F.col("metres")).alias("metres"), F.col("now_legs").alias("legs"),
        F.when(books, today).otherwise(F.col("booked_on")).alias("booked_on"),
        F.when(books, F.col("now_metres")).otherwise(F.col("booked_metres")).alias("booked_metres"),
        (F.coalesce("revisions", F.lit(0)) + (revises & ~again).cast("long")).alias("revisions"),
        F.when(revises, today).otherwise(F.col("revised_on")).alias("revised_on"), "altered")


def run_date(table_dir: str, date: dt.date, log: DataFrame, n_rows: int | None = None) -> None:
    """Bring the pings that arrived on one fleet-local date into the mileage table.

    ``n_rows`` tells later runs whether the date has got new input.  Pings without a place
    or a time take no part.
    """
    spark, runs = log.sparkSession, journal(log.sparkSession, table_dir)
    start, end = (dt.datetime.combine(d, dt.time(), ZoneInfo(FLEET_TIME_ZONE)).timestamp() for d in (date, date + dt.timedelta(1)))
    arrived = log.where((F.col("ingested_at") >= F.timestamp_seconds(F.lit(start))) & (F.col("ingested_at") < F.timestamp_seconds(F.lit(end))))
    arrived = stored(distinct_fixes(arrived.where("time is not null")).withColumn("day", local_date(event_ts("time"))), "arrived_pings")
    days = [r.day for r in arrived.select("day").distinct().collect()]
    known = saved_pings(spark, table_dir, runs, days)

    run = f"{date}-{uuid.uuid4().hex[:12]}"
    _write_by_day(arrived.subtract(known), f"{table_dir}/pings/{run}")
    new = spark.read.schema(PINGS + ", of date").parquet(f"{table_dir}/pings/{run}").drop("of")
    ping_days = [r.day for r in new.select("day").distinct().collect()]
    written = []
    if ping_days:
        whole = known.union(new).join(new.select("vin", "day").distinct(), ["vin", "day"], "left_semi")
        rows = stored(_revised(saved_days(spark, table_dir, runs), _within_days(whole), date), "mileage_days")
        altered = rows.where("altered").select("day").distinct()
        written = [r.day for r in altered.collect()]
        _write_by_day(rows.where(F.col("day").isin(written)).drop("altered"), f"{table_dir}/days/{run}")
    entry = (date, len(runs), n_rows, run, ping_days, written)
    spark.createDataFrame([entry], JOURNAL).coalesce(1).write.mode("append").parquet(f"{table_dir}/journal")


def keep_daily_mileage(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Run every date of arrival that has pings the mileage table lacks; returns the table.

    ``booked_on`` and ``booked_metres`` tell when a day's mileage was first saved and how
    much it was then, ``revisions`` how many later dates changed its legs, ``revised_on`` the last.
    """
    log = read_table(spark, tables_dir, "ping_log")
    done = {r.run_date: r.n_rows for r in journal(spark, table_dir)}
    for date, n_rows in sorted(map(tuple, log.groupBy(local_date("ingested_at")).count().collect())):
        if done.get(date) != n_rows:
            run_date(table_dir, date, log, n_rows)
    return saved_days(spark, table_dir, journal(spark, table_dir)).where("legs > 0").select(*RESULT)


def mileage_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``keep_daily_mileage`` into a new mileage table."""
    return keep_daily_mileage(spark, tables_dir, work_path(spark, "mileage_table"))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

MILEAGE_UPKEEP_SQL = f"""WITH arrivals AS (
  SELECT vin, time, sequence, latitude, longitude, min({_sql.local_day("epoch(ingested_at)")}) AS arrived FROM ping_log
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
runs AS (SELECT DISTINCT {_sql.local_day("epoch(ingested_at)")} AS run FROM ping_log),
legs AS (
  SELECT run, vin, time, lag({{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}}) OVER w AS a,
         {{'t': time, 's': sequence, 'la': latitude, 'lo': longitude}} AS b
  FROM runs JOIN arrivals ON arrived <= run WINDOW w AS (PARTITION BY run, vin ORDER BY time, sequence, latitude, longitude)),
tables AS (
  SELECT run, vin, {_sql.local_day("time")} AS day, sum({_sql.hav("a.la", "a.lo", "b.la", "b.lo")}) AS metres, count(*) AS legs,
         list({{'a': a, 'b': b}} ORDER BY b) AS leg_set
  FROM legs WHERE a IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lag(run) OVER w IS NOT NULL AND leg_set IS DISTINCT FROM lag(leg_set) OVER w AS revised
  FROM tables WINDOW w AS (PARTITION BY vin, day ORDER BY run))
SELECT vin, day, max_by(metres, run) AS metres, max_by(legs, run) AS legs, min(run) AS booked_on, min_by(metres, run) AS booked_metres,
       count(*) FILTER (WHERE revised) AS revisions, max(run) FILTER (WHERE revised) AS revised_on
FROM steps GROUP BY vin, day"""
