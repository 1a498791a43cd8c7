"""The daily job that keeps the saved vehicle table: positions, crashes and operator writes.

A vehicle table is a folder with a journal, one row per run, that names the files of that
run.  A run writes to new files and enters them in the journal last, so a run that was
interrupted leaves no trace in later reads and can simply be started again.  A day that has
got no new input is not run again.  One that has, as the current day between two runs, runs
anew from the table of the day before, so the table doesn't depend on how often the job ran.

Each run also keeps what every write changed, from which others can follow the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import console
from fleetlens.operators.crash import dispatch, first_crash_arrivals
from fleetlens.operators.state import STATE_COLUMNS, crash_status_update, latest_state, position_merge
from fleetlens.plans.monitors import cities
from fleetlens.plans.state import STATE_VIEW, replay_parsed, state_json_import, user_marks
from fleetlens.session import work_path
from fleetlens.sources.tables import read_table, stored

#: ``n_rows`` counts the pings and commands of the day; ``closes`` names changes that are final from this run on.
JOURNAL = "day int, version long, n_rows long, vehicles string, status_events string, changes string, closes string"
VALUES = ("latitude", "longitude", "time", "sequence", "status", "note")
CHANGES = ("vin string, run_date date, writer string, command_id long, op string, old_latitude double, old_longitude double, old_time double, "
           "old_sequence long, old_status string, old_note string, latitude double, longitude double, time double, sequence long, status string, note string")
EPOCH = dt.date(1970, 1, 1)


def _utc_day(instant) -> Column:
    """Days since 1970 of an instant in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int")


def _of_day(df: DataFrame, instant: str, day: int) -> DataFrame:
    """The rows of one UTC day, as a range that the scan can use."""
    start, end = (F.timestamp_seconds(F.lit(d * 86_400)) for d in (day, day + 1))
    return df.where((F.col(instant) >= start) & (F.col(instant) < end))


def journal(spark: SparkSession, table_dir: str) -> list[Row]:
    """Every run so far, in order; an empty journal is made if there is none."""
    path = f"{table_dir}/journal"
    spark.createDataFrame([], JOURNAL).write.mode("ignore").parquet(path)
    return spark.read.schema(JOURNAL).parquet(path).orderBy("version").collect()


def finished_runs(spark: SparkSession, table_dir: str) -> dict[int, Row]:
    """The last run of each day."""
    return {r.day: r for r in journal(spark, table_dir)}


def saved_vehicles(spark: SparkSession, table_dir: str, start: DataFrame, before: int | None = None) -> DataFrame:
    """The vehicle table after the last run (before day ``before``); ``start`` when there was none.

    Besides the state it holds ``crash_seen``, true once a crash of the vehicle was
    dispatched, and ``updated_on``.
    """
    runs = finished_runs(spark, table_dir)
    days = [d for d in runs if before is None or d < before]
    first = start.select(*STATE_COLUMNS, F.lit(False).alias("crash_seen"), F.lit(None).cast("date").alias("updated_on"))
    return spark.read.schema(first.schema).parquet(f"{table_dir}/{runs[max(days)].vehicles}") if days else first


def status_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every operator write of the finished runs: ``vin, time, seq, status``."""
    files = [f"{table_dir}/{r.status_events}" for r in finished_runs(spark, table_dir).values() if r.status_events]
    schema = "vin string, time double, seq long, status string"
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def _step_changes(old: DataFrame, state: DataFrame, day: int) -> DataFrame:
    """What the position step and the crash step of a day changed; the first alters positions only, the second the rest."""
    values = lambda prefix, names: [F.col(prefix + c).alias(c) for c in names]
    before = old.select("vin", F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in VALUES])
    both = state.join(before, "vin", "left")
    first, moved = F.struct(*values("_", VALUES)), F.struct(*values("", VALUES[:4]), *values("_", VALUES[4:]))
    last = F.struct(*values("", VALUES))
    added = F.col("_known").isNull()
    writes = F.array(
        F.when(added | ~first.eqNullSafe(moved), F.struct(F.lit("position").alias("writer"), F.when(added, "ADDED").otherwise("UPDATED").alias("op"), first.alias("old"), moved.alias("new"))),
        F.when(~moved.eqNullSafe(last), F.struct(F.lit("crash").alias("writer"), F.lit("UPDATED").alias("op"), moved.alias("old"), last.alias("new"))))
    return both.select("vin", F.inline(F.array_compact(writes))).select(
        "vin", F.date_from_unix_date(F.lit(day)).alias("run_date"), "writer", F.lit(None).cast("long").alias("command_id"), "op",
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in VALUES], "new.*")


def _command_changes(state: DataFrame, writes: DataFrame, day: int) -> DataFrame:
    """What each select and deselect changed, from the state before the first and all status writes."""
    order = Window.partitionBy("vin").orderBy("time", "seq")
    steps = writes.select("vin", "seq", F.row_number().over(order).alias("_nth"), F.lag("status").over(order).alias("_last"), F.col("status").alias("_new"))
    steps = state.select("vin", *VALUES).join(steps, "vin").withColumn("_old", F.when(F.col("_nth") == 1, F.col("status")).otherwise(F.col("_last")))
    return steps.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "vin", F.date_from_unix_date(F.lit(day)).alias("run_date"), F.when(F.col("_new") == "SELECTED", "select").otherwise("deselect").alias("writer"),
        F.col("seq").alias("command_id"), F.lit("UPDATED").alias("op"), *[F.col("_old" if c == "status" else c).alias(f"old_{c}") for c in VALUES],
        *[F.col("_new").alias(c) if c == "status" else F.col(c) for c in VALUES])


def run_day(table_dir: str, day: int, start: DataFrame, log: DataFrame, commands: DataFrame, towns: DataFrame,
            n_rows: int | None = None) -> None:
    """Bring one UTC day (counted from 1970) into the vehicle table.

    First the day's latest positions are merged in, then vehicles whose first crash ping
    ever arrived that day are marked, then the day's console commands apply in order.
    ``commands`` are all parsed lines, since an exit on an earlier day closes a console.
    ``n_rows`` tells later runs whether the day has got new input.
    """
    spark = log.sparkSession
    runs = journal(spark, table_dir)
    old, pings = saved_vehicles(spark, table_dir, start, before=day), _of_day(log, "ingested_at", day)
    arrivals = first_crash_arrivals(pings).join(old.where("crash_seen").select("vin"), "vin", "left_anti")
    crashes = stored(dispatch(arrivals, towns), "new_crashes")
    state = stored(crash_status_update(position_merge(old, latest_state(pings)), crashes), "state_before_commands")

    run, events = f"{EPOCH + dt.timedelta(day)}-{uuid.uuid4().hex[:12]}", None
    changes = _step_changes(old, state, day)
    typed = _of_day(commands, "issued_at", day).where(F.col("verb").isin("select", "deselect"))
    if typed.head(1):
        events = f"status_events/{run}"
        user_marks(replay_parsed(state.select(*STATE_VIEW), typed), typed).write.parquet(f"{table_dir}/{events}")
        writes = spark.read.parquet(f"{table_dir}/{events}")
        changes = changes.unionByName(_command_changes(state, writes, day))
        last = writes.groupBy("vin").agg(F.max(F.struct("time", "seq", "status")).alias("_write"))
        state = state.join(last, "vin", "left").withColumn(
            "status", F.when(F.col("_write").isNotNull(), F.col("_write.status")).otherwise(F.col("status"))).drop("_write")
    changes.write.parquet(f"{table_dir}/changes/{run}")

    before = old.select("vin", F.struct(*STATE_VIEW).alias("_old"), "crash_seen", "updated_on")
    changed = ~F.struct(*STATE_VIEW).eqNullSafe(F.col("_old"))
    crashed = crashes.select("vin", F.lit(True).alias("_crashed"))
    state.join(before, "vin", "left").join(crashed, "vin", "left").select(
        *STATE_COLUMNS, F.coalesce("_crashed", "crash_seen", F.lit(False)).alias("crash_seen"),
        F.when(changed, F.date_from_unix_date(F.lit(day))).otherwise(F.col("updated_on")).alias("updated_on"),
    ).write.parquet(f"{table_dir}/vehicles/{run}")
    _enter(spark, table_dir, Row(day=day, version=len(runs), n_rows=n_rows, vehicles=f"vehicles/{run}", status_events=events,
                                       changes=f"changes/{run}", closes=_open_changes(runs, day)))


def _open_changes(runs: list[Row], before: int) -> str | None:
    """The changes of the last day before ``before``, unless they are final already."""
    earlier = {r.day: r.changes for r in runs if r.day < before}
    last = earlier[max(earlier)] if earlier else None
    return None if last in {r.closes for r in runs} else last


def _enter(spark: SparkSession, table_dir: str, run: Row) -> None:
    spark.createDataFrame([tuple(run)], JOURNAL).coalesce(1).write.mode("append").parquet(f"{table_dir}/journal")


def close_last_day(spark: SparkSession, table_dir: str) -> None:
    """Make the changes of the newest day final, as the next day's first run does."""
    runs = journal(spark, table_dir)
    last = _open_changes(runs, max((r.day for r in runs), default=0) + 1)
    if last:
        newest = next(r for r in runs if r.changes == last)
        _enter(spark, table_dir, Row(**newest.asDict() | {"version": len(runs), "closes": last}))


def follow_changes(spark: SparkSession, table_dir: str, deliver: Callable[[DataFrame, int], None], checkpoint_dir: str,
                   first_day: dt.date = EPOCH, available_now: bool = False):
    """Start a stream that hands every change of the vehicle table from ``first_day`` on to ``deliver``, with a batch number.

    Changes are delivered once their day is over, in the order of days.  After a failure a
    batch may come again, with the same number.  When pings are logged for a day after it was
    delivered, that day and those after it run anew and are delivered anew.
    """
    runs = spark.readStream.schema(JOURNAL).parquet(f"{table_dir}/journal")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        closed = [r.closes for r in batch.where("closes is not null").orderBy("version").collect()]
        if closed:
            changes = spark.read.schema(CHANGES).parquet(*[f"{table_dir}/{c}" for c in closed])
            deliver(changes.where(F.col("run_date") >= F.lit(first_day)), batch_id)

    writer = runs.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def keep_vehicle_state(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Run every day with pings or commands that the vehicle table lacks; returns the table.

    ``updated_on`` is the last day whose run created the vehicle or changed its row.
    """
    log, commands = read_table(spark, tables_dir, "ping_log"), read_table(spark, tables_dir, "operator_commands")
    start, towns = state_json_import(spark, tables_dir), cities(spark, tables_dir)
    days = log.select(_utc_day("ingested_at").alias("day")).unionAll(commands.select(_utc_day("issued_at"))).groupBy("day").count()
    parsed = stored(console.parse_commands(commands), "parsed_commands")
    runs, behind = finished_runs(spark, table_dir), False
    for day, n_rows in sorted(map(tuple, days.collect())):
        # A day that runs anew changes what those after it start from.
        behind = behind or day not in runs or runs[day].n_rows != n_rows
        if behind:
            run_day(table_dir, day, start, log, parsed, towns, n_rows)
    return saved_vehicles(spark, table_dir, start).select(*STATE_VIEW, "updated_on")


def vehicle_state_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``keep_vehicle_state`` from the saved state documents on, into a new vehicle table."""
    return keep_vehicle_state(spark, tables_dir, work_path(spark, "vehicle_table"))


def vehicle_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a new vehicle table, as a follower of its stream gets them across a stop."""
    table_dir, out, checkpoint = (work_path(spark, x) for x in ("vehicle_table", "vehicle_changes", "changes_checkpoint"))
    spark.createDataFrame([], CHANGES).write.parquet(f"{out}/batch=-1")
    deliver = lambda changes, batch_id: changes.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    keep_vehicle_state(spark, tables_dir, table_dir)
    follow_changes(spark, table_dir, deliver, checkpoint, available_now=True).awaitTermination()
    close_last_day(spark, table_dir)
    follow_changes(spark, table_dir, deliver, checkpoint, available_now=True).awaitTermination()
    return spark.read.schema(CHANGES).parquet(out)
