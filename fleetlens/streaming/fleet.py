"""The monitor job on the live ping log: every monitor as a checkpointed stream, one vehicle table.

Each monitor is its own streaming query over the ping log (Structured Streaming
queries share no plan) and writes to its own output under ``out_dir``:

* ``crashes``  - dispatch rows (nearest city, alert text, status note);
* ``windows``  - closed speed windows (the speed verdicts);
* ``geofence`` - entry and exit events;
* ``mileage``  - daily mileage alerts;
* ``latest``   - per-batch updates of each vehicle's latest ping.

Monitors read the ping log only, never each other's output.  Writers that
use ``foreachBatch`` write one folder per batch id with overwrite, so a batch
replayed after a failure replaces its own output.  ``vehicle_table`` folds the
outputs with the saved state and operator commands into one row per vehicle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.timecols import epoch_seconds
from fleetlens.operators.alerts import alert_rows
from fleetlens.operators.crash import dispatch
from fleetlens.operators.state import STATE_COLUMNS, latest_state, position_merge
from fleetlens.operators.status import status_fold
from fleetlens.session import ship_package
from fleetlens.streaming import monitors as live
from fleetlens.streaming.files import ping_log_stream

TRIGGER = "10 seconds"


def _per_batch(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start_monitors(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_root: str, cities: DataFrame,
                   areas: DataFrame, registry: DataFrame, available_now: bool = False,
                   max_files_per_trigger: int = 100) -> dict:
    """Start every monitor over the ping log folder; returns the running queries by name."""
    ship_package(spark)

    def log() -> DataFrame:
        return ping_log_stream(spark, log_dir, max_files_per_trigger)

    def run(name: str, writer):
        writer = writer.option("checkpointLocation", f"{checkpoint_root}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER)
        return writer.start()

    city_rows = cities.cache()
    queries = {
        "crashes": run("crashes", live.first_crash_stream(log()).writeStream.foreachBatch(
            _per_batch(f"{out_dir}/crashes", lambda b: dispatch(b, city_rows)))),
        "windows": run("windows", live.sliding_speed_stream(log()).writeStream.format("parquet")
                       .option("path", f"{out_dir}/windows").outputMode("append")),
        "geofence": run("geofence", live.geofence_stream(log(), areas).writeStream.format("parquet")
                        .option("path", f"{out_dir}/geofence").outputMode("append")),
        "mileage": run("mileage", live.mileage_stream(log(), registry).writeStream.format("parquet")
                       .option("path", f"{out_dir}/mileage").outputMode("append")),
        "latest": run("latest", live.latest_state_stream(log()).writeStream.outputMode("update")
                      .foreachBatch(_per_batch(f"{out_dir}/latest"))),
    }
    return queries


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # a monitor that has produced nothing yet has no files
        return spark.createDataFrame([], schema)


def monitor_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alert lines written by the monitors so far: crash, geofence and mileage."""
    return alert_rows(
        crash=_read(spark, f"{out_dir}/crashes", "vin string, message string"),
        geofence=_read(spark, f"{out_dir}/geofence", "vin string, message string"),
        mileage=_read(spark, f"{out_dir}/mileage", "vin string, message string"),
    )


def vehicle_table(spark: SparkSession, out_dir: str, saved_state: DataFrame, user_marks: DataFrame) -> DataFrame:
    """One row per vehicle: merged position and the status of every writer, in event time.

    ``saved_state`` has the imported state columns; ``user_marks`` the select
    and deselect events (``vin, time, seq, status``) of the operator console.
    """
    updates = _read(spark, f"{out_dir}/latest",
                    "vin string, latitude double, longitude double, time double, sequence bigint, "
                    "obd_codes array<string>, source string, ingested_at timestamp")
    latest = latest_state(updates)
    merged = position_merge(saved_state, latest)
    crashes = _read(spark, f"{out_dir}/crashes", "vin string, time double, note string")
    windows = _read(spark, f"{out_dir}/windows", "vin string, window_end timestamp, speed double")
    folded = status_fold(
        merged.select("vin", "status", "note"),
        crashes.select("vin", "time", "note"),
        user_marks,
        windows.select("vin", epoch_seconds("window_end").alias("time"), "speed"),
    )
    pos = merged.select("vin", "latitude", "longitude", "time", "sequence", "obd_codes")
    return folded.join(pos, "vin", "left").select(*STATE_COLUMNS)
