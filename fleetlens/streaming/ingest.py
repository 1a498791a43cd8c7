"""The ingest as a resumable stream: landed Alpha files and the Beta feed into the ping log.

One streaming query reads both sources, so a single checkpoint holds the
Alpha file progress and the Beta cursor.  Every micro-batch is written to its
own folder with overwrite, so a batch replayed after a failure replaces its
earlier partial output instead of adding to it.  Alpha readings repeated in
later files are dropped with streaming de-duplication state; Beta pings are
taken once by the cursor.  Late and out-of-order pings are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import event_ts
from fleetlens.session import ship_package
from fleetlens.sources import alpha
from fleetlens.streaming import beta_feed
from fleetlens.streaming.files import alpha_line_stream
from fleetlens.streaming.tail import RANGE_BYTES, added_lines

LOG_COLUMNS = ("vin", "latitude", "longitude", "time", "sequence", "obd_codes", "source", "ts")
CHECKPOINT_INTERVAL = "10 seconds"


def _parse_keyed(keyed: DataFrame) -> DataFrame:
    """Parse landed lines; ``record_key`` is ``file_name:line_no``."""
    cols = alpha.parse_alpha_lines(keyed.withColumnRenamed("_key", "line_id"), id_col="line_id")
    return cols.withColumnRenamed("line_id", "record_key")


def feed_stream(spark: SparkSession, alpha_dir: str, beta_options: dict[str, str],
                max_files_per_trigger: int = 100, fetch=beta_feed.http_fetch) -> DataFrame:
    """Both feeds as one stream of ``record_key, reason`` plus ping columns and source."""
    ship_package(spark)
    beta_feed.register(spark, fetch)
    a = _parse_keyed(alpha_line_stream(spark, alpha_dir, max_files_per_trigger).select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("_key"), "line"))
    a_ok = (a.where(F.col("reason").isNull())
            .dropDuplicates(["vin", "latitude", "longitude", "time"])
            .select("record_key", "reason", "vin", "latitude", "longitude", "time",
                    F.lit(0).cast("bigint").alias("sequence"), F.lit(None).cast("array<string>").alias("obd_codes"),
                    F.lit(alpha.ALPHA).alias("source")))
    a_bad = a.where(F.col("reason").isNotNull()).select(
        "record_key", "reason", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("vin", "string"), ("latitude", "double"), ("longitude", "double"), ("time", "double"),
            ("sequence", "bigint"), ("obd_codes", "array<string>"))], F.lit(alpha.ALPHA).alias("source"))
    b = (spark.readStream.format("beta_feed").options(**beta_options).load()
         .select(F.col("sequence").cast("string").alias("record_key"), F.lit(None).cast("string").alias("reason"),
                 "vin", "latitude", "longitude", "time", "sequence", "obd_codes", F.lit("beta").alias("source")))
    return a_ok.unionByName(a_bad).unionByName(b)


def write_batch(out_dir: str):
    """``foreachBatch`` writer: the batch's pings and rejects, each in a folder named by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(F.col("reason").isNull()).withColumn("ts", event_ts("time")).select(*LOG_COLUMNS)
             .write.mode("overwrite").parquet(f"{out_dir}/ping_log/batch={batch_id}"))
            (batch.where(F.col("reason").isNotNull()).select("source", "record_key", "reason")
             .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}"))
        finally:
            batch.unpersist()

    return write


def start_ingest(spark: SparkSession, alpha_dir: str, beta_options: dict[str, str], out_dir: str,
                 checkpoint_dir: str, available_now: bool = False, max_files_per_trigger: int = 100,
                 fetch=beta_feed.http_fetch):
    """Start the ingest stream; returns the ``StreamingQuery``.  ``fetch`` polls the Beta feed.

    With ``available_now`` the query processes what is available and stops;
    otherwise it runs with a trigger every ``CHECKPOINT_INTERVAL``.
    """
    stream = feed_stream(spark, alpha_dir, beta_options, max_files_per_trigger, fetch)
    writer = stream.writeStream.foreachBatch(write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    return writer.start()


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/ping_log").select(*LOG_COLUMNS)


def start_alpha_stream(spark: SparkSession, alpha_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = False, max_files_per_trigger: int = 100):
    """Stream landed Alpha files into typed pings and rejects (every valid line, repeats kept)."""
    ship_package(spark)
    lines = alpha_line_stream(spark, alpha_dir, max_files_per_trigger)
    parsed = _parse_keyed(lines.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("_key"), "line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(F.col("reason").isNull()).select(
                "record_key", "vin", "latitude", "longitude", "time", F.lit(0).cast("bigint").alias("sequence"),
                F.lit(None).cast("array<string>").alias("obd_codes"), F.lit(alpha.ALPHA).alias("source"))
             .write.mode("overwrite").parquet(f"{out_dir}/pings/batch={batch_id}"))
            (batch.where(F.col("reason").isNotNull()).select("record_key", "reason")
             .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    return writer.start()


TAILED = "file_name string, position long, vin string, latitude double, longitude double, time double"


def start_alpha_tail(spark: SparkSession, alpha_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = False,
                     range_bytes: int = RANGE_BYTES):
    """Stream the lines of growing Alpha files into ``pings`` and ``rejects``, each known by its file and position."""
    lines = added_lines(spark, alpha_dir, range_bytes)
    parsed = alpha.parse_alpha_lines(lines.select(F.struct("file_name", "position").alias("line_id"), "line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("line_id.*", "vin", "latitude", "longitude", "time", "reason").persist()
        try:
            batch.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{out_dir}/pings/batch={batch_id}")
            batch.where("reason is not null").select("file_name", "position", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    return writer.start()
