"""Ping-level operators: event time, de-duplication, arrival watermarks, grid cells, export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ordering import BUCKETS_PER_TASK, arrival_bucket, prior_max
from fleetlens.functions.timecols import event_ts
from fleetlens.sources.tables import stored

FIX_COLUMNS = ("vin", "time", "sequence", "latitude", "longitude")
PING_FIELDS = ("vin", "latitude", "longitude", "time", "sequence", "obd_codes")

# Allowed event-time disorder before a ping counts as late, in seconds.
ALLOWED_LATENESS_S = 20.0
# The arrival watermark is a running maximum over the whole log; it is taken
# per slice of this many seconds of arrival time, so each task holds a few
# seconds of the fleet's arrivals and the slice summary stays small.
WATERMARK_SLICE_SECONDS = 5
# Pings nearer to the watermark than this are compared with its exact value, the rest with its whole steps.
WHOLE_STEP_SECONDS = 15
# Slices of arrival time that are sent to every task; at 15 s these are half a year.
MOST_BROADCAST_SLICES = 1_000_000


def with_event_time(pings: DataFrame, time_col: str = "time", ts_col: str = "ts") -> DataFrame:
    """Add the event TIMESTAMP taken from the ping's own epoch-seconds field."""
    return pings.withColumn(ts_col, event_ts(time_col))


def positioned(ping_log: DataFrame) -> DataFrame:
    """Pings with both coordinates, repeats included."""
    return ping_log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def distinct_fixes(ping_log: DataFrame) -> DataFrame:
    """Positioned pings once each: non-null coordinates, one row per distinct fix.

    Resent and twice-appended copies collapse here; two fixes with the same time
    but different places stay separate.  The shuffle hashes all five columns,
    so a VIN with many rows is spread over all tasks.
    """
    return positioned(ping_log).select(*FIX_COLUMNS).distinct()


def grid_cells(pings: DataFrame, size: float = 1.0) -> DataFrame:
    """Square map cell of each ping: ``floor(coordinate / size)``; null coordinates give null."""
    return pings.select(
        "vin", "time", "latitude", "longitude",
        F.floor(F.col("latitude") / float(size)).alias("cell_lat"),
        F.floor(F.col("longitude") / float(size)).alias("cell_lon"),
    )


def ping_json(pings: DataFrame) -> DataFrame:
    """``(vin, json)`` with the ping's fields; null fields are left out, ``[]`` kept."""
    return pings.select("vin", F.to_json(F.struct(*PING_FIELDS)).alias("json"))


def resent_ping_groups(ping_log: DataFrame) -> DataFrame:
    """One row per distinct ping, ignoring arrival time, with first arrival and copy count."""
    keys = ["vin", "latitude", "longitude", "time", "sequence", "obd_codes", "source"]
    return ping_log.groupBy(*keys).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def _latest_seen(ping_log: DataFrame, bucket_seconds: float) -> DataFrame:
    """``ingested_at, _seen``: the greatest event time that arrived before each instant of arrival."""
    arrivals = stored(ping_log.groupBy("ingested_at").agg(F.max("time").alias("_top")), "arrivals").select(
        "*", F.unix_micros("ingested_at").alias("_arr"), arrival_bucket("ingested_at", bucket_seconds).alias("_bucket"))
    seen = prior_max(arrivals, keys=[], bucket="_bucket", order=["_arr"], value=F.col("_top"), name="_seen")
    return seen.select("ingested_at", "_seen")


def arrival_watermarks(
    ping_log: DataFrame,
    lateness_s: float = ALLOWED_LATENESS_S,
    bucket_seconds: float = WATERMARK_SLICE_SECONDS,
) -> DataFrame:
    """Mark each ping with the event-time watermark in force when it arrived.

    The watermark is the greatest event time among pings that arrived strictly
    earlier, minus the allowed lateness; a ping is on time when there is no
    watermark yet or its time is at or above it.  The log is first reduced to
    one row per arrival instant, so a backfill that arrives all at once stays
    spread; the running maximum over those is taken per slice of arrival time
    and completed from the slices' maxima.
    """
    seen = _latest_seen(ping_log, bucket_seconds)
    wm = F.col("_seen") - float(lateness_s)
    return ping_log.join(seen, "ingested_at", "left").select(
        *ping_log.columns,
        wm.alias("watermark"),
        (wm.isNull() | (F.col("time") >= wm)).alias("on_time"),
    )


def whole_watermarks(ping_log: DataFrame, step_s: int, lateness_s: float = ALLOWED_LATENESS_S) -> DataFrame:
    """Add ``watermark``: the one of ``arrival_watermarks``, rounded down to a multiple of ``step_s``.

    The rounded watermark rises once per step at most, so its history grows with the time that
    the log spans and not with the fleet.  It is kept as one row per slice of arrival time: the
    watermark before the slice, and the arrivals in it that raise it.  The log itself stays where it is.
    """
    slice_ = arrival_bucket("ingested_at", step_s).alias("_slice")
    step = F.floor((F.col("time") - float(lateness_s)) / step_s)
    raises = ping_log.groupBy(slice_, step.alias("_step")).agg(F.min("ingested_at").alias("_since"))
    slices = raises.groupBy("_slice").agg(F.max("_step").alias("_top"), F.collect_list(F.struct("_since", "_step")).alias("_raises"))
    slices = stored(slices, "slices").withColumn("_bucket", F.floor(F.col("_slice") / BUCKETS_PER_TASK))
    before = prior_max(slices, keys=[], bucket="_bucket", order=["_slice"], value=F.col("_top"), name="_before")
    history = stored(before.select("_slice", "_before", F.filter(
        "_raises", lambda r: F.col("_before").isNull() | (r["_step"] > F.col("_before"))).alias("_raises")), "watermarks")
    if history.count() <= MOST_BROADCAST_SLICES:
        history = F.broadcast(history)
    raised = F.array_max(F.transform(F.filter("_raises", lambda r: r["_since"] < F.col("ingested_at")), lambda r: r["_step"]))
    return ping_log.withColumn("_slice", slice_).join(history, "_slice", "left").select(
        *ping_log.columns, (F.greatest("_before", raised) * float(step_s)).alias("watermark"))


def on_time_pings(ping_log: DataFrame, lateness_s: float = ALLOWED_LATENESS_S) -> DataFrame:
    """The pings that ``arrival_watermarks`` marks as on time.

    The whole steps of the watermark decide for nearly all of them.  Only those
    within ``WHOLE_STEP_SECONDS`` of it are compared with its exact value.
    """
    marked = whole_watermarks(ping_log, WHOLE_STEP_SECONDS, lateness_s)
    above = F.col("time") - F.col("watermark")
    sure = marked.where(F.col("watermark").isNull() | (above >= WHOLE_STEP_SECONDS))
    close = marked.where((above >= 0) & (above < WHOLE_STEP_SECONDS)).join(_latest_seen(ping_log, WATERMARK_SLICE_SECONDS), "ingested_at")
    return sure.select(*ping_log.columns).unionByName(
        close.where(F.col("time") >= F.col("_seen") - float(lateness_s)).select(*ping_log.columns))


def crash_pings(ping_log: DataFrame, code: str = "B0001") -> DataFrame:
    """Pings whose diagnostic codes include ``code`` (B0001: airbag deployed).

    Null or empty code lists never match, so Alpha pings never do.
    """
    return ping_log.where(F.coalesce(F.array_contains("obd_codes", code), F.lit(False)))
