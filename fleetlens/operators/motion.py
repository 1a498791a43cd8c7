"""Motion: leg distances, windowed speed, daily mileage and the mileage limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_m
from fleetlens.functions.ordering import EVENT_BUCKET_SECONDS, PING_ORDER, previous_in_order, time_bucket
from fleetlens.functions.timecols import event_ts, local_date

WINDOW_SECONDS = 240
SLIDE_SECONDS = 15
# Daily distance that triggers the premium-vehicle alert, in metres.
MILEAGE_LIMIT_M = 20_000.0


def leg_distances(fixes: DataFrame, bucket_seconds: float = EVENT_BUCKET_SECONDS) -> DataFrame:
    """Haversine metres from each vehicle's previous fix, in event order.

    ``fixes`` are positioned pings; equal ones count once.  The first fix of a
    vehicle has null ``prev_time`` and ``metres``.
    """
    b = fixes.select("vin", *PING_ORDER, time_bucket("time", bucket_seconds).alias("_b"))
    prev = previous_in_order(b, ["vin"], "_b", PING_ORDER, ["time", "latitude", "longitude"], once=True)
    return prev.select(
        "vin", "time", "sequence", "latitude", "longitude", "prev_time",
        haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude").alias("metres"),
    )


def _speed_columns(agg: DataFrame) -> DataFrame:
    dist = haversine_m("_fla", "_flo", "_lla", "_llo")
    seconds = F.col("_lt") - F.col("_ft")
    return agg.select(
        "vin", "span", "window_start", "window_end", "pings",
        dist.alias("distance_m"),
        seconds.alias("seconds"),
        F.when(seconds != 0, dist / seconds).alias("speed"),
    )


def window_speed(fixes: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS, spans: bool = False) -> DataFrame:
    """Speed per vehicle and sliding window: displacement of first to last fix over the time between.

    ``fixes`` may repeat: equal ones count once.  They are dealt by vehicle and
    hour and combined there into panes, one for each slide.  Only then is a pane
    copied into the windows that hold it, so the copies, many for each fix, are
    combined by the task that makes them.  With ``spans`` the result keeps
    ``span``, the number of that hour.
    """
    panes = _panes(fixes.withColumn("_from", _pane(slide_s) + 1), window_s, slide_s)
    speeds = _windowed(panes.withColumn("_before", F.lit(None).cast("long")), window_s, slide_s)
    return speeds if spans else speeds.drop("span")


def window_speed_counted(
    fixes_with_watermark: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS, spans: bool = False
) -> DataFrame:
    """Window speed where a fix counts in a window only if the window ended after its arrival watermark.

    This is the result a streaming query with an event-time watermark reaches
    once every window has closed: a late fix still updates windows that are
    open and is dropped from the rest.  ``watermark`` is null before there is
    any.  Of a fix that repeats, the copy with the least watermark counts.

    Fixes of one pane that begin to count in different windows are counted as
    a prefix in that order, so each row carries the running combination of its
    prefix and is copied only into the windows where it is the last counted row.
    """
    panes = _panes(fixes_with_watermark.withColumn("_from", F.greatest(_pane(slide_s) + 1, open_end("watermark", slide_s))), window_s, slide_s)
    speeds = _windowed(counted_prefixes(panes), window_s, slide_s)
    return speeds if spans else speeds.drop("span")


def open_end(watermark: str | Column, slide_s: int) -> Column:
    """The number of the first window end after a watermark in epoch seconds."""
    # Windows end at whole seconds: one ends after the watermark if it does after its whole part.
    return F.floor(F.floor(watermark) / slide_s) + 1


def counted_prefixes(panes: DataFrame) -> DataFrame:
    """The running combination of a pane's rows in the order in which they begin to count, each up to the end ``_before``."""
    w = Window.partitionBy("vin", "_span", "_pane").orderBy("_from")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panes.select(
        "vin", "_span", "_pane", "_from",
        F.sum("_n").over(run).alias("_n"),
        F.min("_first").over(run).alias("_first"),
        F.max("_last").over(run).alias("_last"),
        F.lead("_from").over(w).alias("_before"),
    )


# Window ends that one task puts together for a vehicle: an hour of slides of 15 s.
SPAN_SLIDES = 240
# Tasks for each partition of the session's shuffles: a task holds all its windows at once, several for each fix it reads.
TASKS_PER_PARTITION = 4


def _pane(slide_s: int) -> Column:
    """The number of slides from 1970 to a fix; window ends are numbered alike."""
    return F.floor(F.unix_micros(event_ts("time")) / (slide_s * 1_000_000))


def _panes(fixes: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """Number, first and last of a vehicle's fixes in each pane that count from the window end ``_from`` on.

    A pane is found in each span of window ends that its windows reach, and so
    are all copies of a fix: they meet there without an exchange of their own.
    Several times as many tasks as the session's shuffles have share the rows; they
    are not merged by size, since every row grows into several windows there.
    """
    last = _pane(slide_s) + window_s // slide_s
    rows = (fixes.where(F.col("_from") <= last)
            .select("vin", *PING_ORDER, "_from",
                    F.explode(F.sequence(F.floor(F.col("_from") / SPAN_SLIDES), F.floor(last / SPAN_SLIDES))).alias("_span")))
    tasks = TASKS_PER_PARTITION * int(fixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = rows.repartition(tasks, "vin", "_span").groupBy("vin", "_span", *PING_ORDER).agg(F.min("_from").alias("_from"))
    return (once.groupBy("vin", "_span", _pane(slide_s).alias("_pane"), "_from")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*PING_ORDER)).alias("_first"), F.max(F.struct(*PING_ORDER)).alias("_last")))


def _windowed(panes: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """Speed of the windows that panes are in."""
    return _speed_columns(window_edges(panes, window_s, slide_s).select(
        "vin", F.col("_span").alias("span"), F.timestamp_seconds(F.col("_w") * slide_s - window_s).alias("window_start"),
        F.timestamp_seconds(F.col("_w") * slide_s).alias("window_end"),
        "pings", "_ft", "_fla", "_flo", "_lt", "_lla", "_llo"))


def window_edges(panes: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """Copy each pane into its windows and combine them per vehicle and window end ``_w``.

    A row is used in the windows from the end ``_from`` on and before the end
    ``_before`` (null: all that hold the pane), so a pane is in a window once.
    """
    begin = F.greatest("_from", F.col("_span") * SPAN_SLIDES)
    end = F.least(F.col("_pane") + window_s // slide_s, F.col("_before") - 1, (F.col("_span") + 1) * SPAN_SLIDES - 1)
    rows = panes.select(
        "vin", "_span", "_pane", "_n", begin.alias("_begin"), end.alias("_end"),
        *[F.col(f"{fix}.{c}").alias(f"{fix}_{c}") for fix in ("_first", "_last") for c in ("time", "latitude", "longitude")],
    ).where("_begin <= _end")
    copies = rows.withColumn("_w", F.explode(F.sequence("_begin", "_end")))
    return copies.groupBy("vin", "_span", "_w").agg(
        F.sum("_n").alias("pings"),
        F.min("_first_time").alias("_ft"), F.min_by("_first_latitude", "_pane").alias("_fla"),
        F.min_by("_first_longitude", "_pane").alias("_flo"),
        F.max("_last_time").alias("_lt"), F.max_by("_last_latitude", "_pane").alias("_lla"),
        F.max_by("_last_longitude", "_pane").alias("_llo"),
    )


def daily_mileage(legs: DataFrame) -> DataFrame:
    """Metres and legs per vehicle and fleet-local calendar day of the leg's later fix."""
    return (legs.where(F.col("metres").isNotNull())
            .withColumn("day", local_date(event_ts("time")))
            .groupBy("vin", "day")
            .agg(F.sum("metres").alias("metres"), F.count(F.lit(1)).alias("legs")))


def mileage_limit_alerts(legs: DataFrame, limit_m: float = MILEAGE_LIMIT_M) -> DataFrame:
    """First fix per vehicle and day at which the running daily distance reaches the limit."""
    days = legs.where(F.col("metres").isNotNull()).withColumn("day", local_date(event_ts("time")))
    w = (Window.partitionBy("vin", "day").orderBy(*PING_ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = days.withColumn("_run", F.sum("metres").over(w)).where(F.col("_run") >= limit_m)
    first = running.groupBy("vin", "day").agg(F.min(F.struct(*PING_ORDER, "_run")).alias("_a"))
    return first.select(
        "vin", "day",
        F.col("_a.time").alias("time"),
        F.col("_a._run").alias("metres"),
        F.concat(F.lit("MILEAGE LIMIT REACHED: "), F.col("vin"), F.lit(" ON "), F.col("day").cast("string"))
        .alias("message"),
    )
