"""Trips: each vehicle's pings cut wherever it was silent for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ordering import EVENT_BUCKET_SECONDS, PING_ORDER, time_bucket

# Silence that ends a trip, in seconds.
TRIP_GAP_SECONDS = 300.0


def trips(legs: DataFrame, gap_seconds: float = TRIP_GAP_SECONDS, bucket_seconds: float = EVENT_BUCKET_SECONDS) -> DataFrame:
    """One row per trip: its first and last time and place, its pings and the metres between them.

    ``legs`` come from ``motion.leg_distances``.  A ping more than ``gap_seconds`` after
    the one before begins a trip.  Pings are first combined into pieces of trips within a
    slice of time, then the few pieces of each vehicle are put together, so a VIN with
    very many pings is spread over tasks.
    """
    starts = F.col("prev_time").isNull() | (F.col("time") - F.col("prev_time") > gap_seconds)
    within = Window.partitionBy("vin", "_slice").orderBy(*PING_ORDER)
    rows = (legs.withColumn("_slice", time_bucket("time", bucket_seconds)).withColumn("_starts", starts)
            .withColumn("_piece", F.count_if("_starts").over(within)))
    ping = F.struct(*PING_ORDER)
    pieces = rows.groupBy("vin", "_slice", "_piece").agg(
        F.min(ping).alias("first"), F.max(ping).alias("last"), F.count("*").alias("pings"), F.count_if("_starts").alias("_starts"),
        F.sum(F.when(~F.col("_starts"), F.col("metres")).otherwise(0.0)).alias("metres"))
    so_far = Window.partitionBy("vin").orderBy("_slice", "_piece")
    whole = pieces.withColumn("_trip", F.sum("_starts").over(so_far)).groupBy("vin", "_trip").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pings").alias("pings"), F.sum("metres").alias("metres"))
    return whole.select(
        "vin", F.col("first.time").alias("start_time"), F.col("last.time").alias("end_time"), "pings", "metres",
        F.col("first.latitude").alias("from_latitude"), F.col("first.longitude").alias("from_longitude"),
        F.col("last.latitude").alias("to_latitude"), F.col("last.longitude").alias("to_longitude"))
