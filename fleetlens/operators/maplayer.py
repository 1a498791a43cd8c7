"""Map display data: marker colour and size by status, and per-tick change collapsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ordering import PING_ORDER
from fleetlens.functions.timecols import truncate_to_second


def map_layer(state: DataFrame) -> DataFrame:
    """Colour and marker size of each vehicle from its exact status."""
    s = F.col("status")
    colour = (F.when(s.isNull() | (s == ""), F.lit("blue")).when(s == "CRASHED", F.lit("red"))
              .when(s == "SELECTED", F.lit("green")).otherwise(F.lit("yellow")))
    size = (F.when(s.isNull() | (s == ""), F.lit(6)).when(s == "CRASHED", F.lit(10))
            .when(s == "SELECTED", F.lit(6)).otherwise(F.lit(10)))
    return state.select("vin", "latitude", "longitude", "status", colour.alias("colour"), size.alias("size"))


def map_layer_delta(ping_log: DataFrame) -> DataFrame:
    """Last change per vehicle in each one-second refresh tick of arrival time."""
    last = F.max(F.struct("ingested_at", *PING_ORDER))
    agg = (ping_log.withColumn("tick", truncate_to_second("ingested_at"))
           .groupBy("vin", "tick").agg(last.alias("_l"), F.count(F.lit(1)).alias("changes")))
    return agg.select("vin", "tick", F.col("_l.latitude").alias("latitude"), F.col("_l.longitude").alias("longitude"),
                      F.col("_l.time").alias("time"), "changes")
