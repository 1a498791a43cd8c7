"""Where vehicles end their days, and how many each city gains, loses and holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ordering import PING_ORDER
from fleetlens.functions.timecols import event_ts, local_date


def last_fix_of_days(fixes: DataFrame) -> DataFrame:
    """``vin, day, latitude, longitude`` of each vehicle's last fix of every day on which it has one."""
    last = fixes.groupBy("vin", local_date(event_ts("time")).alias("day")).agg(F.max(F.struct(*PING_ORDER)).alias("_last"))
    return last.select("vin", "day", "_last.latitude", "_last.longitude")


def city_balance(nights: DataFrame) -> DataFrame:
    """``city, day, arrived, departed, held`` from rows of ``vin, day, city``, one for each vehicle and day seen.

    A vehicle stays in its city until a later day ends in another.  Days on which a city
    neither gains nor loses a vehicle have no row.
    """
    before = F.lag("city").over(Window.partitionBy("vin").orderBy("day"))
    moves = nights.withColumn("_from", before).where(F.col("_from").isNull() | (F.col("_from") != F.col("city")))
    ends = F.array(F.struct(F.col("city"), F.lit(1).alias("came")), F.struct(F.col("_from").alias("city"), F.lit(0).alias("came")))
    counted = (moves.select("day", F.inline(ends)).where("city is not null").groupBy("city", "day")
               .agg(F.sum("came").alias("arrived"), F.sum(1 - F.col("came")).alias("departed")))
    so_far = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("held", F.sum(F.col("arrived") - F.col("departed")).over(so_far))
