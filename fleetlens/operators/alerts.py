"""The alert log: one formatted line per crash, maintenance, geofence or mileage alert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alert_rows(**sources: DataFrame) -> DataFrame:
    """Union of ``(kind, vin, message)`` from each source, repeats kept, null messages left out."""
    parts = [df.where(F.col("message").isNotNull()).select(F.lit(kind).alias("kind"), "vin", "message")
             for kind, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
