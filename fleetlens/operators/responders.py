"""The vehicles nearest to each crash at the moment it happened.

Between two pings a vehicle counts as being where the first one was: each ping is a stay,
from its own time until the next ping's.  A crash looks for stays that hold its time, in
the cells around it, and takes wider cells only while it has found too few near enough.
Stays are filed by time in slots about as wide as they are long, so an hour's parking and a
year's both take a few rows.  Every step is an equality join on cell and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M, haversine_m
from fleetlens.functions.ordering import EVENT_BUCKET_SECONDS, PING_ORDER, previous_in_order, time_bucket
from fleetlens.sources.tables import stored

SLOT_SECONDS, SLOT_GROWTH, SLOT_WIDTHS = 60.0, 8, 12
# Edges of the cells searched, in Earth radii: from about 400 m to half the cube around the Earth.
CELL_EDGES = tuple(2.0 / 8**n for n in range(5, -1, -1))
AXES = ("x", "y", "z")


def stays(fixes: DataFrame) -> DataFrame:
    """``vin, time, latitude, longitude, until`` for each fix that is a vehicle's last one for some time; the newest has no end."""
    bucketed = fixes.withColumn("_bucket", time_bucket("time", EVENT_BUCKET_SECONDS))
    left = previous_in_order(bucketed, ["vin"], "_bucket", PING_ORDER, ["time", "latitude", "longitude"])
    ended = left.where("prev_time < time").select("vin", "prev_time", "prev_latitude", "prev_longitude", F.col("time").alias("until"))
    last = fixes.groupBy("vin").agg(F.max(F.struct(*PING_ORDER)).alias("_last"))
    return last.select("vin", "_last.time", "_last.latitude", "_last.longitude", F.lit(float("inf")).alias("until")).union(ended)


def _width(level: Column) -> Column:
    return SLOT_SECONDS * F.pow(F.lit(float(SLOT_GROWTH)), level)


def _filed(spans: DataFrame) -> DataFrame:
    """Each stay once for every slot that it touches, of the width that suits its length."""
    length = (F.col("until") - F.col("time")) / SLOT_SECONDS
    level = F.ceil(F.log(float(SLOT_GROWTH), F.greatest(length, F.lit(1.0)))).cast("int")
    filed = spans.withColumn("level", F.least(level, F.lit(SLOT_WIDTHS - 1)))
    slots = F.sequence(F.floor(F.col("time") / _width(F.col("level"))), F.floor(F.col("until") / _width(F.col("level"))))
    return filed.withColumn("slot", F.explode(slots))


def _on_sphere(df: DataFrame) -> DataFrame:
    """Straight-line distances between these coordinates grow with the haversine distance, for any degrees."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def nearest_responders(crashes: DataFrame, fixes: DataFrame, k: int = 3) -> DataFrame:
    """``vin, crash_time, rank, responder, last_seen, distance_m``: the ``k`` vehicles nearest to each crash.

    ``crashes`` has one row ``vin, time, latitude, longitude`` for each crashed vehicle,
    ``fixes`` the distinct positioned pings.  A vehicle is where its last ping up to the
    crash was, however old, and is no candidate from its own crash on.  Ties go to the
    smaller VIN.  A crash without candidates has one row of nulls.
    """
    crashes = stored(crashes.select("vin", F.col("time").alias("crash_time"), "latitude", "longitude"), "crashes")
    end = (crashes.agg(F.max("crash_time")).first()[0] or 0.0) + 1.0
    own = crashes.select("vin", F.col("crash_time").alias("own_crash"))
    spans = stays(fixes).join(own, "vin", "left").withColumn("until", F.least("until", "own_crash", F.lit(end))).where("time < until")
    levels = F.explode(F.sequence(F.lit(0), F.lit(SLOT_WIDTHS - 1)))
    asked = _on_sphere(crashes).withColumn("level", levels).withColumn("slot", F.floor(F.col("crash_time") / _width(F.col("level"))))
    # Most stays end before the next crash anywhere and go here.
    spans = _filed(spans).join(asked.select("level", "slot").distinct(), ["level", "slot"], "left_semi")
    spans = stored(_on_sphere(spans).select(
        "level", "slot", F.col("vin").alias("responder"), F.col("time").alias("last_seen"), "until",
        F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"), *AXES), "stays_at_crashes")

    found, nearest = None, Window.partitionBy("vin").orderBy("distance_m", "responder")
    for edge in CELL_EDGES:
        cell = {a: F.floor((F.col(a) + 1) / edge) for a in AXES}
        around = asked
        for a in AXES:
            around = around.withColumn(f"cell_{a}", F.explode(F.sequence(cell[a] - 1, cell[a] + 1)))
        held = spans.withColumns({f"cell_{a}": cell[a] for a in AXES}).drop(*AXES)
        met = around.drop(*AXES).join(held, ["level", "slot", *[f"cell_{a}" for a in AXES]]).where("last_seen <= crash_time and crash_time < until")
        best = (met.withColumn("distance_m", haversine_m("latitude", "longitude", "_latitude", "_longitude"))
                .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
                .select("vin", "crash_time", "rank", "responder", "last_seen", "distance_m"))
        if edge != CELL_EDGES[-1]:
            # Whatever lies outside the cells around a crash is at least one edge away.
            near = 2 * F.sin(F.col("distance_m") / (2 * EARTH_RADIUS_M)) < edge * (1 - 1e-9)
            best = stored(best, "responders")
            enough = best.where(near & (F.col("rank") == k)).select("vin")
            best, asked = best.join(enough, "vin", "left_semi"), stored(asked.join(enough, "vin", "left_anti"), "crashes_left")
        found = best if found is None else found.union(best)
        if asked.isEmpty():
            break
    return crashes.select("vin", "crash_time").join(found.drop("crash_time"), "vin", "left")
