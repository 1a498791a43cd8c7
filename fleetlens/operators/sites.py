"""Visits to sites of any number and size, from a yard to a continent.

Each site lies on a grid whose cells are at least as wide as itself, so it touches four cells
at most.  Sites of similar width share a grid as long as its cells hold few of them.  Points look
sites up from the finest grid to the coarsest, and one that has found a site smaller than all on the
coarser grids asks no further, however many large sites lie on top of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ordering import EVENT_BUCKET_SECONDS, PING_ORDER, time_bucket
from fleetlens.sources.tables import stored

# Sites in an occupied cell of a grid, on average, at most; sites of one width always share a grid.
CELL_SITES = 8


def _cell(degrees: str, level: int) -> Column:
    return F.floor(F.col(degrees) / 2.0**level)


def _grids(sites: DataFrame, cell_sites: float) -> list[tuple[int, int, float]]:
    """The least and greatest ``level`` and the least ``size`` of the sites of each grid, finest first; its cells have the width of the greatest."""
    found = sites.groupBy("level").agg(F.count("*").alias("sites"), F.min("size").alias("size")).orderBy("level").collect()  # as many as there are powers of two
    if not found:
        return []
    corners = [F.approx_count_distinct(F.struct(_cell("min_latitude", r.level), _cell("min_longitude", r.level))) for r in found]
    grids, held = [], 0
    for r, occupied in zip(found, sites.agg(*corners).first(), strict=True):
        held += r.sites
        if grids and held <= cell_sites * occupied:
            least, _, size = grids.pop()
            grids.append((least, r.level, min(size, r.size)))
        else:
            grids.append((r.level, r.level, r.size))
            held = r.sites
    return grids


def smallest_sites(points: DataFrame, sites: DataFrame, cell_sites: float = CELL_SITES) -> DataFrame:
    """``latitude, longitude, site_id`` of each distinct point that lies in a site.

    ``sites`` has ``site_id``, ``size`` and four bounds, all strict.  Of several the one of
    least ``size`` counts, then that of the least id.
    """
    width = F.greatest(F.col("max_latitude") - F.col("min_latitude"), F.col("max_longitude") - F.col("min_longitude"))
    # Bounds are rounded, so sites of one size differ a little in width.
    sites = sites.where(width > 0).withColumn("level", F.ceil(F.log2(width) - 1e-6).cast("int"))
    inside = ((F.col("min_latitude") < F.col("latitude")) & (F.col("latitude") < F.col("max_latitude"))
              & (F.col("min_longitude") < F.col("longitude")) & (F.col("longitude") < F.col("max_longitude")))
    site = F.struct("size", "site_id")
    rest = points.select("latitude", "longitude").distinct().withColumn("site", F.lit(None).cast(sites.select(site.alias("site")).schema["site"].dataType))
    found, grids = rest.limit(0), _grids(sites, cell_sites)
    for i, (least, level, _) in enumerate(grids):
        held = (sites.where(F.col("level").between(least, level))
                .withColumn("row", F.explode(F.sequence(_cell("min_latitude", level), _cell("max_latitude", level))))
                .withColumn("column", F.explode(F.sequence(_cell("min_longitude", level), _cell("max_longitude", level)))))
        asked = rest.withColumn("row", _cell("latitude", level)).withColumn("column", _cell("longitude", level))
        same = (asked["row"] == held["row"]) & (asked["column"] == held["column"])
        smallest = F.min(F.least("site", F.when(F.col("level").isNotNull(), site)))
        rest = stored(asked.join(held, same & inside, "left").groupBy("latitude", "longitude").agg(smallest.alias("site")), "sites_found")
        larger = [size for *_, size in grids[i + 1:]]
        settled = F.coalesce(F.col("site.size") < min(larger), F.lit(False)) if larger else F.col("site").isNotNull()
        found, rest = found.unionByName(rest.where(settled)), rest.where(~settled)
    return found.select("latitude", "longitude", "site.site_id")


def site_visits(fixes: DataFrame, sites: DataFrame, bucket_seconds: float = EVENT_BUCKET_SECONDS) -> DataFrame:
    """``vin, site_id, start_time, end_time, pings`` of each run of a vehicle's fixes in the same site.

    Runs are found in slices of time; only the first and last of a slice can go on in the
    next, and are joined per vehicle.
    """
    placed = (fixes.join(smallest_sites(fixes, sites), ["latitude", "longitude"], "left")
              .withColumn("slice", time_bucket("time", bucket_seconds)))
    order = Window.partitionBy("vin", "slice").orderBy(*PING_ORDER)
    begins = (F.row_number().over(order) == 1) | ~F.lag("site_id").over(order).eqNullSafe(F.col("site_id"))
    runs = (placed.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
            .groupBy("vin", "slice", "run").agg(F.first("site_id").alias("site_id"), F.min("time").alias("start_time"), F.max("time").alias("end_time"),
                                                F.count("*").alias("pings"))
            .withColumn("last", F.max("run").over(Window.partitionBy("vin", "slice"))))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last"))
    along = Window.partitionBy("vin").orderBy("slice", "run")
    goes_on = (F.lag("slice").over(along) != F.col("slice")) & F.lag("site_id").over(along).eqNullSafe(F.col("site_id"))
    joined = (runs.where(at_edge).withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("visit", F.sum("begins").over(along))
              .groupBy("vin", "visit").agg(F.first("site_id").alias("site_id"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                                           F.sum("pings").alias("pings")))
    columns = ["vin", "site_id", "start_time", "end_time", "pings"]
    return runs.where(~at_edge).select(*columns).unionByName(joined.select(*columns)).where("site_id is not null")
