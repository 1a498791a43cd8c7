"""Spatial joins: nearest city and containing geofence.

* Nearest city is a 1-nearest-neighbour search.  Against a small city table it runs map-side in Arrow batches with vectorised numpy, so no ping
  is shuffled and no pair of rows is materialised.  Each ping is compared
  with the cities of its 3 x 3 grid-cell block and the answer is kept only
  when it is closer than a proven lower bound for every city outside the
  block; the remaining pings (far from any city, near a pole or the
  antimeridian, out-of-range coordinates) are compared with every city.  (The same search written with
  Spark's higher-order array functions is evaluated row by row, outside code
  generation, and measured about a hundred times slower.)
* A geofence lookup registers each rectangle in every grid cell it overlaps,
  so a ping is tested only against the rectangles of its own cell; 
  adaptive execution broadcasts the cell index when its measured size allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M
from fleetlens.operators.gazetteer import nearest_place

# Largest city table shipped to the tasks for the nearest-city search; larger ones are joined.
MAX_CITIES = 50_000
AREA_CELL_DEGREES = 1.0
# Grid cell edge for the nearest-city candidate search, in degrees.
NEAREST_CELL_DEGREES = 2.0
# Distance-matrix cells evaluated at once per task (bounds task memory).
MATRIX_CELLS = 2_000_000


def nearest_city(
    pings: DataFrame,
    cities: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    cell_degrees: float = NEAREST_CELL_DEGREES,
    max_shipped: int = MAX_CITIES,
) -> DataFrame:
    """Add ``city`` and ``distance_m``: the city at the least haversine distance.

    Ties go to the smallest name; null coordinates or an empty city table give
    nulls.  ``cities`` has ``name, latitude, longitude``, one row per name, and
    any size: beyond ``max_shipped`` rows it is joined instead of shipped.
    """
    rows = cities.select("name", "latitude", "longitude").limit(max_shipped + 1).collect()
    if len(rows) > max_shipped:
        places = cities.select(F.lit(0).cast("long").alias("place_id"), "name", "latitude", "longitude")
        return nearest_place(pings, places, lat_col, lon_col).drop("place_id")
    rows = sorted(rows, key=lambda r: r["name"])
    names = np.array([r["name"] for r in rows], dtype=object)
    c_lat = np.array([r["latitude"] for r in rows], dtype="float64")
    c_lon = np.array([r["longitude"] for r in rows], dtype="float64")
    radius, g = EARTH_RADIUS_M, float(cell_degrees)
    # Cities registered in the 3 x 3 cells around their own, for the grid search;
    # usable only when every city has in-range coordinates.
    blocks: dict[tuple[int, int], np.ndarray] = {}
    if len(rows) and np.all(np.abs(c_lat) <= 90) and np.all(np.abs(c_lon) <= 180):
        cells: dict[tuple[int, int], list[int]] = {}
        for i, (la, lo) in enumerate(zip(np.floor(c_lat / g).astype(int), np.floor(c_lon / g).astype(int),
                                         strict=True)):
            for di in (-1, 0, 1):
                for dj in (-1, 0, 1):
                    cells.setdefault((la + di, lo + dj), []).append(i)
        blocks = {k: np.array(sorted(v)) for k, v in cells.items()}

    def nearest_of(lat: np.ndarray, lon: np.ndarray, idx: np.ndarray):
        """Position in ``idx`` of the nearest city and its haversine distance for each point.

        Same formula as ``geo.haversine_m``.  ``idx`` is ascending, so ``argmin``
        (first minimum) gives the smallest name on equal distances.
        """
        la2, lo2 = c_lat[idx], c_lon[idx]
        phi1 = np.radians(lat)[:, None]
        phi2 = np.radians(la2)[None, :]
        dphi = np.radians(la2[None, :] - lat[:, None])
        dlmb = np.radians(lo2[None, :] - lon[:, None])
        a = np.sin(dphi / 2) ** 2 + np.cos(phi1) * np.cos(phi2) * np.sin(dlmb / 2) ** 2
        a = np.minimum(a, 1.0)
        d = 2 * radius * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a))
        k = np.argmin(d, axis=1)
        return idx[k], d[np.arange(len(k)), k]

    def outside_bound(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """Least distance from each point to any city outside its 3 x 3 cell block (0 if unknown).

        A city outside the block is at least one cell away in latitude (great
        circle >= R * dlat) or in longitude, where a >= cos(phi1) cos(phi2) sin^2(g/2)
        with cos(phi2) bounded below over the band within one cell of phi1.
        """
        g_rad = np.radians(g)
        cmin = np.minimum(np.cos(np.radians(lat - g)), np.cos(np.radians(lat + g)))
        a_lb = np.clip(np.cos(np.radians(lat)) * cmin * np.sin(g_rad / 2) ** 2, 0.0, 1.0)
        bound = np.minimum(radius * g_rad, 2 * radius * np.arcsin(np.sqrt(a_lb)))
        provable = (np.abs(lat) + g < 90.0) & (np.abs(lon) <= 180.0 - 2 * g)
        return np.where(provable, bound * (1.0 - 1e-9), 0.0)

    all_idx = np.arange(len(rows))
    step = max(1, MATRIX_CELLS // max(1, len(rows)))

    def search_points(la: np.ndarray, lo: np.ndarray):
        best = np.full(len(la), -1)
        dist = np.full(len(la), np.nan)
        todo = np.ones(len(la), dtype=bool)
        if blocks:
            cell_la, cell_lo = np.floor(la / g).astype(np.int64), np.floor(lo / g).astype(np.int64)
            keys = np.stack([cell_la, cell_lo], axis=1)
            uniq, inverse = np.unique(keys, axis=0, return_inverse=True)
            bound = outside_bound(la, lo)
            for u, (ci, cj) in enumerate(uniq):
                cand = blocks.get((int(ci), int(cj)))
                if cand is None:
                    continue
                pos = np.flatnonzero(inverse.ravel() == u)
                i, d = nearest_of(la[pos], lo[pos], cand)
                ok = d < bound[pos]
                best[pos[ok]], dist[pos[ok]], todo[pos[ok]] = i[ok], d[ok], False
        rest = np.flatnonzero(todo)
        for s in range(0, len(rest), step):
            part = rest[s:s + step]
            best[part], dist[part] = nearest_of(la[part], lo[part], all_idx)
        return best, dist

    @F.pandas_udf("city string, distance_m double")
    def search(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        city = np.full(len(lat), None, dtype=object)
        dist = np.full(len(lat), np.nan)
        ok = (lat.notna() & lon.notna()).to_numpy()
        if len(names) and ok.any():
            pos = np.flatnonzero(ok)
            i, d = search_points(lat.to_numpy(dtype="float64")[pos], lon.to_numpy(dtype="float64")[pos])
            city[pos], dist[pos] = names[i], d
        return pd.DataFrame({"city": city, "distance_m": pd.Series(dist).where(ok, None)})

    found = search(F.col(lat_col), F.col(lon_col))
    return pings.select(*pings.columns, found["city"].alias("city"), found["distance_m"].alias("distance_m"))


def _area_index(areas: DataFrame, g: float) -> DataFrame:
    a = areas.select(
        F.struct("name", "min_latitude", "max_latitude", "min_longitude", "max_longitude").alias("_a"),
        F.explode(F.sequence(F.floor(F.col("min_latitude") / g), F.floor(F.col("max_latitude") / g))).alias("_ga"),
        F.floor(F.col("min_longitude") / g).alias("_lo0"),
        F.floor(F.col("max_longitude") / g).alias("_lo1"),
    ).select("_a", "_ga", F.explode(F.sequence("_lo0", "_lo1")).alias("_go"))
    return a.groupBy("_ga", "_go").agg(F.collect_list("_a").alias("_areas"))


def area_lookup(
    pings: DataFrame,
    areas: DataFrame,
    cell_degrees: float = AREA_CELL_DEGREES,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Add ``area``: the rectangle strictly containing the point, smallest name on overlap.

    All four bounds are strict, so a point on an edge is in no area.  ``areas``
    must be well-formed rectangles (see ``sources.areas.valid_areas``).
    """
    g = float(cell_degrees)
    idx = _area_index(areas, g)
    lat, lon = F.col(lat_col), F.col(lon_col)
    joined = (pings.withColumn("_ga", F.floor(lat / g)).withColumn("_go", F.floor(lon / g))
              .join(idx, ["_ga", "_go"], "left"))
    inside = F.filter(F.col("_areas"), lambda a: (a["min_latitude"] < lat) & (lat < a["max_latitude"])
                      & (a["min_longitude"] < lon) & (lon < a["max_longitude"]))
    return joined.select(*pings.columns, F.array_min(F.transform(inside, lambda a: a["name"])).alias("area"))
