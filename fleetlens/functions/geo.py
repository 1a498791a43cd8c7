"""Great-circle distance and coordinate conversion as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in metres used by every distance in the fleet jobs.
EARTH_RADIUS_M = 6_371_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), capped at 1 so rounding never
    yields the square root of a negative number; d = 2R · atan2(√a, √(1 − a)).
    Null if any coordinate is null (the cap is a CASE, not ``least``, which
    would skip the null).
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def with_dms_degrees(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: decimal degrees of a "d m s" text field, or null when it is not three numbers.

    value = sign * (|d| + m/60 + s/3600); the sign is taken from the text, so
    "-0 30 0" is -0.5.  Seconds of 60 are accepted as written.
    """
    from fleetlens.functions.text import decimal_or_null, finite_or_null, strip_ws

    t, p = f"_{out_col}_t", f"_{out_col}_p"
    d, m, s = (f"_{out_col}_{x}" for x in "dms")
    staged = (df.withColumn(t, strip_ws(F.col(text_col)))
              .withColumn(p, F.split(F.col(t), r"\s+"))
              .withColumn(d, finite_or_null(decimal_or_null(F.get(F.col(p), 0))))
              .withColumn(m, finite_or_null(decimal_or_null(F.get(F.col(p), 1))))
              .withColumn(s, finite_or_null(decimal_or_null(F.get(F.col(p), 2)))))
    sign = F.when(F.col(t).startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    value = sign * (F.abs(F.col(d)) + F.col(m) / 60.0 + F.col(s) / 3600.0)
    ok = (F.size(F.col(p)) == 3) & F.col(d).isNotNull() & F.col(m).isNotNull() & F.col(s).isNotNull()
    return staged.withColumn(out_col, F.when(ok, value)).drop(t, p, d, m, s)
