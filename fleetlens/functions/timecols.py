"""Event time from the pings' own epoch-seconds field, and calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Mileage days reset at midnight in this zone, daylight saving included.
FLEET_TIME_ZONE = "America/New_York"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(time="time") -> Column:
    """TIMESTAMP of epoch seconds, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(_col(time) * MICROS_PER_SECOND).cast("long"))


def epoch_seconds(ts) -> Column:
    """Epoch seconds (double, with the fraction) of a TIMESTAMP."""
    return F.unix_micros(_col(ts)) / float(MICROS_PER_SECOND)


def local_date(ts, zone: str = FLEET_TIME_ZONE) -> Column:
    """Calendar date of an instant in ``zone``, independent of the session time zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.date_from_unix_date(F.floor(shifted / MICROS_PER_DAY).cast("int"))


def truncate_to_second(ts) -> Column:
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_SECOND) * MICROS_PER_SECOND)
