"""Streaming forms of the monitors, each a query over the ping log stream.

* crash: a stateful filter passing each vehicle's first crash ping to arrive,
  for good (the flag is kept in the state store and survives restarts);
* speed: 4-minute windows sliding every 15 s under a 20 s event-time watermark,
  emitted once closed, then a per-vehicle status state machine;
* geofence and mileage: pings are buffered per vehicle and released in event
  order as the watermark passes them (event-time timers), so out-of-order
  arrival cannot create false crossings or legs; pings that arrive behind the
  watermark are dropped by Spark;
* latest state: one row per vehicle in update mode;
* change feed: the log from a chosen arrival instant on.

Batch forms of the same logic live in ``fleetlens.operators``; the tests run
both over the same pings and compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetlens.functions.ordering import PING_ORDER
from fleetlens.functions.timecols import FLEET_TIME_ZONE, event_ts
from fleetlens.operators.pings import crash_pings
from fleetlens.operators.spatial import area_lookup
from fleetlens.operators.status import SPEED_LIMIT_MS
from fleetlens.operators.vehicles import premium_pings
from fleetlens.session import keep_state_on_disk

LATENESS = "20 seconds"
FIX_SCHEMA = "time double, sequence bigint, latitude double, longitude double"
EARTH_RADIUS_M = 6_371_000.0


def _drain(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [p for p in rows if len(p)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


# --- crash ---------------------------------------------------------------------------------

class FirstCrashFilter(StatefulProcessor):
    """Passes the first crash ping to arrive for a vehicle, once, for good."""

    COLUMNS = ["vin", "time", "sequence", "latitude", "longitude", "ingested_at"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alerted = handle.getValueState("alerted", "alerted boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _drain(rows)
        if self.alerted.exists() or pdf.empty:
            return
        first = pdf.sort_values(["ingested_at", *PING_ORDER], kind="mergesort").head(1)
        self.alerted.update((True,))
        yield first[self.COLUMNS]

    def close(self) -> None:
        pass


def first_crash_stream(log: DataFrame, code: str = "B0001") -> DataFrame:
    crashes = (crash_pings(log, code).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select(*FirstCrashFilter.COLUMNS))
    keep_state_on_disk(crashes.sparkSession)
    return crashes.groupBy("vin").transformWithStateInPandas(
        statefulProcessor=FirstCrashFilter(),
        outputStructType="vin string, time double, sequence bigint, latitude double, longitude double, "
                         "ingested_at timestamp",
        outputMode="Append", timeMode="None")


# --- speed ---------------------------------------------------------------------------------

def sliding_speed_stream(log: DataFrame, window: str = "4 minutes", slide: str = "15 seconds",
                         lateness: str = LATENESS) -> DataFrame:
    """Closed sliding windows of each vehicle's positioned pings, with displacement speed.

    A late ping still updates windows that are open; windows are emitted once
    the watermark passes their end.  ``pings`` counts distinct fixes, so resent
    copies do not inflate it.
    """
    fixes = (log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .withColumn("ts", event_ts("time")).withWatermark("ts", lateness))
    order = F.struct(*PING_ORDER)
    agg = fixes.groupBy("vin", F.window("ts", window, slide).alias("_w")).agg(
        F.size(F.collect_set(order)).cast("bigint").alias("pings"),
        F.min(order).alias("_f"), F.max(order).alias("_l"))
    lat1, lon1, lat2, lon2 = (F.radians(F.col(c)) for c in ("_f.latitude", "_f.longitude", "_l.latitude",
                                                              "_l.longitude"))
    raw = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    a = F.when(raw > 1.0, F.lit(1.0)).otherwise(raw)
    dist = F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    seconds = F.col("_l.time") - F.col("_f.time")
    return agg.select("vin", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "pings",
                      dist.alias("distance_m"), seconds.alias("seconds"),
                      F.when(seconds != 0, dist / seconds).alias("speed"))


class SpeedStatus(StatefulProcessor):
    """Applies speed verdicts in window order to the vehicle's status; emits changes only."""

    def __init__(self, limit_ms: float = SPEED_LIMIT_MS):
        self.limit = limit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.status = handle.getValueState("status", "status string")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        value = initialState["status"].iloc[0] if len(initialState) else None
        self.status.update((None if pd.isna(value) else value,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _drain(rows)
        if pdf.empty:
            return
        current = self.status.get()[0] if self.status.exists() else None
        out = []
        for r in pdf.sort_values("window_end", kind="mergesort").itertuples(index=False):
            if r.speed is None or pd.isna(r.speed) or current == "CRASHED":
                continue
            if r.speed > self.limit:
                new = "SPEEDING"
            else:
                new = "" if current in ("SPEEDING", "SELECTED") else current
            if new != current:
                out.append((r.vin, r.window_end, float(r.speed), current, new))
                current = new
        self.status.update((current,))
        if out:
            yield pd.DataFrame(out, columns=["vin", "window_end", "speed", "old_status", "new_status"])

    def close(self) -> None:
        pass


def speed_status_stream(windows: DataFrame, start_status: DataFrame | None = None,
                        limit_ms: float = SPEED_LIMIT_MS) -> DataFrame:
    """Status changes from a stream of closed speed windows, starting from ``start_status``."""
    initial = start_status.groupBy("vin") if start_status is not None else None
    keep_state_on_disk(windows.sparkSession)
    return windows.select("vin", "window_end", "speed").groupBy("vin").transformWithStateInPandas(
        statefulProcessor=SpeedStatus(limit_ms),
        outputStructType="vin string, window_end timestamp, speed double, old_status string, new_status string",
        outputMode="Append", timeMode="None", initialState=initial)


# --- ordered release by event time ----------------------------------------------------------

class EventOrderProcessor(StatefulProcessor):
    """Buffers a vehicle's pings and releases them in event order once the watermark passes.

    Each vehicle keeps one event-time timer, at its earliest buffered ping.
    When it fires, every buffered ping strictly behind the watermark is
    released (later arrivals at or behind the watermark are dropped by Spark
    as late, so released pings are final) and the timer moves to the earliest
    ping still held.  Subclasses keep their own state and implement ``release``
    over the released, de-duplicated fixes sorted by (time, sequence,
    latitude, longitude).
    """

    EXTRA = ""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        schema = FIX_SCHEMA + (", " + self.EXTRA if self.EXTRA else "")
        self.buffer = handle.getListState("buffer", schema)
        self.timer = handle.getValueState("timer", "at bigint")
        self.columns = [c.strip().split(" ")[0] for c in schema.split(",")]
        self.init_state(handle)

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        pass

    def _rows(self, pdf: pd.DataFrame) -> list[tuple]:
        return [tuple(None if pd.isna(v) else v for v in r) for r in pdf[self.columns].itertuples(index=False)]

    def _arm(self, at_ms: int) -> None:
        if self.timer.exists():
            current = self.timer.get()[0]
            if current <= at_ms:
                return
            self.handle.deleteTimer(current)
        self.handle.registerTimer(at_ms)
        self.timer.update((at_ms,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _drain(rows)
        if pdf.empty:
            return
        self.buffer.appendList(self._rows(pdf))
        self._arm(int(np.floor(pdf["time"].min() * 1000)))
        return
        yield

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.timer.clear()
        watermark_s = timerValues.getCurrentWatermarkInMs() / 1000.0
        held = pd.DataFrame(list(self.buffer.get()), columns=self.columns) if self.buffer.exists() else None
        if held is None or held.empty:
            return
        due = held["time"] < watermark_s
        rest = held[~due]
        if due.any():
            self.buffer.clear()
            if len(rest):
                self.buffer.put(self._rows(rest))
        if len(rest):
            next_ms = max(int(np.floor(rest["time"].min() * 1000)), timerValues.getCurrentWatermarkInMs() + 1)
            self._arm(next_ms)
        if not due.any():
            return
        ready = (held[due].drop_duplicates(subset=list(PING_ORDER))
                 .sort_values(list(PING_ORDER), kind="mergesort"))
        vin = key[0] if isinstance(key, tuple) else key
        out = self.release(vin, ready)
        if out is not None and len(out):
            yield out

    def release(self, vin: str, ready: pd.DataFrame) -> pd.DataFrame | None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class GeofenceTracker(EventOrderProcessor):
    """Emits LEFT and ENTERED events when consecutive released fixes lie in different areas."""

    EXTRA = "area string"

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_area", "seen boolean, area string")

    def release(self, vin: str, ready: pd.DataFrame) -> pd.DataFrame | None:
        seen, area = self.last.get() if self.last.exists() else (False, None)
        out = []
        for r in ready.itertuples(index=False):
            new = None if pd.isna(r.area) else r.area
            old = area if seen else None
            if old != new:
                fix = (vin, r.time, int(r.sequence), r.latitude, r.longitude)
                if old is not None:
                    out.append((*fix, "LEFT", old, f"GEOFENCE: {vin} LEFT {old}"))
                if new is not None:
                    out.append((*fix, "ENTERED", new, f"GEOFENCE: {vin} ENTERED {new}"))
            seen, area = True, new
        self.last.update((seen, area))
        return pd.DataFrame(out, columns=["vin", "time", "sequence", "latitude", "longitude", "event", "area",
                                          "message"]) if out else None


GEOFENCE_EVENT_SCHEMA = ("vin string, time double, sequence bigint, latitude double, longitude double, "
                         "event string, area string, message string")


def geofence_stream(log: DataFrame, areas: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Entry and exit events of the live stream, once per boundary crossing."""
    fixes = (log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .select("vin", *PING_ORDER).withColumn("ts", event_ts("time")).withWatermark("ts", lateness))
    located = area_lookup(fixes, areas)
    keep_state_on_disk(located.sparkSession)
    return located.select("vin", *PING_ORDER, "area", "ts").groupBy("vin").transformWithStateInPandas(
        statefulProcessor=GeofenceTracker(), outputStructType=GEOFENCE_EVENT_SCHEMA,
        outputMode="Append", timeMode="EventTime")


def membership_from_events(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Current ``(area, vin)`` membership from appended geofence events; empty areas with null vin."""
    balance = events.groupBy("area", "vin").agg(
        F.sum(F.when(F.col("event") == "ENTERED", 1).otherwise(-1)).alias("_n"))
    members = balance.where(F.col("_n") > 0).select("area", "vin")
    empty = (areas.select(F.col("name").alias("area")).join(members.select("area").distinct(), "area", "left_anti")
             .select("area", F.lit(None).cast("string").alias("vin")))
    return members.unionByName(empty)


class MileageTracker(EventOrderProcessor):
    """Running daily distance per vehicle; alerts once per day at the limit."""

    def __init__(self, limit_m: float = 20_000.0, zone: str = FLEET_TIME_ZONE):
        self.limit, self.zone = limit_m, zone

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.track = handle.getValueState(
            "track", "time double, latitude double, longitude double, day date, metres double, alerted boolean")

    def release(self, vin: str, ready: pd.DataFrame) -> pd.DataFrame | None:
        last = self.track.get() if self.track.exists() else None
        days = (pd.to_datetime(ready["time"] * 1e6, unit="us", utc=True).dt.tz_convert(self.zone).dt.date)
        out = []
        for r, day in zip(ready.itertuples(index=False), days, strict=True):
            if last is None:
                last = (r.time, r.latitude, r.longitude, day, 0.0, False)
                continue
            _, la0, lo0, cur_day, metres, alerted = last
            if day != cur_day:
                metres, alerted = 0.0, False
            metres += _haversine(la0, lo0, r.latitude, r.longitude)
            if metres >= self.limit and not alerted:
                alerted = True
                out.append((vin, day, r.time, metres, f"MILEAGE LIMIT REACHED: {vin} ON {day.isoformat()}"))
            last = (r.time, r.latitude, r.longitude, day, metres, alerted)
        if last is not None:
            self.track.update(last)
        return pd.DataFrame(out, columns=["vin", "day", "time", "metres", "message"]) if out else None


def _haversine(lat1, lon1, lat2, lon2) -> float:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return float(2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(a), np.sqrt(1 - a)))


def mileage_stream(log: DataFrame, registry: DataFrame, limit_m: float = 20_000.0,
                   lateness: str = LATENESS) -> DataFrame:
    """Daily mileage alerts of premium vehicles on the live stream."""
    fixes = (premium_pings(log, registry)
             .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .select("vin", *PING_ORDER).withColumn("ts", event_ts("time")).withWatermark("ts", lateness))
    keep_state_on_disk(fixes.sparkSession)
    return fixes.groupBy("vin").transformWithStateInPandas(
        statefulProcessor=MileageTracker(limit_m),
        outputStructType="vin string, day date, time double, metres double, message string",
        outputMode="Append", timeMode="EventTime")


# --- state -----------------------------------------------------------------------------------

def latest_state_stream(log: DataFrame) -> DataFrame:
    """One row per vehicle, its latest ping in event order; use output mode ``update``."""
    best = F.max(F.struct(*PING_ORDER, "ingested_at", "obd_codes", "source"))
    return log.groupBy("vin").agg(best.alias("_s")).select(
        "vin", *[F.col(f"_s.{c}").alias(c) for c in
                 ("latitude", "longitude", "time", "sequence", "obd_codes", "source", "ingested_at")])


def change_feed(log: DataFrame, start=None) -> DataFrame:
    """The logged changes from ``start`` (an instant; None for all) on."""
    return log if start is None else log.where(F.col("ingested_at") >= F.lit(start).cast("timestamp"))


# --- change pairs and audit ------------------------------------------------------------------

CHANGE_PAIR_SCHEMA = ("vin string, ingested_at timestamp, old_time double, old_sequence bigint, "
                      "old_latitude double, old_longitude double, time double, sequence bigint, latitude double, "
                      "longitude double, obd_codes array<string>")


class StoredValue(StatefulProcessor):
    """Keeps each vehicle's stored ping (greatest in event order) and emits (old, new) on each change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("stored", FIX_SCHEMA)

    @staticmethod
    def _key(t, s, la, lo):
        return (t, s, -np.inf if la is None or pd.isna(la) else la, -np.inf if lo is None or pd.isna(lo) else lo)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _drain(rows)
        if pdf.empty:
            return
        pdf = pdf.sort_values(["ingested_at", *PING_ORDER], na_position="first", kind="mergesort")
        old = self.stored.get() if self.stored.exists() else None
        out = []
        for r in pdf.itertuples(index=False):
            new = (r.time, int(r.sequence), None if pd.isna(r.latitude) else r.latitude,
                   None if pd.isna(r.longitude) else r.longitude)
            if old is None or self._key(*new) > self._key(*old):
                prev = old if old is not None else (None, None, None, None)
                out.append((r.vin, r.ingested_at, *prev, *new, r.obd_codes))
                old = new
        if out:
            self.stored.update(old)
            yield pd.DataFrame(out, columns=[c.strip().split(" ")[0] for c in CHANGE_PAIR_SCHEMA.split(",")])

    def close(self) -> None:
        pass


def change_pairs_stream(log: DataFrame) -> DataFrame:
    """Each change of a vehicle's stored ping, with the previous stored value (null on first sight)."""
    keep_state_on_disk(log.sparkSession)
    return log.select("vin", "ingested_at", *PING_ORDER, "obd_codes").groupBy("vin").transformWithStateInPandas(
        statefulProcessor=StoredValue(), outputStructType=CHANGE_PAIR_SCHEMA, outputMode="Append", timeMode="None")


def audit_stream(pairs: DataFrame) -> DataFrame:
    """``PUT <vin> : <json>`` lines for every change; each batch's count is observed as ``puts``.

    Read the count from ``query.lastProgress["observedMetrics"]["audit"]``.
    """
    from fleetlens.operators.state import audit_lines

    return audit_lines(pairs).observe("audit", F.count(F.lit(1)).alias("puts"))
