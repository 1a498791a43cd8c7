"""Streaming monitors equal their batch operators on the same pings, across a restart.

The pings are made up for the test: three vehicles reporting every 30 s, one
crossing a geofence at speed and crashing, one premium vehicle driving more
than 20 km, delivered in three arrival files with some disorder inside the
allowed 20 s.  A far-future ping of a separate vehicle closes all windows and
fires all timers at the end; it is left out of the comparison.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import  motion
from fleetlens.operators import pings as P
from fleetlens.operators.spatial import area_lookup
from fleetlens.schemas import PING_LOG
from fleetlens.streaming import monitors as SM
from fleetlens.streaming.files import ping_log_stream

T0 = 1773014400.0  # 2026-03-09 00:00 UTC
FLUSH_VIN = "FLUSH000000000000"


def made_up_pings() -> list[list[dict]]:
    rows = []
    for i in range(24):
        # V1 heads east through the area at about 40 m/s and crashes at ping 18
        rows.append(dict(vin="V1", latitude=35.05, longitude=-80.12 + i * 0.00044 * 30, time=T0 + 30 * i,
                         sequence=100 + i, obd_codes=["P0128", "B0001"] if i >= 18 else [], source="beta"))
        # V2, premium, goes north at about 36 m/s
        rows.append(dict(vin="V2", latitude=36.0 + i * 0.0098, longitude=-81.0, time=T0 + 30 * i + 7,
                         sequence=0, obd_codes=None, source="alpha"))
        # V3 crawls and repeats one reading
        rows.append(dict(vin="V3", latitude=34.0, longitude=-82.0 + i * 0.0001, time=T0 + 30 * i + 11,
                         sequence=0, obd_codes=None, source="alpha"))
    rows.append(dict(rows[10]))  # an identical resent copy
    files: list[list[dict]] = [[], [], []]
    for r in rows:
        k = 0 if r["time"] < T0 + 240 else (1 if r["time"] < T0 + 480 else 2)
        files[k].append(r)
    # disorder within the allowed lateness: one ping of file 2 moves into file 3
    late = max((r for r in files[1] if r["vin"] == "V3"), key=lambda r: r["time"])
    files[1].remove(late)
    files[2].insert(0, late)
    files[2].append(dict(vin=FLUSH_VIN, latitude=0.0, longitude=0.0, time=T0 + 86400 * 2, sequence=0,
                         obd_codes=None, source="alpha"))
    for k, f in enumerate(files):
        for r in f:
            r["ingested_at"] = dt.datetime(2026, 3, 9, 1, 0, k, tzinfo=dt.timezone.utc)
    return files


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("pings")
    files = made_up_pings()
    paths = []
    for k, rows in enumerate(files):
        d = root / f"part{k}"
        spark.createDataFrame(pd.DataFrame(rows)[PING_LOG.fieldNames()], PING_LOG).coalesce(1) \
            .write.parquet(str(d))
        paths.append(d)
    return root, paths


def run_stream(spark, df, landing, sources, checkpoint, out, mode="append"):
    """Land the arrival files in two steps, running the query to completion after each."""
    for step in (sources[:2], sources[2:]):
        for src in step:
            for name in os.listdir(src):
                if name.endswith(".parquet"):
                    os.link(src / name, landing / f"{src.name}-{name}")
        q = (df(spark, str(landing)).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(out)


def batch_log(spark, landed):
    _, paths = landed
    return spark.read.schema(PING_LOG).parquet(*[str(p) for p in paths]).where(F.col("vin") != FLUSH_VIN)


def _rows(df, cols):
    return sorted(tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r)
                  for r in df.select(*cols).collect())


@pytest.fixture()
def dirs(tmp_path):
    landing = tmp_path / f"landing-{uuid.uuid4().hex[:6]}"
    landing.mkdir()
    return landing, str(tmp_path / "ckpt"), str(tmp_path / "out")


def test_sliding_speed_stream(spark, landed, dirs):
    landing, ckpt, out = dirs
    got = run_stream(spark, lambda s, d: SM.sliding_speed_stream(ping_log_stream(s, d, 1)), landing, landed[1],
                     ckpt, out).where(F.col("vin") != FLUSH_VIN)
    want = motion.window_speed(P.distinct_fixes(batch_log(spark, landed)))
    cols = ["vin", "window_start", "window_end", "pings", "distance_m", "seconds", "speed"]
    assert _rows(got, cols) == _rows(want, cols)


def test_change_feed_from_a_start_instant(spark, landed, dirs):
    landing, ckpt, out = dirs
    start = dt.datetime(2026, 3, 9, 1, 0, 1, tzinfo=dt.timezone.utc)
    got = run_stream(spark, lambda s, d: SM.change_feed(ping_log_stream(s, d, 1), start), landing, landed[1],
                     ckpt, out)
    everything = spark.read.schema(PING_LOG).parquet(*[str(p) for p in landed[1]])
    want = everything.where(F.col("ingested_at") >= F.lit(start))
    cols = ["vin", "time", "sequence", "ingested_at"]
    assert _rows(got, cols) == _rows(want, cols) and got.count() > 0
