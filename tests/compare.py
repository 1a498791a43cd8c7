"""Compare a Spark query result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from fleetlens.schemas import TABLES


def run_reference(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of the reference SQL over the tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(rows, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """The Spark result equals the reference rows as a multiset, on the reference's columns."""
    cols, ref = run_reference(tables_dir, sql)
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"columns missing from the query result: {missing}"
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    for digits in (9, 6):
        a, b = _rows(got, digits), _rows(ref, digits)
        if a == b:
            return
    only_spark = list((a - b).elements())[:5]
    only_ref = list((b - a).elements())[:5]
    raise AssertionError(
        f"{sum(a.values())} rows vs {sum(b.values())} reference rows on {cols};\n"
        f"only in query: {only_spark}\nonly in reference: {only_ref}")
