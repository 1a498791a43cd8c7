"""Stored text tables, tables that cut lineage, and groups of rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import work_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    A lost executor then costs a read, not the work before it, and later plans
    see the table's real size.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number for each row, and the name of that column.

    The table is stored, so that every later plan sees the same numbers.
    """
    name = unused(df, "_row")
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered", "zstd"), name


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        first = int(np.searchsorted(keys, keys[-1]))
        if held and first == 0 and keys[0] == open_key:
            held.append(batch)
            continue
        if held or first:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
        held, open_key = [batch.slice(first)], keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def match(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on the column ``key``, where null equals null; the left side's key stays."""
    right = right.withColumnRenamed(key, f"{key} matched")
    return left.join(right, left[key].eqNullSafe(right[f"{key} matched"]), how).drop(f"{key} matched")
