"""The typed ping log and its schema history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import PING_LOG


def read_ping_dataset(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Ping files of any schema generation, read under the current, widest schema.

    Files written before ``obd_codes`` existed are read as they are, with null
    codes; they are never rewritten.  Columns are matched by name.
    """
    return spark.read.schema(PING_LOG).parquet(*paths)
