"""Reading the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES
from fleetlens.session import work_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read as Parquet with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back, for results used more than once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(rows: DataFrame, path: str) -> DataFrame:
    """Append the rows that the Parquet table at ``path`` lacks and return the table.

    Repeated rows count: a row found three times and held once is appended twice.  A job
    that runs again over the same input, or was interrupted, therefore adds nothing twice.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    rows.exceptAll(table).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_new(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the Parquet table at ``path`` lacks and return the table.

    A row once written stays as it is, whatever else about it changes later.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(path)
    known = spark.read.schema(rows.schema).parquet(path).select(key)
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
