"""File-based streaming sources: landed Alpha files and the ping log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import PING_LOG


def alpha_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Lines of finished Alpha files as they land: ``file_name, line_no, line``.

    Each file is read whole and once (the file source records the files it has
    read in the query checkpoint, so a restart never re-reads one), so files
    must be complete when they appear in the folder; a writer lands them by an
    atomic rename.  A final newline ends the last line and does not add an
    empty one.
    """
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_dir))
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def ping_log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The ping log read as a stream of appended files, with its fixed schema."""
    return (spark.readStream.schema(PING_LOG).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(log_dir))
