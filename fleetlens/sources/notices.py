"""Maintenance notice files: ``number,year,make,model,note`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_int, strip_ws


def parse_notice_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse and a rejection ``reason`` (null when valid).

    A line splits into at most five fields, the note keeping later commas and
    its leading space.  The vehicle type key is ``year|make|model`` with make
    and model trimmed and lower-cased, the same key as the registry's.
    """
    parts = lines.select("line_id", F.split(F.col("line"), ",", 5).alias("_p"))
    fields = parts.select(
        "line_id", F.size("_p").alias("_n"),
        parse_int(F.get(F.col("_p"), 0)).alias("notice_num"),
        parse_int(F.get(F.col("_p"), 1)).alias("_year"),
        F.lower(strip_ws(F.get(F.col("_p"), 2))).alias("_make"),
        F.lower(strip_ws(F.get(F.col("_p"), 3))).alias("_model"),
        F.get(F.col("_p"), 4).alias("note"),
    )
    reason = (
        F.when(F.col("_n") != 5, F.format_string("expected 5 fields, found %d", F.col("_n")))
        .when(F.col("notice_num").isNull(), F.lit("notice number is not an integer"))
        .when(F.col("_year").isNull(), F.lit("year is not an integer"))
        .when((F.col("_make") == "") | (F.col("_model") == ""), F.lit("empty make or model"))
    )
    key = F.concat(F.col("_year").cast("string"), F.lit("|"), F.col("_make"), F.lit("|"), F.col("_model"))
    return fields.select("line_id", "notice_num", key.alias("vehicle_type"), "note", reason.alias("reason"))


def valid_notices(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", "notice_num", "vehicle_type", "note")


def notice_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("notice").alias("source"), F.col("line_id").alias("record_id"),
        F.lit(None).cast("int").alias("element"), "reason")
