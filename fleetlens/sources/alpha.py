"""Alpha feed: headerless ``vin,latitude,longitude,time`` CSV lines, one file per vehicle.

Lines are parsed with built-in string functions rather than the CSV reader so
that every line, good or bad, keeps its identity: valid lines become pings and
the rest go to the reject table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import decimal_or_null, finite_or_null, strip_ws

ALPHA = "alpha"
NUMBERS = ("latitude", "longitude", "time")


def parse_alpha_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """All lines with their parse: ``line_id``, ping columns and ``reason`` (null when valid).

    One trailing carriage return is dropped, the line is split on commas, and
    a valid line has exactly four fields: a non-empty VIN and three finite
    decimal numbers, each trimmed of white space.
    """
    split = lines.select(
        F.col(id_col).alias("line_id"),
        F.col(line_col).isNull().alias("_null"),
        F.split(F.regexp_replace(F.col(line_col), r"\r\z", ""), ",", -1).alias("_p"),
    )
    fields = split.select("line_id", "_null", F.size("_p").alias("_n"),
                          *[strip_ws(F.get(F.col("_p"), i)).alias(f"_f{i}") for i in range(4)])
    typed = fields.select("line_id", "_null", "_n", F.col("_f0").alias("vin"),
                          *[decimal_or_null(F.col(f"_f{i + 1}")).alias(f"_{c}") for i, c in enumerate(NUMBERS)])
    values = typed.select("line_id", "_null", "_n", "vin",
                          *[finite_or_null(F.col(f"_{c}")).alias(c) for c in NUMBERS])
    reason = (
        F.when(F.col("_null"), F.lit("null line"))
        .when((F.col("_n") == 1) & (F.col("vin") == ""), F.lit("blank line"))
        .when(F.col("_n") != 4, F.format_string("expected 4 fields, found %d", F.col("_n")))
        .when(F.col("vin") == "", F.lit("empty vin"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull() | F.col("time").isNull(),
              F.lit("non-numeric coordinate or time"))
    )
    return values.select("line_id", "vin", *NUMBERS, reason.alias("reason"))


def alpha_pings(parsed: DataFrame) -> DataFrame:
    """Valid Alpha lines as pings: sequence 0, no codes, source ``alpha``."""
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "vin", "latitude", "longitude", "time",
        F.lit(0).cast("bigint").alias("sequence"),
        F.lit(None).cast("array<string>").alias("obd_codes"),
        F.lit(ALPHA).alias("source"),
    )


def alpha_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(ALPHA).alias("source"),
        F.col("line_id").alias("record_id"),
        F.lit(None).cast("int").alias("element"),
        "reason",
    )
