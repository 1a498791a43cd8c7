"""Vehicle registry: VIN to year, make and model.

Two readers: headerless CSV text (``vin,year,make,model``) and a relational
database read over JDBC in parallel key ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import blank_to_null, parse_int, strip_ws


def parse_registry_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Registry rows from CSV lines: exactly 4 fields, all trimmed, one row per VIN.

    ``year`` is null when empty or not an integer; empty make or model become
    null.  When a VIN occurs on several lines the last line read wins.
    """
    parts = F.split(F.regexp_replace(F.col(line_col), r"\r\z", ""), ",", -1)
    rows = lines.select(
        F.monotonically_increasing_id().alias("_pos"),
        F.size(parts).alias("_n"),
        strip_ws(F.get(parts, 0)).alias("vin"),
        parse_int(F.get(parts, 1)).alias("year"),
        blank_to_null(F.get(parts, 2)).alias("make"),
        blank_to_null(F.get(parts, 3)).alias("model"),
    ).where((F.col("_n") == 4) & (F.col("vin") != ""))
    last = F.max_by(F.struct("year", "make", "model"), F.col("_pos"))
    return rows.groupBy("vin").agg(last.alias("_r")).select("vin", "_r.year", "_r.make", "_r.model")


def load_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry from a headerless CSV file or folder of files."""
    return parse_registry_lines(spark.read.text(path))


# Characters a VIN is written with, in code-point order; key ranges split this
# alphabet so the partitions cover every possible key exactly once.
VIN_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def key_range_predicates(key: str, boundaries: Sequence[str]) -> list[str]:
    """WHERE clauses splitting a string key into ranges that cover each row once."""
    bounds = sorted(set(boundaries))
    preds = []
    lower = None
    for b in bounds:
        esc = b.replace("'", "''")
        preds.append(f"{key} < '{esc}'" if lower is None else f"{key} >= '{lower}' AND {key} < '{esc}'")
        lower = esc
    preds.append(f"{key} >= '{lower}'" if lower is not None else f"{key} IS NOT NULL")
    preds.append(f"{key} IS NULL")
    return preds


def default_vin_boundaries(num_partitions: int) -> list[str]:
    """Prefixes, as long as needed, that cut the key space into ``num_partitions`` equal ranges."""
    base, length = len(VIN_ALPHABET), 1
    while base**length < num_partitions:
        length += 1
    cuts = (base**length * k // num_partitions for k in range(1, num_partitions))
    return ["".join(VIN_ALPHABET[cut // base**place % base] for place in reversed(range(length))) for cut in cuts]


def read_registry_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "vehicles",
    num_partitions: int = 8,
    boundaries: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Registry table read over JDBC, one partition per VIN key range.

    Values are returned exactly as stored.  Filters applied to the result are
    pushed into each partition's query by Spark's JDBC source.
    """
    preds = key_range_predicates("vin", boundaries or default_vin_boundaries(num_partitions))
    df = spark.read.jdbc(url, table, predicates=preds, properties=dict(properties or {}))
    return df.select(
        F.col("VIN" if "VIN" in df.columns else "vin").cast("string").alias("vin"),
        F.col("YEAR" if "YEAR" in df.columns else "year").cast("int").alias("year"),
        F.col("MAKE" if "MAKE" in df.columns else "make").cast("string").alias("make"),
        F.col("MODEL" if "MODEL" in df.columns else "model").cast("string").alias("model"),
    )
