"""Beta feed: polled pages holding a JSON array of ping objects.

Bodies are parsed once into Spark's VARIANT type.  That keeps each value's JSON
type, so an element is accepted only when ``vin`` is a JSON string and the
coordinates, time and sequence are JSON numbers, and numbers keep the value
they were written with (``1.7730145E9`` stays rounded, integers become exact
doubles).  Pages that failed, were cut off in transfer or are not arrays are
rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BETA = "beta"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _field_type(field: str):
    return F.expr(f"schema_of_variant(variant_get(_e, '$.{field}'))")


def _get(field: str, sql_type: str):
    return F.expr(f"try_variant_get(_e, '$.{field}', '{sql_type}')")


def parse_beta_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, the parsed body ``_v`` and a page ``reason``."""
    # Of fields that an object repeats the last counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Within brackets, text after the array or a second array makes the body invalid or longer than one.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "variant").isNull()
    v = F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))
    kind = F.schema_of_variant(v)
    reason = (
        F.when(F.col("http_status") != 200, F.format_string("http status %d", F.col("http_status")))
        .when(F.col("body").isNull(), F.lit("null body"))
        .when(v.isNull(), F.lit("incomplete or invalid JSON"))
        .when(~kind.startswith("ARRAY"), F.lit("body is not a JSON array"))
    )
    return pages.select("page_id", F.when(F.col("http_status") == 200, v).alias("_v"), reason.alias("reason"))


def beta_page_rejects(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.where(F.col("reason").isNotNull()).select(
        F.lit(BETA).alias("source"),
        F.col("page_id").alias("record_id"),
        F.lit(None).cast("int").alias("element"),
        "reason",
    )


def beta_elements(parsed_pages: DataFrame) -> DataFrame:
    """One row per element of a used page, with ping columns and an element ``reason``."""
    used = parsed_pages.where(F.col("reason").isNull())
    elems = used.select(
        "page_id",
        F.posexplode(F.expr("try_variant_get(_v, '$', 'array<variant>')")).alias("element", "_e"),
    )
    is_object = F.schema_of_variant(F.col("_e")).startswith("OBJECT")
    numeric = {f: _field_type(f).rlike(NUMBER_TYPES) for f in ("latitude", "longitude", "time", "sequence")}
    sequence = _get("sequence", "bigint")
    reason = (
        F.when(~is_object, F.lit("element is not an object"))
        .when(F.coalesce(_field_type("vin") != "STRING", F.lit(True)), F.lit("vin is not a string"))
        .when(~F.coalesce(numeric["latitude"] & numeric["longitude"], F.lit(False)),
              F.lit("coordinate is not a number"))
        .when(~F.coalesce(numeric["time"], F.lit(False)), F.lit("time is not a number"))
        .when(~F.coalesce(numeric["sequence"], F.lit(False)) | sequence.isNull(),
              F.lit("sequence is not an integer"))
    )
    return elems.select(
        "page_id",
        F.col("element").cast("int").alias("element"),
        _get("vin", "string").alias("vin"),
        _get("latitude", "double").alias("latitude"),
        _get("longitude", "double").alias("longitude"),
        _get("time", "double").alias("time"),
        sequence.alias("sequence"),
        _get("obd_codes", "array<string>").alias("obd_codes"),
        reason.alias("reason"),
    )


def beta_pings(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("reason").isNull()).select(
        "page_id", "element", "vin", "latitude", "longitude", "time", "sequence", "obd_codes",
    )


def beta_element_rejects(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("reason").isNotNull()).select(
        F.lit(BETA).alias("source"),
        F.col("page_id").alias("record_id"),
        "element",
        "reason",
    )


def first_copy_per_sequence(pings: DataFrame) -> DataFrame:
    """One row per sequence: the copy from the smallest page (then element).

    Feed restarts rewind the cursor and repeat pings in later pages; keeping the
    earliest copy gives every ping once.  A partial-aggregated ``min`` of a
    struct, so no page or sequence range lands in one task.
    """
    best = F.min(F.struct("page_id", "element", "vin", "latitude", "longitude", "time", "obd_codes"))
    return pings.groupBy("sequence").agg(best.alias("_b")).select(
        "sequence",
        F.col("_b.vin").alias("vin"),
        F.col("_b.latitude").alias("latitude"),
        F.col("_b.longitude").alias("longitude"),
        F.col("_b.time").alias("time"),
        F.col("_b.obd_codes").alias("obd_codes"),
        F.col("_b.page_id").alias("page_id"),
    )
