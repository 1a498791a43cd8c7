"""Explicit schemas of every input and of the main intermediate records.

Nothing is inferred: CSV binds by position, JSON by field name, and unknown
JSON fields are ignored.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CODES = ArrayType(StringType())

# The typed ping log, as appended by the ingest job.
PING_LOG = StructType([
    StructField("vin", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("time", DoubleType()),
    StructField("sequence", LongType()),
    StructField("obd_codes", CODES),
    StructField("source", StringType()),
    StructField("ingested_at", TimestampType()),
])

# The same log before diagnostic codes were added to the record.
PING_LOG_WITHOUT_CODES = StructType([f for f in PING_LOG.fields if f.name != "obd_codes"])

ALPHA_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("landed_at", TimestampType()),
])

BETA_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("since", LongType()),
    StructField("page_limit", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

VEHICLE_REGISTRY = StructType([
    StructField("vin", StringType()),
    StructField("year", IntegerType()),
    StructField("make", StringType()),
    StructField("model", StringType()),
])

VEHICLE_SNAPSHOT = StructType([
    StructField("vin", StringType()),
    StructField("doc", StringType()),
    StructField("saved_at", TimestampType()),
])

NOTICE_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line", StringType()),
])

OPERATOR_COMMANDS = StructType([
    StructField("command_id", LongType()),
    StructField("issued_at", TimestampType()),
    StructField("console", StringType()),
    StructField("line", StringType()),
])

CITY_LINES = StructType([
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

GEOFENCES = StructType([
    StructField("name", StringType()),
    StructField("min_latitude", DoubleType()),
    StructField("max_latitude", DoubleType()),
    StructField("min_longitude", DoubleType()),
    StructField("max_longitude", DoubleType()),
])

PLACES = StructType([
    StructField("place_id", LongType()),
    StructField("name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

# Fields of a vehicle-state JSON document (a ping plus status and note).
STATE_DOC = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("time", DoubleType()),
    StructField("sequence", LongType()),
    StructField("status", StringType()),
    StructField("note", StringType()),
    StructField("obd_codes", CODES),
])

# One parsed ping of either feed, before it is logged.
FEED_PING = StructType([
    StructField("vin", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("time", DoubleType()),
    StructField("sequence", LongType()),
    StructField("obd_codes", CODES),
    StructField("source", StringType()),
])

REJECTS = StructType([
    StructField("source", StringType()),
    StructField("record_id", LongType()),
    StructField("element", IntegerType()),
    StructField("reason", StringType()),
])

TABLES = {
    "ping_log": PING_LOG,
    "alpha_lines": ALPHA_LINES,
    "beta_pages": BETA_PAGES,
    "vehicle_registry": VEHICLE_REGISTRY,
    "vehicle_snapshot": VEHICLE_SNAPSHOT,
    "notice_lines": NOTICE_LINES,
    "operator_commands": OPERATOR_COMMANDS,
    "city_lines": CITY_LINES,
    "geofences": GEOFENCES,
    "places": PLACES,
}
