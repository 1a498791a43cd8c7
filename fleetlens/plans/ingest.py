"""Ingest: both raw feeds into typed pings, the reject table and the ping log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import event_ts, local_date
from fleetlens.plans import _sql
from fleetlens.operators import pings as P
from fleetlens.operators.state import latest_state
from fleetlens.session import work_path
from fleetlens.sources import alpha, beta
from fleetlens.sources.tables import append_missing, read_table, stored

LOG_COLUMNS = ("vin", "latitude", "longitude", "time", "sequence", "obd_codes", "source", "ts")


def alpha_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid Alpha lines as typed pings, keyed by line id."""
    parsed = alpha.parse_alpha_lines(read_table(spark, tables_dir, "alpha_lines"))
    return alpha.alpha_pings(parsed)


def beta_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of usable Beta pages as typed pings, keyed by page and element."""
    pages = beta.parse_beta_pages(read_table(spark, tables_dir, "beta_pages"))
    return beta.beta_pings(beta.beta_elements(pages))


def beta_cursor_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Beta ping once by sequence, from the earliest page that carried it.

    This is the batch form of the cursor read in ``fleetlens.streaming.beta_feed``:
    pages repeated by rewound cursors or retried after failures add nothing.
    """
    return beta.first_copy_per_sequence(beta_json_ingest(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Alpha line, Beta page and Beta element the ingest cannot use, with a reason."""
    a = alpha.alpha_rejects(alpha.parse_alpha_lines(read_table(spark, tables_dir, "alpha_lines")))
    pages = beta.parse_beta_pages(read_table(spark, tables_dir, "beta_pages"))
    return a.unionByName(beta.beta_page_rejects(pages)).unionByName(
        beta.beta_element_rejects(beta.beta_elements(pages)))


def ping_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All Alpha and Beta pings, duplicates kept, columns matched by name."""
    cols = ["source", "vin", "latitude", "longitude", "time", "sequence", "obd_codes"]
    a = alpha_csv_ingest(spark, tables_dir).select(*cols)
    b = beta_json_ingest(spark, tables_dir).withColumn("source", F.lit(beta.BETA)).select(*cols)
    return a.unionByName(b)


def logged_pings(alpha_pings: DataFrame, beta_pings: DataFrame) -> DataFrame:
    """Rows for the ping log: Alpha once per distinct reading, Beta once per sequence."""
    a = alpha_pings.select("vin", "latitude", "longitude", "time").distinct().select(
        "vin", "latitude", "longitude", "time", F.lit(0).cast("bigint").alias("sequence"),
        F.lit(None).cast("array<string>").alias("obd_codes"), F.lit(alpha.ALPHA).alias("source"))
    b = beta.first_copy_per_sequence(beta_pings).select(
        "vin", "latitude", "longitude", "time", "sequence", "obd_codes", F.lit(beta.BETA).alias("source"))
    return a.unionByName(b).withColumn("ts", event_ts("time"))


def parsed_feeds(alpha_lines: DataFrame, beta_pages: DataFrame) -> DataFrame:
    """Every Alpha line, Beta page and Beta element with its parse and rejection reason.

    Accepted rows carry ping columns and a null ``reason``; rejected ones carry
    the reason.  ``record_id`` is the line id or page id and ``element`` the
    position in a page (null for lines and whole pages).
    """
    ping_cols = ["vin", "latitude", "longitude", "time", "sequence", "obd_codes"]
    a = alpha.parse_alpha_lines(alpha_lines).select(
        F.lit(alpha.ALPHA).alias("source"), F.col("line_id").alias("record_id"),
        F.lit(None).cast("int").alias("element"), "reason", "vin", "latitude", "longitude", "time",
        F.lit(0).cast("bigint").alias("sequence"), F.lit(None).cast("array<string>").alias("obd_codes"))
    pages = beta.parse_beta_pages(beta_pages)
    bad_pages = beta.beta_page_rejects(pages).select(
        "source", "record_id", "element", "reason", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("vin", "string"), ("latitude", "double"), ("longitude", "double"), ("time", "double"),
            ("sequence", "bigint"), ("obd_codes", "array<string>"))])
    elems = beta.beta_elements(pages).select(
        F.lit(beta.BETA).alias("source"), F.col("page_id").alias("record_id"), "element", "reason", *ping_cols)
    return a.unionByName(bad_pages).unionByName(elems)


def not_logged(rows: DataFrame, log: DataFrame) -> DataFrame:
    """The rows that the ping log lacks: Alpha readings by their values, Beta pings by sequence.

    Only the dates that ``rows`` touch are compared, and the days beside them, since a ping
    sent again may bring a rounded time.
    """
    days = [r[0] for r in rows.select(F.explode(F.sequence(F.date_sub("event_date", 1), F.date_add("event_date", 1)))).distinct().collect()]
    near = log.where(F.col("event_date").isin(days)) if days else log.limit(0)
    of = lambda df, source: df.where(F.col("source") == source)
    reading = ["vin", "latitude", "longitude", "time"]
    return (of(rows, alpha.ALPHA).join(of(near, alpha.ALPHA).select(*reading), reading, "left_anti")
            .unionByName(of(rows, beta.BETA).join(of(near, beta.BETA).select("sequence"), "sequence", "left_anti")))


def gps_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Bring the tables under ``out_dir`` up to date with both feeds.

    * ``ping_log``: typed pings partitioned by event date (never by VIN, so a
      hot VIN does not make one huge partition);
    * ``rejects``: lines, pages and elements that could not be parsed;
    * ``vehicles``: each run's latest ping of every vehicle it logged (see ``logged_vehicles``).

    Running it again, or after an interruption, adds only what the tables lack.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("ping_log", "rejects", "vehicles")}
    # The feeds are parsed once; later steps restart from the result.
    parsed = stored(parsed_feeds(read_table(spark, tables_dir, "alpha_lines"), read_table(spark, tables_dir, "beta_pages")), "parsed_feeds")
    ok = parsed.where(F.col("reason").isNull())
    alpha_ok = ok.where(F.col("source") == alpha.ALPHA)
    beta_ok = ok.where(F.col("source") == beta.BETA).withColumnRenamed("record_id", "page_id")
    rows = logged_pings(alpha_ok, beta_ok).withColumn("event_date", local_date("ts", "UTC"))
    rows.limit(0).write.mode("ignore").parquet(paths["ping_log"])
    new = stored(not_logged(rows, spark.read.schema(rows.schema).parquet(paths["ping_log"])), "new_pings")
    # The log comes last: if this stops before it, the next run writes all three again.
    append_missing(parsed.where(F.col("reason").isNotNull()).select("source", "record_id", "element", "reason"), paths["rejects"])
    latest_state(new.withColumn("ingested_at", F.col("ts"))).drop("ingested_at").write.mode("append").parquet(paths["vehicles"])
    new.write.mode("append").partitionBy("event_date").parquet(paths["ping_log"])
    return paths


def logged_vehicles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest ping of every vehicle in the ping log, from what each run of the ingest saved."""
    runs = spark.read.parquet(f"{out_dir}/vehicles")
    return latest_state(runs.withColumn("ingested_at", event_ts("time"))).drop("ingested_at")


def gps_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job; returns the rows it wrote to the ping log."""
    paths = gps_ingest_job(spark, tables_dir, work_path(spark, "gps_ingest"))
    return spark.read.parquet(paths["ping_log"]).select(*LOG_COLUMNS)


def event_time_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_event_time(read_table(spark, tables_dir, "ping_log"))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

ALPHA_PARSE_CTES = f"""
alpha_split AS (
  SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM alpha_lines WHERE line IS NOT NULL),
alpha_typed AS (
  SELECT line_id, len(f) AS n, {_sql.strip("f[1]")} AS vin, {_sql.dec(_sql.strip("f[2]"))} AS latitude,
         {_sql.dec(_sql.strip("f[3]"))} AS longitude, {_sql.dec(_sql.strip("f[4]"))} AS time
  FROM alpha_split),
alpha_ok AS (
  SELECT line_id, vin, latitude, longitude, time, CAST(0 AS BIGINT) AS sequence,
         CAST(NULL AS VARCHAR[]) AS obd_codes, 'alpha' AS source
  FROM alpha_typed
  WHERE n = 4 AND vin <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL)"""

BETA_PARSE_CTES = f"""
beta_used AS (
  SELECT page_id, body FROM beta_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
beta_elems AS (
  SELECT page_id, unnest(json_extract(body, '$[*]')) AS e,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS element
  FROM beta_used),
beta_ok AS (
  SELECT page_id, CAST(element AS INTEGER) AS element, json_extract_string(e, '$.vin') AS vin,
         CAST(json_extract(e, '$.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(e, '$.longitude') AS DOUBLE) AS longitude,
         CAST(json_extract(e, '$.time') AS DOUBLE) AS time,
         CAST(json_extract(e, '$.sequence') AS BIGINT) AS sequence,
         CASE WHEN json_type(e, '$.obd_codes') = 'ARRAY' THEN json_extract_string(e, '$.obd_codes[*]') END
           AS obd_codes
  FROM beta_elems
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.vin') = 'VARCHAR'
    AND json_type(e, '$.latitude') IN {_sql.NUMBER_JSON_TYPES} AND json_type(e, '$.longitude') IN {_sql.NUMBER_JSON_TYPES}
    AND json_type(e, '$.time') IN {_sql.NUMBER_JSON_TYPES} AND json_type(e, '$.sequence') IN {_sql.NUMBER_JSON_TYPES}),
beta_first AS (
  SELECT sequence, b.vin, b.latitude, b.longitude, b.time, b.obd_codes, b.page_id FROM (
    SELECT sequence, min_by(struct_pack(vin, latitude, longitude, time, obd_codes, page_id), (page_id, element)) AS b
    FROM beta_ok GROUP BY sequence))"""

ALPHA_CSV_INGEST_SQL = f"WITH {ALPHA_PARSE_CTES} SELECT * FROM alpha_ok"

BETA_JSON_INGEST_SQL = f"WITH {BETA_PARSE_CTES} SELECT page_id, element, vin, latitude, longitude, time, sequence, obd_codes FROM beta_ok"

BETA_CURSOR_FEED_SQL = f"WITH {BETA_PARSE_CTES} SELECT * FROM beta_first"

INGEST_REJECTS_SQL = f"""WITH {ALPHA_PARSE_CTES}, {BETA_PARSE_CTES}
SELECT 'alpha' AS source, line_id AS record_id, CAST(NULL AS INTEGER) AS element FROM alpha_lines
  WHERE line_id NOT IN (SELECT line_id FROM alpha_ok)
UNION ALL
SELECT 'beta', page_id, CAST(NULL AS INTEGER) FROM beta_pages WHERE page_id NOT IN (SELECT page_id FROM beta_used)
UNION ALL
SELECT 'beta', page_id, CAST(element AS INTEGER) FROM beta_elems
  WHERE (page_id, CAST(element AS INTEGER)) NOT IN (SELECT (page_id, element) FROM beta_ok)"""

PING_UNION_SQL = f"""WITH {ALPHA_PARSE_CTES}, {BETA_PARSE_CTES}
SELECT source, vin, latitude, longitude, time, sequence, obd_codes FROM alpha_ok
UNION ALL
SELECT 'beta', vin, latitude, longitude, time, sequence, obd_codes FROM beta_ok"""

GPS_INGEST_SQL = f"""WITH {ALPHA_PARSE_CTES}, {BETA_PARSE_CTES}, rows AS (
  SELECT DISTINCT vin, latitude, longitude, time, CAST(0 AS BIGINT) AS sequence, CAST(NULL AS VARCHAR[]) AS obd_codes,
         'alpha' AS source FROM alpha_ok
  UNION ALL
  SELECT vin, latitude, longitude, time, sequence, obd_codes, 'beta' FROM beta_first)
SELECT *, {_sql.ts("time")} AS ts FROM rows"""

EVENT_TIME_ASSIGNMENT_SQL = f"SELECT *, {_sql.ts('time')} AS ts FROM ping_log"
