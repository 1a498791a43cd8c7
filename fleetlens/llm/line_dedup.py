"""Removal of lines that many documents share.

Lines are exploded, keyed by a 128-bit hash and counted once for each document;
the hashes of frequent lines then find their positions, and each document is put
together again from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.exact_dedup import folded
from fleetlens.llm.tables import read, stored

SPACE = " \t\n\x0b\f\r"


def drop_frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 1, min_documents: int = 10) -> DataFrame:
    """``id, text, n_lines, n_dropped`` for each row of ``docs``, without its frequent lines.

    A line's key is the line without white space at its ends and with A-Z lower-cased.
    Keys of ``min_chars`` characters or more that ``min_documents`` rows contain lose all
    their lines; a key counts once for each row.  The other lines stay as they are, joined
    by line feeds.  A null or empty text is one empty line.  Rows that repeat an id with
    other texts count and are cut each for itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    key = lambda line: F.btrim(folded(line), F.lit(SPACE))
    hashed = lambda line: F.when(F.length(key(line)) >= min_chars, F.unhex(F.md5(key(line))))
    keyed = stored(docs.select("id", "version", F.transform(F.split("text", "\n"), hashed).alias("lines")), "line_keys")

    frequent = (keyed.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
                .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("line"))
    # Apart from the count, the join can split a line that very many documents share.
    frequent = stored(frequent, "frequent_lines")
    found = keyed.select("id", "version", F.posexplode("lines").alias("at", "line")).join(frequent, "line")
    dropped = found.groupBy("id", "version").agg(F.collect_set("at").alias("dropped"))

    same = docs["id"].eqNullSafe(dropped["id"]) & (docs["version"] == dropped["version"])
    lines = docs.join(dropped, same, "left").select(docs["id"], F.split("text", "\n").alias("lines"), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.expr("transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"))
    return lines.select(F.col("id").alias(id_col), F.array_join(kept, "\n").alias(text_col),
                        F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def frequent_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before and after removal of those in ten documents or more."""
    return (drop_frequent_lines(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


FREQUENT_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM split),
frequent AS (
    SELECT line_key FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10),
marked AS (
    SELECT k.*, f.line_key IS NOT NULL AS gone FROM keyed k LEFT JOIN frequent f ON k.line_key = f.line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
