"""Exact duplicates by merging sorted runs of text digests in a tree.

Each partition first reduces its own rows to a run: one entry for each digest, in the
order of digests.  Runs then merge in rounds.  In each, a lane takes in the runs of its
next neighbours; equal digests come to lie side by side, and the entry of the smallest id
stays for all of them.  A text that fills a third of the corpus is thus one entry of each
run before any of it moves, and no merge meets more of its entries than it has lanes.  A
run is spread over tasks by digest, so no task holds a whole one, and each round's runs
are stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import numbered, read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lanes whose runs merge into one in each round.
FAN_IN = 4
TEXT = ["digest", "n_bytes"]


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _merge(runs: DataFrame) -> DataFrame:
    """One round: the runs of ``FAN_IN`` lanes become one, in order, with one entry for each text."""
    in_order = Window.partitionBy("lane", *TEXT).orderBy(F.col("smallest").asc_nulls_last())
    equals = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    side_by_side = runs.withColumn("lane", F.floor(F.col("lane") / FAN_IN)).select(
        "lane", *TEXT, "smallest", F.max("largest").over(equals).alias("largest"), F.sum("group_size").over(equals).alias("group_size"),
        F.row_number().over(in_order).alias("place"))
    return side_by_side.where("place = 1").drop("place")


def merged_runs(digests: DataFrame) -> DataFrame:
    """``digest, n_bytes, smallest, largest, group_size`` for each text, from rows of digests."""
    runs = (digests.withColumn("lane", F.spark_partition_id().cast("long")).groupBy("lane", *TEXT)
            .agg(F.min("id").alias("smallest"), F.max("id").alias("largest"), F.count("*").alias("group_size")))
    runs = stored(runs.sortWithinPartitions("lane", *TEXT), "runs")
    lanes = (runs.agg(F.max("lane")).first()[0] or 0) + 1
    while lanes > 1:
        lanes = -(-lanes // FAN_IN)
        runs = stored(_merge(runs), "runs")
    return runs.drop("lane")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z, by SHA-256 and
    length; null counts as empty.  ``keep`` says which id of equal texts stays,
    ``smallest`` or ``largest``.  A null id stays only where its text has no other id.
    Rows that repeat both id and text count each, and stay or go together.
    """
    text = folded(F.col(text_col))
    digests = stored(docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"),
                                 F.octet_length(text).alias("n_bytes")), "digests")
    found = digests.join(merged_runs(digests), ["digest", "n_bytes"])
    return found.select(F.col("id").alias(id_col), F.col(keep).alias("keep_id"), "group_size",
                        F.col("id").eqNullSafe(F.col(keep)).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the one of the largest id."""
    return exact_duplicates(read(spark, tables_dir, "documents"), keep="largest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text, that of the largest id; a row without an id stays only where no other has one."""
    rows, row = numbered(docs)
    found = exact_duplicates(rows.select(F.struct("doc_id", row).alias("id"), "text"), "id", keep="largest")
    return rows.join(found.where("not kept").select(f"id.{row}"), row, "left_anti").drop(row)


EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM folded WINDOW same AS (PARTITION BY text_sha256)
"""
