"""Which numbers of a dense sequence were received, how often, and when they were asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Numbers that one task puts in order.
BUCKET = 100_000


def receipts(asked: DataFrame, received: DataFrame) -> DataFrame:
    """``number, pages, first_asked, last_asked`` of every number asked for or received, up to the greatest received.

    ``asked`` has ranges ``first`` to ``last`` and the instant ``at``; ``received`` one
    ``page`` and ``number`` for each receipt, repeats within a page counting once.
    """
    ranges = asked.groupBy("first", "last").agg(F.min("at").alias("first_asked"), F.max("at").alias("last_asked"))
    top = received.agg(F.max("number")).first()[0]
    ranges = ranges.withColumn("last", F.least("last", F.lit(top))).where(F.lit(top is not None) & (F.col("first") <= F.col("last")))
    wanted = (ranges.select(F.explode(F.sequence("first", "last")).alias("number"), "first_asked", "last_asked")
              .groupBy("number").agg(F.min("first_asked").alias("first_asked"), F.max("last_asked").alias("last_asked")))
    got = received.distinct().groupBy("number").agg(F.count("*").alias("pages"))
    return wanted.join(got, "number", "full").select("number", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"), "first_asked", "last_asked")


def _joined(runs: DataFrame, window: WindowSpec) -> DataFrame:
    """Runs that touch and agree in ``pages`` as one, in the order of ``first`` within the window."""
    touches = (F.lag("last").over(window) == F.col("first") - 1) & (F.lag("pages").over(window) == F.col("pages"))
    return runs.withColumn("begins", F.when(F.coalesce(touches, F.lit(False)), 0).otherwise(1)).withColumn("run", F.sum("begins").over(window))


def _merged(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("pages").alias("pages"),
                                          F.min("first_asked").alias("first_asked"), F.max("last_asked").alias("last_asked")).drop("run")


def runs_of_equal_receipt(numbers: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``first, last, pages, first_asked, last_asked`` of the longest runs of consecutive numbers with equal ``pages``.

    Runs are found within buckets of numbers; only those at the edge of a bucket, two for
    each at most, are then joined across buckets.  ``numbers`` is used twice.
    """
    single = numbers.select(F.col("number").alias("first"), F.col("number").alias("last"), "pages", "first_asked", "last_asked",
                            F.floor(F.col("number") / bucket).alias("bucket"))
    within = _merged(_joined(single, Window.partitionBy("bucket").orderBy("first")), "bucket")
    at_edge = (F.col("first") == F.col("bucket") * bucket) | (F.col("last") == (F.col("bucket") + 1) * bucket - 1)
    across = _merged(_joined(within.where(at_edge).drop("bucket"), Window.orderBy("first")))
    return within.where(~at_edge).drop("bucket").unionByName(across)
