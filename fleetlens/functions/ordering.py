"""Ordered per-vehicle computations that stay balanced when one key is huge.

A window ``partitionBy("vin")`` sends all rows of a vehicle to one task.  The
ping log holds a placeholder VIN reported by many unprovisioned units at once,
so one key can hold a large share of all rows.  The helpers here partition by
``(key, bucket)`` instead, where ``bucket`` is a coarse, order-preserving slice
of the ordering (event time or arrival time), and repair the first row of
each bucket from a small per-bucket summary table:

1. the row-level window runs per ``(key, bucket)``;
2. a partial-aggregated ``groupBy(key, bucket)`` keeps one summary per bucket;
3. a window over the summaries (one row per bucket, so bounded by the time
   span, not by the data volume) carries values across bucket boundaries;
4. the summaries are joined back on ``(key, bucket)``, which is the partitioning
   the row-level window already produced, so the big side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of a vehicle's pings: event time, then the remaining fields so that
# ties are broken the same way on every run.
PING_ORDER = ("time", "sequence", "latitude", "longitude")

# Default bucket widths in seconds.  Ordinary vehicles report every 30 s, so
# five-minute buckets keep the summary table ten times smaller than the pings
# while slicing a hot key into many balanced tasks.
EVENT_BUCKET_SECONDS = 300
ARRIVAL_BUCKET_SECONDS = 60
# Buckets that one task puts in order when there are no keys to part them by.
BUCKETS_PER_TASK = 1000


def time_bucket(seconds_col, width_seconds: float) -> Column:
    c = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return F.floor(c / float(width_seconds))


def arrival_bucket(ts_col, width_seconds: float) -> Column:
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_micros(c) / float(width_seconds * 1_000_000))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    once: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` must never decrease
    along that order.  The first row of each key gets nulls.  With ``once`` equal
    rows count as one; they meet in the slice of their key anyway.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    # The slice of a key is one value that is never null.  So neither side of the join below gets a
    # filter of its own, and rows and summaries are made from one exchange of the same rows.
    columns = [F.col(f"_part.{c}").alias(c) if c in (*keys, bucket) else F.col(c) for c in df.columns]
    dealt = df.select(F.struct(*keys, bucket).alias("_part"), *[c for c in df.columns if c not in (*keys, bucket)]).repartition("_part")
    rows = (dealt.distinct() if once else dealt).withColumn("_prev", F.lag(F.struct(*carry)).over(Window.partitionBy("_part").orderBy(*order)))

    last = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    summaries = dealt.groupBy("_part").agg(F.max(last).alias("_last"))
    wb = Window.partitionBy(*[f"_part.{k}" for k in keys]).orderBy(f"_part.{bucket}")
    before = summaries.select("_part", F.lag("_last").over(wb).alias("_before"))

    joined = rows.join(before, "_part", "left")
    first_in_bucket = F.col("_prev").isNull()
    return joined.select(
        *columns,
        *[F.when(first_in_bucket, F.col("_before")[f"_c{i}"]).otherwise(F.col("_prev")[c]).alias(prefix + c)
          for i, c in enumerate(carry)],
    )


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: Column,
    name: str = "prior_max",
    levels: int = 2,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the earlier rows of the same keys.

    Rows are ordered by ``bucket`` then ``order``; every row before the current
    one in that order counts.  Null when no earlier row exists.  Without keys
    the bucket summaries are themselves taken in wider buckets, down to
    ``levels`` of them, so no task orders all summaries.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn("_v", value)
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_within", F.max("_v").over(w))

    summaries = base.groupBy(*keys, bucket).agg(F.max("_v").alias("_bmax"))
    if keys or levels == 1:
        wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        before = summaries.select(*keys, bucket, F.max("_bmax").over(wb).alias("_before"))
    else:
        wide = summaries.withColumn("_wide", F.floor(F.col(bucket) / BUCKETS_PER_TASK))
        before = prior_max(wide, [], "_wide", [bucket], F.col("_bmax"), "_before", levels - 1).select(bucket, "_before")
    joined = rows.join(before, [*keys, bucket], "left")
    return joined.select(*df.columns, F.greatest("_within", "_before").alias(name))
