"""Mixing sources to target weights by pivotal rounding of copy numbers.

A source's target over its size is the number of copies each of its documents should
have, a whole part and a fraction.  Pivotal rounding turns the fractions into whole
copies: two partners exchange words, in a random direction that keeps both fair, until
one of them has no fraction left.  The words stay the same in every exchange.  Within a
block of bounded size each document, the longest first, is paired with all shorter ones
together, so that what a block leaves over is the fraction of a short document.  Those
go on to the next levels of a tree and are paired with each other, up to one block for
each source; a source so misses its target by part of a short document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import match, read, stored, unused

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
# A document in the exchange: its fraction, its words, and a random number for this level.
UNIT = "struct<size:bigint,draw:double,id:bigint,part:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most_copies: float = 2) -> DataFrame:
    """``source, n_docs, source_size, target`` for each source, from rows of ``source, size``.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``total`` times all words.  A target stops at ``most_copies`` times its source; the
    excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
    # From the source that fills first on: what is left to share, over the weights left.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(total) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("most") <= F.col("level") * F.col("weight")
    sources = sources.withColumn("level", level)
    share = F.max(F.when(~full, F.col("level"))).over(everything)
    return sources.select("source", "n_docs", "source_size", F.when(full, F.col("most")).otherwise(share * F.col("weight")).alias("target"))


def _settle_block(units: Column) -> Column:
    """Pair each unit of a block with all later ones, which share one fraction ``p``."""
    rest = "(acc.rest - unit.size)"
    gain = f"least((1 - acc.p) * unit.size, acc.p * {rest})"
    loss = f"least(acc.p * unit.size, (1 - acc.p) * {rest})"
    as_unit = lambda p: f"named_struct('size', unit.size, 'draw', unit.draw, 'id', unit.id, 'part', unit.part, 'p', cast({p} as double))"
    state = lambda p, open_, done: f"named_struct('p', cast({p} as double), 'rest', {rest}, 'open', {open_}, 'done', {done})"
    settled = lambda copies, p: state(p, "acc.open", f"concat(acc.done, array({as_unit(copies)}))")
    left = lambda own, p: state(p, as_unit(own), "acc.done")
    return F.expr(f"""
        aggregate(units,
            named_struct('p', units[0].p, 'rest', aggregate(units, 0L, (sum, unit) -> sum + unit.size),
                         'open', cast(null as {UNIT}), 'done', cast(array() as array<{UNIT}>)),
            (acc, unit) -> CASE
                WHEN acc.p <= 0 THEN {settled(0, 0)}
                WHEN acc.p >= 1 THEN {settled(1, 1)}
                WHEN unit.draw * ({gain} + {loss}) <= {loss} THEN
                    CASE WHEN (1 - acc.p) * unit.size <= acc.p * {rest}
                         THEN {settled(1, f"acc.p - (1 - acc.p) * unit.size / {rest}")}
                         ELSE {left(f"acc.p + acc.p * {rest} / unit.size", 0)} END
                WHEN acc.p * unit.size <= (1 - acc.p) * {rest} THEN {settled(0, f"acc.p + acc.p * unit.size / {rest}")}
                ELSE {left(f"acc.p - (1 - acc.p) * {rest} / unit.size", 1)} END,
            acc -> named_struct('open', acc.open, 'done', acc.done))""")


def _exchange(units: Column) -> Column:
    """Pair a block's units with each other: ``open``, the unit left over, and ``done``."""
    open_, unit = "acc.open", "unit"
    gain = f"least((1 - {open_}.p) * {open_}.size, {unit}.p * {unit}.size)"
    loss = f"least({open_}.p * {open_}.size, (1 - {unit}.p) * {unit}.size)"
    gains = f"({unit}.draw * ({gain} + {loss}) <= {loss})"
    as_unit = lambda of, p: f"named_struct('size', {of}.size, 'draw', {of}.draw, 'id', {of}.id, 'part', {of}.part, 'p', cast({p} as double))"
    pair = lambda settled, p, rest, q: f"named_struct('settled', {as_unit(settled, p)}, 'open', {as_unit(rest, q)})"
    step = f"""
        CASE WHEN {gains} THEN
            CASE WHEN (1 - {open_}.p) * {open_}.size <= {unit}.p * {unit}.size
                 THEN {pair(open_, 1, unit, f"{unit}.p - (1 - {open_}.p) * {open_}.size / {unit}.size")}
                 ELSE {pair(unit, 0, open_, f"{open_}.p + {unit}.p * {unit}.size / {open_}.size")} END
        ELSE
            CASE WHEN {open_}.p * {open_}.size <= (1 - {unit}.p) * {unit}.size
                 THEN {pair(open_, 0, unit, f"{unit}.p + {open_}.p * {open_}.size / {unit}.size")}
                 ELSE {pair(unit, 1, open_, f"{open_}.p - (1 - {unit}.p) * {unit}.size / {open_}.size")} END
        END"""
    return F.expr(f"""
        aggregate(slice(units, 2, size(units)), named_struct('open', units[0], 'done', cast(array() as array<{UNIT}>)),
            (acc, unit) -> transform(array({step}), x -> named_struct('open', x.open, 'done', concat(acc.done, array(x.settled))))[0])""")


def rounded_copies(units: DataFrame, seed: int = 5) -> DataFrame:
    """``source, id, size, extra``: 1 or 0 for each row of ``source, id, size, p``; a source has one ``p``."""
    group = ["source", "part"]
    size = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("n_parts"))
    most = size.agg(F.max("n_parts")).first()[0] or 0
    units = (match(units, size, "source")
             .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "id", "size"), "n_parts")))
    settled, level = [], 0
    while most:
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "id", "size"), F.lit(1 << 40)) / float(1 << 40)
        unit = F.struct("size", draw.alias("draw"), F.col("id").cast("long").alias("id"), F.col("part").cast("long").alias("part"), "p")
        blocks = units.groupBy(*group).agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))
        blocks = stored(blocks.select(*group, (_exchange if level else _settle_block)(F.col("units")).alias("after")), "exchanged")
        settled.append(blocks.select("source", F.explode("after.done").alias("unit"))
                       .select("source", "unit.id", "unit.size", F.col("unit.p").cast("int").alias("extra")))
        units = blocks.where("after.open is not null").select("source", F.floor(F.col("part") / BLOCK).alias("part"), "after.open.id", "after.open.size", "after.open.p")
        most, level = (0 if most == 1 else -(-most // BLOCK)), level + 1
    last = F.pmod(F.xxhash64(F.lit(seed), F.lit("last"), "id"), F.lit(1 << 40)) / float(1 << 40) < F.col("p")
    return reduce(DataFrame.union, [*settled, units.select("source", "id", "size", last.cast("int").alias("extra"))])


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most_copies: float = 2) -> DataFrame:
    """How many ``copies`` of each row the mix takes, with its ``size``, ``source_size`` and ``target``.

    Sizes are words, runs of anything but ASCII white space.  The same input gives the
    same copies, whatever its order.  A text without words adds nothing to any target and
    takes the nearest whole number of copies.  Null is a source of its own.  Rows that
    repeat an id count each for itself.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, total, most_copies), "targets")
    wanted = (match(sizes, targets, "source")
              .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
              .select("id", "source", "size", "copies"))
    # A fraction within rounding error of a whole number is none.
    near = F.round("copies", 12)
    p = near - F.floor(near)
    whole = wanted.where((F.col("size") == 0) | (p == 0)).select("source", "id", "size", F.round(near).cast("int").alias("copies"))
    rounded = rounded_copies(wanted.where((F.col("size") > 0) & (p > 0)).select("source", "id", "size", p.alias("p")))
    base = targets.select("source", "source_size", "target", F.floor(F.round(F.col("target") / F.col("source_size"), 12)).cast("int").alias("base"))
    mixed = whole.withColumn("extra", F.lit(None).cast("int")).unionByName(rounded.withColumn("copies", F.lit(None).cast("int")))
    return (match(mixed, base, "source")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    F.coalesce("copies", F.col("base") + F.col("extra")).alias("copies")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    return (mix(read(spark, tables_dir, "documents"))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it; rows without an id are mixed one by one as well.

    Rows equal in id, text and source share what the mix takes of them, as evenly as whole copies allow.
    """
    key, copies = unused(docs, "_key"), unused(docs, "_copies")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text", "source"))
    taken = mix(rows.select(F.col(key).alias("key"), "text", "source"), "key").groupBy("key").agg((F.sum("copies") / F.count("*")).alias(copies))
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 40)) / float(1 << 40)
    joined = rows.join(taken.withColumnRenamed("key", key), key).withColumn(copies, F.floor(F.col(copies) + draw).cast("int"))
    return joined.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*[F.col(f"`{c}`") for c in docs.columns])
