"""Near-duplicate documents by circulant MinHash, each link confirmed on the whole shingle sets.

A signature needs two permutations only: one scatters the shingles, the other,
shifted by one place for each coordinate, supplies every minimum.  The work then
narrows in steps, none of which lists the pairs of a group:

1. texts with equal shingle sets become one representative;
2. representatives sharing a band of their signatures meet in bounded blocks,
   where signatures that could belong to similar sets are joined into clusters;
3. only clustered texts are read again, and their whole sets compared until it is
   known which belong together.

Members already joined are not compared again, so a large group of copies costs
about one comparison a member.  A pair at the threshold escapes the bands and the
signature test with a probability of about one in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.shingles import Shingler, mixed
from fleetlens.llm.tables import group_bounds, numbered, read, stored, whole_groups

COORDINATES = 128
BAND_ROWS = 4
PLACES = 1 << 20
# Bounds of a block: signatures compared at once, shingles compared at once.
SIGNATURES_PER_BLOCK = 4096
SHINGLES_PER_BLOCK = 2_000_000


class CirculantSigner:
    """All signature coordinates from one scattering and one circularly shifted permutation."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(PLACES).astype(np.int32)
        ranks = rng.permutation(PLACES).astype(np.uint32)
        circle = np.concatenate([ranks, ranks[:COORDINATES]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(circle, COORDINATES)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(COORDINATES, PLACES, np.uint32)
        for at in range(0, len(shingles), 2048):
            places = self.scatter[(shingles[at : at + 2048] >> np.uint64(44)).astype(np.int64)]
            np.minimum(least, self.shifted[places].min(0), out=least)
        return least

    @staticmethod
    def bands(signatures: np.ndarray) -> np.ndarray:
        """A 64-bit key for each band of each signature."""
        rows = signatures.reshape(len(signatures), -1, BAND_ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
        for k in range(BAND_ROWS):
            keys = mixed(keys * np.uint64(PLACES) + rows[:, :, k])
        return keys.view(np.int64)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signer = Shingler(width), CirculantSigner()
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingler.sets(batch.column(1)):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(signer.signature(shingles))
            if not sizes:
                continue
            signatures = np.array(signatures)
            bands = signer.bands(signatures)
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel())
            sketches = [x.tobytes() for x in signatures.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(sketches, pa.binary())],
                names=["id", "n_shingles", "set_key", "bands", "sketch"])

    return run


def _may_link(percent: int):
    """Join the signatures of each block that agree in as many places as similar sets may."""
    share = percent / 100
    least = int(COORDINATES * share - 4.7 * (COORDINATES * share * (1 - share)) ** 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            ids = table.column("id").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            bounds = group_bounds(table.column("block").to_numpy())
            twos = bounds[:-1][np.diff(bounds) == 2]
            alike = twos[(sketches[twos] == sketches[twos + 1]).sum(1) >= least]
            found = [np.stack([ids[alike], ids[alike + 1]])]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start > 2:
                    found.append(_joined(ids, np.arange(start, end),
                                         lambda i, left: (sketches[left] == sketches[i]).sum(1) >= least))
            links = np.concatenate(found, 1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    return run


def _joined(ids: np.ndarray, left: np.ndarray, linked) -> np.ndarray:
    """Links from the first member of each connected part to its others, each member searched from once."""
    found = []
    while len(left) > 1:
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            hit = linked(waiting.pop(), left)
            if hit.any():
                new, left = left[hit], left[~hit]
                waiting.extend(new)
                found.append(np.stack([np.full(len(new), ids[root]), ids[new]]))
    return np.concatenate(found, 1) if found else np.empty((2, 0), np.int64)


def _shingled(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sets = pa.array([x.tobytes() for x in shingler.sets(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], names=["cluster", "id", "shingles"])

    return run


def _do_link(percent: int):
    """Links confirmed on the whole shingle sets of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            ids = table.column("id").to_numpy()
            bounds = group_bounds(table.column("block").to_numpy())
            column = table.column("shingles")
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.frombuffer(x, np.uint64) for x in column.slice(start, end - start).to_pylist()]
                links = _joined(ids[start:end], np.arange(end - start), SetIndex(sets, percent))
                if links.size:
                    yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    return run


class SetIndex:
    """Tells which sets of a block are similar to a given one, exactly."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(x) for x in sets])
        values, self.codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.marked = np.zeros(len(values), bool)
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)
        shared = times[self.codes] > 1
        self.left_codes, self.left_owners = self.codes[shared], self.owners[shared]
        self.n_left = len(sets)

    def __call__(self, i: int, left: np.ndarray) -> np.ndarray:
        if len(left) < self.n_left / 2:
            stay = np.zeros(len(self.sizes), bool)
            stay[left] = True
            keep = stay[self.left_owners]
            self.left_codes, self.left_owners, self.n_left = self.left_codes[keep], self.left_owners[keep], len(left)
        own = self.codes[self.bounds[i] : self.bounds[i + 1]]
        self.marked[own] = True
        common = np.bincount(self.left_owners[self.marked[self.left_codes]], minlength=len(self.sizes))[left]
        self.marked[own] = False
        return 100 * common >= self.percent * (self.sizes[i] + self.sizes[left] - common)


def in_blocks(members: DataFrame, group: str, n_blocks: Column) -> DataFrame:
    """Give members a ``block`` such that any two of a group meet in one, and sort by it.

    A group of one block stays together; a larger one is dealt into parts, and each
    two of the parts form a block.
    """
    part = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    other = F.explode(F.expr("filter(sequence(0, n_blocks - 1), x -> n_blocks = 1 or x <> part)"))
    return (members.withColumn("n_blocks", n_blocks.cast("long")).withColumn("part", part).withColumn("other", other)
            .withColumn("block", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
            .drop("n_blocks", "part", "other", group)
            .repartition("block").sortWithinPartitions("block"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """``id, n_shingles, component_id`` for each row of ``docs``.

    Two texts are linked when their sets of ``width``-word shingles overlap by
    ``percent`` of their union or more; ``component_id`` is the smallest id that links
    lead to, the row's own included.  A null or wordless text has no shingles and no
    links.  A null id keeps its row with a null component, which no other row joins.
    Rows that repeat an id count as one document with several texts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(docs.mapInArrow(_sign(width), "id long, n_shingles long, set_key binary, bands array<long>, sketch binary"), "signed")
    worded = signed.where("n_shingles > 0 and id is not null")
    sets = worded.groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    sets = stored(sets, "sets")

    banded = sets.select("id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(met, "band").join(sets.select("id", "sketch"), "id")
    maybe = in_blocks(members, "band", F.ceil(F.col("n") / SIGNATURES_PER_BLOCK)).select("block", "id", "sketch")
    clusters = components(maybe.mapInArrow(_may_link(percent), "a long, b long"))
    clusters = stored(clusters.toDF("id", "cluster"), "clusters")

    texts = docs.join(clusters.hint("shuffle_hash"), "id").select("cluster", "id", "text")
    shingled = texts.mapInArrow(_shingled(width), "cluster long, id long, shingles binary")
    sizes = (clusters.join(sets.select("id", "n_shingles"), "id").groupBy("cluster")
             .agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).alias("n")))
    blocks = in_blocks(shingled.join(sizes, "cluster"), "cluster", F.col("n")).select("block", "id", "shingles")
    linked = components(blocks.mapInArrow(_do_link(percent), "a long, b long")).toDF("id", "component_id")

    named = sets.select("set_key", "id").join(linked, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    return (signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to; the smallest id stays."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, that of the smallest id; a row without an id stays only where no other has one."""
    rows, row = numbered(docs)
    found = stored(near_duplicates(rows, row).join(rows.select(row, "doc_id"), row), "near_copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", row)).alias("first")
    kept = found.groupBy("component_id").agg(first).select(f"first.{row}")
    dropped = found.select(row).join(kept, row, "left_anti")
    return rows.join(dropped, row, "left_anti").drop(row)
