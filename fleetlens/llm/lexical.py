"""Ranked lexical search of all documents for a set of items, scoring equal bags once.

Documents are reduced to how often they hold each term of the items.  Documents that agree
in these counts and in the length term ``m`` of the score form a class: they score alike for
every item.  Each class is scored once, and only the best classes of an item are expanded
to their members, by ascending id.  A text copied a million times costs one row.

Items are taken in blocks of bounded size, so their terms fit every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stored

# Terms are runs of letters, digits and characters beyond ASCII, here as lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Bytes of item texts, and items, taken at once.
BLOCK_BYTES, BLOCK_ITEMS = 1 << 22, 1000
CLASSES_AT_ONCE = 256
BAG = np.dtype([("term", "<u4"), ("count", "<u4")])


def terms(text: str | None) -> Iterator[bytes]:
    """The terms of a text in their order, with only A-Z lower-cased."""
    return (found[0] for found in TERM.finditer((text or "").encode().lower()))


class Items:
    """A block of items, each with its distinct terms, and the vocabulary they make up."""

    def __init__(self, ids: list, texts: list[str | None]):
        bags = [set(terms(text)) for text in texts]
        self.ids = ids
        self.terms = {term: i for i, term in enumerate(sorted(set().union(*bags)))}
        self.holds = np.zeros((len(self.terms), len(ids)))
        for i, bag in enumerate(bags):
            self.holds[[self.terms[term] for term in bag], i] = 1


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES or len(ids) >= BLOCK_ITEMS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def bags(docs: DataFrame, items: Items) -> DataFrame:
    """``id, n, bag`` for each row of ``id, text``: its number of terms, and the counts of those that items hold."""
    vocabulary = items.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                counts = Counter(terms(text.as_py()))
                lengths.append(counts.total())
                known = sorted((vocabulary[term], n) for term, n in counts.items() if term in vocabulary)
                found.append(np.array(known, BAG).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.binary())], names=["id", "n", "bag"])

    return docs.mapInArrow(run, docs.select("id", F.lit(0).cast("long").alias("n"), F.unhex(F.lit("")).alias("bag")).schema)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch hold each term."""
    for batch in batches:
        found, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), BAG)["term"], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["term", "n"])


def _best_classes(items: Items, weights: np.ndarray, k: int):
    """For each item the ``k`` classes of a task with the highest scores, equal ones by their smallest id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items.ids]
        for batch in batches:
            ids, classes = batch.column("id").to_pylist(), batch.column("class").to_pylist()
            for at in range(0, batch.num_rows, CLASSES_AT_ONCE):
                part = batch.slice(at, CLASSES_AT_ONCE)
                held = [np.frombuffer(bag, BAG) for bag in part.column("bag").to_pylist()]
                row = np.repeat(np.arange(len(held)), [len(bag) for bag in held])
                m = np.repeat(part.column("m").to_numpy(), [len(bag) for bag in held])
                bag = np.concatenate(held)
                count = bag["count"].astype(np.int64)
                worth = np.zeros((len(held), len(weights)))
                worth[row, bag["term"]] = weights[bag["term"]] * (10**9 * count // (1000 * count + 20 * m))
                # Whole numbers below 2 ** 53, so the sums are exact.
                scores = (worth @ items.holds).astype(np.int64)
                for i in range(len(items.ids)):
                    own = scores[:, i]
                    least = best[i][-1][0] if len(best[i]) >= k else 1
                    found = [(int(own[j]), ids[at + j], classes[at + j]) for j in np.flatnonzero(own >= max(1, least))]
                    if found:
                        best[i] = sorted([*best[i], *found], key=lambda x: (-x[0], x[1] is not None, x[1] or 0, x[2]))[:k]
        rows = [(i, score, first, name) for i, own in enumerate(best) for score, first, name in own]
        item, score, first, name = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, score, first, name)], names=["item", "score", "first", "class"])

    return run


def search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """``item, rank, id, score`` for the items of a block, numbered from 0."""
    held = stored(bags(docs, items), "bags")
    n_docs, n_terms = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(items.terms))
    for row in held.select("bag").mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["n"] + 1)))

    m = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L")
    found = held.where("length(bag) > 0").select("id", "bag", m.alias("m"), F.monotonically_increasing_id().alias("row"))
    # The hash brings equal classes together; the bag and m themselves tell them apart.
    same = Window.partitionBy(F.xxhash64("bag", "m"), "bag", "m").orderBy("id", "row")
    members = (found.withColumn("place", F.row_number().over(same)).withColumn("class", F.first("row").over(same))
               .where(F.col("place") <= k))
    members = stored(members.select("class", "place", "id", "m", F.when(F.col("place") == 1, F.col("bag")).alias("bag")), "classes")

    scored = members.where("place = 1").select("class", "id", "m", "bag").mapInArrow(_best_classes(items, weights, k), "item long, score long, first long, class long")
    rank = lambda *order: F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *order))
    best = scored.withColumn("rank", rank("first", "class")).where(F.col("rank") <= k).drop("rank")
    expanded = best.join(members.select("class", "place", "id"), "class").withColumn("rank", rank("id", "class", "place")).where(F.col("rank") <= k)
    return stored(expanded.select("item", "rank", "id", "score"), "ranks")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, id, score``: the ``k`` documents that score highest for each item, ranked from 1.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, in whole texts,
    with only A-Z lower-cased; a null text has none.  A term counts more the fewer documents
    hold it, with diminishing returns for repeats and less in documents of many terms; the
    score is a whole number.  Documents without a term of the item don't score.  Equal scores
    go by ascending id, null first.  Rows of documents that repeat an id are ranked each;
    rows of items that repeat an id have ranks of their own.  Ids of documents are integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = items.schema[item_id_col].dataType.simpleString()
    found = [spark.createDataFrame([], f"item long, rank int, id long, score long, item_id {kind}")]
    for block in item_blocks(items, item_id_col, item_text_col):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")
        found.append(search_block(texts, block, k).join(F.broadcast(names), "item"))
    return reduce(DataFrame.unionByName, found).select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 stored documents that match each benchmark item best."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
