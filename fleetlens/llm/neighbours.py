"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then holds every vector in one of its
leaves.  A query visits leaves best bin first: a priority queue gives the open branch
whose centre is nearest, wherever in the tree it hangs.  How many leaves a query visits
is calibrated: for some queries the true neighbours are found by brute force, and the
visits widen until the leaves visited hold the recall asked for.  Spark then brings each
query to the blocks of its leaves, where distances are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import group_bounds, read, stored

SAMPLE = 20_000
BRANCHES = 8
VECTORS_PER_LEAF = 64
CALIBRATION_QUERIES = 128
# Vectors of a leaf that meet its queries in one task.
BLOCK = 8192


class MeansTree:
    """Nodes with a centre each; a node's children split its sample by k-means."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        self.rng = np.random.default_rng(seed)
        self.centres, self.children, self.leaves = [sample.mean(0) if len(sample) else np.zeros(1)], {}, []
        open_nodes = [(0, sample)]
        while open_nodes:
            node, points = open_nodes.pop()
            centres, nearest = self._means(points) if len(points) > VECTORS_PER_LEAF else ([], None)
            if len(centres) < 2:
                self.leaves.append(node)
                continue
            self.children[node] = np.arange(len(self.centres), len(self.centres) + len(centres))
            for i, child in enumerate(self.children[node]):
                open_nodes.append((int(child), points[nearest == i]))
            self.centres.extend(centres)
        self.centres = np.array(self.centres)

    def _means(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(points[self.rng.permutation(len(points))[:BRANCHES]], axis=0)
        for _ in range(8):
            nearest = closest(points, centres)
            used = np.unique(nearest)
            centres = np.array([points[nearest == i].mean(0) for i in used])
        return centres, closest(points, centres)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf, open_nodes = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node not in self.children:
                leaf[rows] = node
                continue
            nearest = closest(points[rows], self.centres[self.children[node]])
            open_nodes.extend((int(child), rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any())
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        waiting = [(0.0, 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            if node not in self.children:
                yield node
                continue
            children = self.children[node]
            for distance, child in zip(((self.centres[children] - query) ** 2).sum(1), children, strict=True):
                heapq.heappush(waiting, (float(distance), int(child)))


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def matrix(column: pa.Array | pa.ChunkedArray, n_rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(n_rows, -1)


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
    """``query, id, distance`` of each query's ``k`` nearest points, itself left out, ties by id."""
    norms = (points**2).sum(1)
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        rough = norms - 2 * some @ points.T
        for row, query, query_id in zip(rough, some, query_ids[at : at + 256], strict=True):
            row[ids == query_id] = np.inf
            near = np.arange(len(ids)) if len(ids) <= k else np.flatnonzero(row <= np.partition(row, k - 1)[k - 1] + 1e-9 * (1 + norms.max()))
            near = near[ids[near] != query_id]
            distance = np.sqrt(((points[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], distance))[:k]
            yield np.full(len(best), query_id), ids[near][best], distance[best]


def _neighbour_batch(found: list) -> pa.RecordBatch:
    query, ids, distance = (np.concatenate([x[i] for x in found]) if found else np.empty(0) for i in range(3))
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(ids, pa.int64()), pa.array(distance, pa.float64())],
                                      names=["query_id", "id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def exact_neighbours(vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a bounded set of queries among rows of ``id, vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _neighbour_batch([*nearest_rows(queries, query_ids, matrix(batch.column(1), batch.num_rows), batch.column(0).to_numpy(), k)])

    return _best(vectors.select("id", "vector").mapInArrow(run, "query_id long, id long, score double"), k)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            keys, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            ids, points = batch.column("id").to_numpy(), matrix(batch.column("vector"), batch.num_rows) if batch.num_rows else None
            bounds = group_bounds(keys) if batch.num_rows else []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if keys[start] != block:
                    block, held = keys[start], []
                split = start + int((~asks[start:end]).sum())
                if split > start:
                    held.append((ids[start:split], points[start:split]))
                if end > split and held:
                    held = [(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]))]
                    yield _neighbour_batch([*nearest_rows(points[split:end], ids[split:end], held[0][1], held[0][0], k)])

    return run


def neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
               k: int = 10, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest found of every row that ``is_query`` selects.

    Nearest means least Euclidean distance, in double precision; ties go to the smaller id.
    A query's own row is no candidate.  Vectors that are null or all zero, hold null or
    non-finite components, or have another length than most, take no part, nor do rows
    without an id; of rows that repeat an id one takes part, that of the least vector.
    Where fewer than ``k`` candidates exist all are returned.  The tree is fitted on up to
    20,000 vectors and calibrated with up to 128 queries.
    """
    vector = F.col(vector_col).cast("array<double>")
    limit = F.lit(float("inf"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists(vector, lambda x: x != 0)
    rows = (vectors.where(F.col(id_col).isNotNull() & sound).withColumn("asks", F.coalesce(is_query, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), "asks", vector.alias("vector"))
            .groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.vector", "row.asks"))
    rows = stored(rows, "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))

    sample = rows.orderBy(F.xxhash64("id")).select("id", "asks", "vector").limit(SAMPLE).toArrow()
    tree = MeansTree(matrix(sample.column("vector"), sample.num_rows) if sample.num_rows else np.empty((0, 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch.column("vector"), batch.num_rows)) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    placed = stored(rows.select("id", "asks", "vector").mapInArrow(place, "id long, asks boolean, vector array<double>, leaf long"), "leaves")
    sizes = {r["leaf"]: r["n"] for r in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    visits = _calibrated_visits(tree, placed, k, recall)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaves, parts = [], [], []
            for i, query in enumerate(matrix(batch.column("vector"), batch.num_rows) if batch.num_rows else []):
                met = 0
                for n_visited, leaf in enumerate(tree.visits(query)):
                    if n_visited >= visits and met > k:
                        break
                    n = sizes.get(leaf, 0)
                    met += n
                    for part in range(-(-n // BLOCK)):
                        row.append(i)
                        leaves.append(leaf)
                        parts.append(part)
            picked = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([picked.column("id"), picked.column("vector"), pa.array(leaves, pa.int64()), pa.array(parts, pa.int64())],
                                             names=["id", "vector", "leaf", "part"])

    parts = F.element_at(F.create_map(*[F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // BLOCK))]), F.col("leaf")) if sizes else F.lit(1)
    held = placed.withColumn("part", F.pmod(F.xxhash64("id"), parts.cast("long")))
    asked = placed.where("asks").select("id", "vector").mapInArrow(ask, "id long, vector array<double>, leaf long, part long")
    block = F.xxhash64("leaf", "part").alias("block")
    met = held.select(block, F.lit(False).alias("asks"), "id", "vector").union(asked.select(block, F.lit(True), "id", "vector"))
    found = met.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(_search(k), "query_id long, id long, score double")
    return _best(found, k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _calibrated_visits(tree: MeansTree, placed: DataFrame, k: int, recall: float) -> int:
    """The fewest leaves that hold a share of ``recall`` of the true neighbours of some queries."""
    queries = placed.where("asks").orderBy(F.xxhash64("id")).select("id", "vector").limit(CALIBRATION_QUERIES).toArrow()
    if not queries.num_rows:
        return 1
    points, ids = matrix(queries.column("vector"), queries.num_rows), queries.column("id").to_numpy()
    true = exact_neighbours(placed, points, ids, k).join(placed.select("id", "leaf"), "id").select("query_id", "leaf").collect()
    order = {int(i): {leaf: n for n, leaf in enumerate(tree.visits(point), 1)} for i, point in zip(ids, points, strict=True)}
    needed = sorted(order[r["query_id"]][r["leaf"]] for r in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
