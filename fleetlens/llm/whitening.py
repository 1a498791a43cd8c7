"""Whitening of embeddings with exact statistics.

Vectors are rounded to integers, so their scatter matrix is an exact sum, however many
tasks add to it and in whatever order.  Its eigenvalues are the roots of its characteristic
polynomial, which is put together from residues: modulo each of many primes the matrix is
brought to Hessenberg form, and the Chinese remainder theorem joins the results.  Roots are
isolated by counting sign changes and refined to 128 binary places; inverse iteration in the
null space of the shifted matrix gives the components.  Equal input thus gives equal
components on every cluster, and close eigenvalues are told apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stored

# Integers are multiplied as digits of so many bits, whose products add up exactly in doubles.
DIGIT = 20
ROWS_AT_ONCE = 4096
PLACES = 128


class Components(NamedTuple):
    """Statistics of ``n`` integer vectors: their sums, unit eigenvectors, and eigenvalues of ``n * n`` times the covariance."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: list[float]
    trace: int


def _matrix(column: pa.Array, n_rows: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(n_rows, -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of any two entries of ``(1, x)``, as parts that count ``2 ** shift`` each."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            rows = np.column_stack([np.ones(part.num_rows, np.int64), _matrix(part.column(0), part.num_rows)])
            digits = []
            while (rows >> DIGIT != rows >> 63).any():
                digits.append(rows & (1 << DIGIT) - 1)
                rows = rows >> DIGIT
            digits.append(rows)
            for i, a in enumerate(digits):
                for j, b in enumerate(digits):
                    sums = (a.astype(float).T @ b.astype(float)).astype(np.int64).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), DIGIT * (i + j))), pa.array(np.arange(len(sums))), pa.array(sums)],
                                                     names=["shift", "cell", "part"])


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of integer vectors in the column ``x``, their sums, and ``n`` times their scatter about the mean, all exact."""
    sums = (vectors.select("x").mapInArrow(_products, "shift long, cell long, part long")
            .groupBy("shift", "cell").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("part")).collect())
    side = width + 1
    total = [[0] * side for _ in range(side)]
    for row in sums:
        total[row["cell"] // side][row["cell"] % side] += int(row["part"]) << row["shift"]
    n, means = total[0][0], total[0][1:]
    return n, means, [[n * total[i][j] - total[0][i] * total[0][j] for j in range(1, side)] for i in range(1, side)]


def _primes(bits: float) -> list[int]:
    """The largest 31-bit primes, as many as give a product of so many bits."""
    found, candidate = [], 2**31 - 1
    while 30.9 * len(found) < bits:
        # Bases 2, 3, 5 and 7 decide primality below 3,215,031,751.
        odd, twos = candidate - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(a, odd, candidate) == 1 or any(pow(a, odd << i, candidate) == candidate - 1 for i in range(twos)) for a in (2, 3, 5, 7)):
            found.append(candidate)
        candidate -= 2
    return found


def residue(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial modulo the prime ``p``, leading coefficient first."""
    h, size = matrix % p, len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        other = k + below[0]
        h[[k, other]] = h[[other, k]]
        h[:, [k, other]] = h[:, [other, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the first k rows and columns, constant first
    leading[0, 0] = 1
    below = np.ones(0, np.int64)
    for k in range(size):
        if k:
            below = np.append(below, 1) * h[k, k - 1] % p
        taken = (leading[:k] * (h[:k, k] * below % p)[:, None] % p).sum(0)
        leading[k + 1] = (np.roll(leading[k], 1) - leading[k] * h[k, k] % p - taken) % p
    return leading[size][::-1]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, leading first, for a symmetric matrix without negative eigenvalues.

    Each prime's residue is work of its own, so Spark spreads the primes over tasks.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # Coefficient k is at most binomial(size, k) * (trace / size) ** k.
    primes = _primes(size * math.log2(2 + trace // size) + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                found = residue(np.array([[x % p for x in row] for row in matrix], np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([found.tolist()])], names=["p", "residue"])

    tasks = spark.range(len(primes), numPartitions=-(-len(primes) // 16)).select(F.element_at(F.lit(primes), F.col("id").cast("int") + 1))
    product, total = math.prod(primes), [0] * (size + 1)
    for row in tasks.mapInArrow(run, "p long, residue array<long>").collect():
        others = product // row["p"]
        weight = others * pow(others, -1, row["p"])
        total = [(x + weight * r) % product for x, r in zip(total, row["residue"], strict=True)]
    return [x - product if 2 * x > product else x for x in total]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, repeats included, when all roots are real.

    These are the sign changes in the coefficients of the polynomial shifted by the bound.
    """
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += bound * shifted[i - 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], k: int) -> tuple[list[int], int]:
    """The ``k`` largest positive roots, or all if fewer, times ``2 ** places``, and ``places``."""
    size = len(polynomial) - 1
    k, places = min(k, roots_above(polynomial, 0)), PLACES
    while True:
        scaled = [x << places * i for i, x in enumerate(polynomial)]
        found: list[int] = []
        for rank in range(k):
            low, high = 0, found[-1] if found else (abs(polynomial[1]) << places) + 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if roots_above(scaled, middle) > rank else (low, middle)
            found.append(high)
        if not found or found[-1] >> places // 2 or places > 64 * size * PLACES:
            return found, places
        places *= 2


def eigenvectors(matrix: list[list[int]], roots: list[int], places: int) -> np.ndarray:
    """A unit eigenvector for each root, at right angles to each other, by inverse iteration on integers."""
    size, bits = len(matrix), 2 * places + 64
    rng = np.random.default_rng(5)
    found: list[np.ndarray] = []
    for root in roots:
        shifted = np.array(matrix, object) * (1 << bits)
        shifted[np.diag_indices(size)] -= root << bits - places
        vector = np.array([int(x) for x in rng.integers(1, 1 << 60, size)], object)
        # The first pass finds the factors, so the others repeat them.
        for _ in range(4):
            vector = vector * (1 << bits) // int(max(abs(vector)))
            vector = _solved(shifted, vector, bits)
            for other in found:
                vector = vector * int(other @ other) - other * int(vector @ other)
            vector = vector >> max(0, int(max(abs(vector))).bit_length() - bits)
        found.append(vector)
    return np.array([[x / math.isqrt(int(v @ v)) for x in v] for v in found]).reshape(len(found), size)


def _solved(matrix: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Solution of a linear system of fixed-point numbers; a pivot of zero counts as the least number."""
    rows = np.column_stack([matrix, right])
    size = len(rows)
    for k in range(size):
        best = k + int(np.argmax(abs(rows[k:, k])))
        rows[[k, best]] = rows[[best, k]]
        rows[k, k] = rows[k, k] or 1
        factors = rows[k + 1 :, k] * (1 << bits) // rows[k, k]
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> bits
    solution = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        solution[k] = (rows[k, size] * (1 << bits) - int(rows[k, k + 1 : size] @ solution[k + 1 :])) // rows[k, k]
    return solution


def fit_components(vectors: DataFrame, width: int, k: int) -> Components:
    """The ``k`` components of greatest variance of integer vectors, fewer where the others have none."""
    n, sums, matrix = scatter(vectors, width) if width else (0, [], [])
    trace = sum(matrix[i][i] for i in range(width))
    if not trace:
        return Components(n, sums, np.empty((0, width)), [], 0)
    roots, places = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), k)
    return Components(n, sums, eigenvectors(matrix, roots, places), [root / (1 << places) for root in roots], trace)


def _whitened(fit: Components, x: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Coordinates of each row on the components, and its exact squared distance from the mean times ``n * n``."""
    reach = max(map(abs, fit.sums), default=0) + fit.n * int(max(x.max(initial=0), -int(x.min(initial=0))))
    if reach**2 * len(fit.sums) < 2**63:
        off = fit.n * x - np.array(fit.sums, np.int64)
        deviation = pa.array((off**2).sum(1)).cast(pa.decimal128(38, 0))
    else:
        off = fit.n * x.astype(object) - np.array(fit.sums, object)
        deviation = pa.array([Decimal(v) if v < 10**38 else None for v in (off**2).sum(1)], pa.decimal128(38, 0))
    # Deviation / n over the root of value / n ** 2.
    return off.astype(float) @ fit.vectors.T / np.sqrt(fit.values), deviation


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 4, scale: int = 256) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: each vector on the ``k`` components of greatest variance.

    Entries are rounded down to whole ``scale``-ths.  Components are fitted on the distinct
    rounded vectors, ``n`` of them, and numbered from 1; those without variance are left out,
    so fewer than two distinct vectors give no rows.  ``deviation`` is the squared distance
    from the mean times ``n * n``, null from 10^38 on; ``explained`` is the component's share of the
    variance; ``identity_error`` says how far the covariance of the fitted vectors, whitened,
    is from the identity.  Vectors that are null, hold null or non-finite entries or have
    another length than most distinct ones take no part.  Rows that repeat an id are whitened each;
    a null id stays null.
    """
    spark, entries, limit = vectors.sparkSession, F.col(vector_col).cast("array<double>"), F.lit(float("inf"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    rows = vectors.where(sound).select(F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * float(scale))).alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    usual = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    of_width = F.size("x") == width
    fit = fit_components(distinct.where(of_width), width, k)
    n_found = len(fit.values)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, _ = _whitened(fit, _matrix(batch.column(0), batch.num_rows))
                yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(n_found)], names=[f"c{i}" for i in range(n_found)])

    error = 0.0
    if n_found:
        fitted = distinct.where(of_width).select("x").mapInArrow(coordinates, ", ".join(f"c{i} double" for i in range(n_found)))
        pairs = [F.abs(F.covar_pop(f"c{i}", f"c{j}") - float(i == j)) for i in range(n_found) for j in range(i + 1)]
        error = max(fitted.agg(*pairs).first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.array(fit.values) / float(fit.trace or 1)
        for batch in batches:
            if not batch.num_rows or not n_found:
                continue
            found, deviation = _whitened(fit, _matrix(batch.column(1), batch.num_rows))
            each = pa.array(np.repeat(np.arange(batch.num_rows), n_found))
            component = np.tile(np.arange(n_found), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(each), pa.array(component + 1, pa.int32()), deviation.take(each), pa.array(found.ravel()),
                                              pa.array(share[component])], names=[id_col, "component", "deviation", "whitened", "explained"])

    schema = rows.select(F.col("id").alias(id_col), F.lit(1).alias("component"), F.lit(Decimal(0)).cast("decimal(38,0)").alias("deviation"),
                         F.lit(0.0).alias("whitened"), F.lit(0.0).alias("explained")).schema
    return (rows.where(of_width).mapInArrow(run, schema)
            .select(id_col, "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding on the four components of greatest variance."""
    return whiten(read(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
