"""Whitening against plain linear algebra, with ties, missing variance and huge entries."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, x int"


def whitened(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 1) for i, v in rows], SCHEMA)
    return whitening.whiten(table.repartition(3), **options).toPandas()


def check(got, rows, k=4):
    x = {i: [int(Fraction(float(c)) * 256 // 1) for c in v] for i, v in rows}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    off = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)] for v in fit])
    values = np.linalg.eigvalsh(off.T @ off / n)[::-1]
    k = min(k, int((values > 1e-12 * values[0]).sum()))
    assert len(got) == k * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert set(got.component) == set(range(1, k + 1))
    for component, own in got.groupby("component"):
        np.testing.assert_allclose(own.explained, values[component - 1] / values.sum(), rtol=1e-9)
    wide = got.pivot(index="vec_id", columns="component", values="whitened")
    exact = got.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert all(int(exact[i]) == sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in x.items())
    # Whitened rows are the projections on some orthonormal eigenvectors.
    all_off = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x[i], sums, strict=True)] for i in wide.index])
    axes = np.linalg.lstsq(all_off, wide.to_numpy() * np.sqrt(values[:k]), rcond=None)[0]
    np.testing.assert_allclose(axes.T @ axes, np.eye(k), atol=1e-8)
    np.testing.assert_allclose(off.T @ off / n @ axes, axes * values[:k], atol=1e-8 * values[0])


def test_equals_plain_linear_algebra(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=12) * np.arange(1, 13)) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(50)]
    odd = [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("-inf")] * 12), (-5, []), (-6, [1.0] * 3)]
    check(whitened(spark, rows + odd), rows)


@pytest.mark.parametrize("rows", [
    [(i, v) for i, v in enumerate(product((-1, 1), repeat=5))],  # all eigenvalues equal
    [(i, [c, 2 * c, 7, 0]) for i, c in enumerate(range(40))],  # one component
    [(0, [1, 2]), (1, [1, 5])],
    [(i, [2.0**45 * np.sin(i), 2.0**45 * np.cos(i * i), 1.0]) for i in range(50)],  # products beyond 64 bits
], ids=["ties", "line", "two", "huge"])
def test_odd_spreads(spark, rows):
    check(whitened(spark, rows), rows)


def test_no_variance(spark):
    for rows in ([], [(1, [1, 2]), (2, [1, 2])], [(1, [])], [(1, None)]):
        assert len(whitened(spark, rows)) == 0


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(3)
    half = [[int(c) for c in row] for row in rng.integers(-(10**9), 10**9, (7, 5))]
    matrix = [[sum(a * b for a, b in zip(r, s, strict=True)) for s in half] for r in half]  # rank 5 of 7
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for at in (-3, 0, 10**6, 10**18 + 7):
        rows, value = [[Fraction(at * (i == j) - matrix[i][j]) for j in range(7)] for i in range(7)], Fraction(1)
        for k in range(7):  # determinant by elimination
            pivot = next((i for i in range(k, 7) if rows[i][k]), k)
            if pivot != k:
                rows[k], rows[pivot], value = rows[pivot], rows[k], -value
            value *= rows[k][k]
            for i in range(k + 1, 7):
                if rows[k][k]:
                    rows[i] = [a - rows[i][k] / rows[k][k] * b for a, b in zip(rows[i], rows[k], strict=True)]
        assert sum(c * at ** (7 - i) for i, c in enumerate(polynomial)) == value
    assert whitening.roots_above(polynomial, 0) == 5
    cubic = [1, -(3 + 10**12), 3 * 10**12 + 2, -2 * 10**12]  # roots 1, 2 and 10^12
    roots, places = whitening.largest_roots(cubic, 9)
    assert [round(Fraction(r, 1 << places)) for r in roots] == [10**12, 2, 1]


def test_stored_embeddings(spark, tables_odd):
    got = whitening.whitened_embeddings(spark, tables_odd)
    assert got.schema["deviation"].dataType.simpleString() == "bigint"
    assert got.agg(F.max("identity_error")).first()[0] < 1e-9
