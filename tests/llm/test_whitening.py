"""Eigenpairs and whitened vectors against NumPy's dense solver."""

import numpy as np
import pytest

from tallyhouse.llm.spectrum import count_above, leading_pairs
from tallyhouse.llm.whitening import whiten


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_leading_pairs(size):
    half = np.random.default_rng(size).standard_normal((size, 2 * size))
    matrix = half @ half.T
    values, vectors = leading_pairs(matrix, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert count_above(matrix, float(values[-1]) * (1 + 1e-9)) == len(values) - 1


def test_equal_and_absent_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))
    values, vectors = leading_pairs(turn @ np.diag([3.0, 1, 1, 1, 0]) @ turn.T, 5)
    assert np.allclose(values, [3, 1, 1, 1])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert len(leading_pairs(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    points = (rng.standard_normal((60, 4)) * [9, 5, 2, 1]).astype(int) + 1_000_000
    rows = [(i, [int(v) for v in p], "x") for i, p in enumerate(points)]
    rows += [rows[0], (100, rows[1][1], "x"), (101, None, "x")]
    table = spark.createDataFrame(rows, "id bigint, v array<bigint>, n string")
    got = sorted(whiten(table, "id", "v", 3).collect())
    fit = np.unique(points, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:3], axes[:, ::-1][:, :3]
    assert len(got) == 62 * 3
    for row in got:
        x = np.array(dict((i, v) for i, v, _ in rows)[row.id])
        k = row.component - 1
        assert (row.n, row.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert abs(abs(row.whitened) - abs((x - sums / n) @ axes[:, k]) / values[k] ** 0.5) < 1e-6
        assert row.identity_error < 1e-10
    assert whiten(table.where("id is null"), "id", "v").count() == 0
    assert whiten(table.where("id = 1"), "id", "v").count() == 0
    short = spark.createDataFrame([(1, [4, 0]), (2, [4]), (3, [6]), (4, [])], "id bigint, v array<bigint>")
    assert [r.n for r in whiten(short, "id", "v").collect()] == [3] * 4
