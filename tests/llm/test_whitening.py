"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from staypick.llm.whitening import leading_axes, minres, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def test_minres_solves_indefinite_systems_column_by_column():
    draw = np.random.default_rng(4)
    matrix = draw.standard_normal((12, 12))
    matrix = matrix + matrix.T
    want = np.column_stack((draw.standard_normal((12, 2)), np.zeros(12)))
    assert np.allclose(minres(lambda x: matrix @ x, matrix @ want, 12), want)


@pytest.mark.parametrize("dims, widest", [(1, 0), (6, 0), (64, 0), (200, 40)])
def test_axes_match_a_dense_solver(dims, widest):
    draw = np.random.default_rng(dims)
    rows = draw.standard_normal((3000, dims)) * np.linspace(1, 1.5, dims)
    matrix = rows.T @ rows
    values, axes = leading_axes(lambda x: matrix @ x, dims, 8, widest=widest)
    want, exact = np.linalg.eigh(matrix)
    k = min(8, dims)
    assert np.allclose(values, want[::-1][:k], rtol=1e-12)
    assert np.allclose(np.abs((axes * exact[:, ::-1][:, :k]).sum(axis=0)), 1, atol=1e-12)


def test_whitened_rows_match_a_dense_solver(spark):
    draw = np.random.default_rng(9)
    points = (draw.standard_normal((400, 10)) * np.arange(1, 11)).astype(np.float32)
    points[1] = points[0]
    points[2] = 0
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [1.0] * 9]
    rows = [(i, v, 1, "x") for i, v in enumerate([*points.tolist(), *odd])]
    got = sorted(whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect())
    assert [r.vec_id for r in got] == list(range(400))
    grid = np.floor(1024 * points.astype(float)) + 100_000
    centred = grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([r.whitened for r in got])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:8] / values.sum()) and got[0].identity_error < 1e-10
    sums = grid.sum(axis=0).astype(int).tolist()
    assert [int(r.deviation) for r in got] == [sum((400 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in grid.tolist()]


def test_axes_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 3), 5.0, 2.0 * (i % 3)], 1, "x") for i in range(9)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {len(r.whitened) for r in whiten(table).collect()} == {1}
    for few in (table.limit(0), table.filter("vec_id = 1"), table.filter("vec_id % 3 = 1")):
        assert whiten(few).count() == 0
