import numpy as np
import pytest

from barsmith.llm.whitening import largest_roots, null_vectors, polynomial_modulo, whiten


def test_whitened_vectors_match_floating_point_components(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 6)) * [9, 7, 5, 3, 2, 1]
    vectors[:, 5] = 0.5  # a direction without variance gives no component
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows += [(100 + i, v, "clash") for i, v in enumerate(odd)] + [(200, rows[0][1], "clash")] * 5
    found = whiten(spark.createDataFrame(rows, "vec_id long, e array<double>, n string"), "e").collect()
    assert sorted(r.row.vec_id for r in found) == [*range(80), *[200] * 5]
    x = np.floor(vectors * 64).astype(np.int64)
    values, components = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = (x - x.mean(axis=0)) @ components[:, :0:-1] / np.sqrt(values[:0:-1])
    for r in found:
        i = r.row.vec_id % 200
        assert np.abs(r.whitened) == pytest.approx(np.abs(want[i]), abs=1e-9)
        assert r.n == 80 and r.deviation == ((80 * x[i] - x.sum(axis=0)) ** 2).sum()
        assert r.explained == pytest.approx(values[:0:-1] / values.sum()) and r.identity_error < 1e-12


def test_no_vectors_and_one_vector(spark):
    schema = "vec_id long, e array<float>"
    assert whiten(spark.createDataFrame([], schema), "e").collect() == []
    [row] = whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema), "e").collect()
    assert (row.n, row.deviation, row.whitened) == (1, 0, [])


def test_repeated_roots_get_a_full_set_of_vectors():
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]])  # three times an orthogonal matrix
    matrix = (turn @ np.diag([5, 5, 2]) @ turn.T).astype(object)  # eigenvalues 45, 45 and 18
    p = 2_147_483_647
    polynomial = [int(c) - p if c > p // 2 else int(c) for c in polynomial_modulo(matrix, p)]
    assert polynomial == [-45 * 45 * 18, 45 * 45 + 2 * 45 * 18, -108, 1]
    roots = largest_roots(polynomial, 3)
    assert [(round(r / 2**128, 9), n) for r, n in roots] == [(45, 2), (18, 1)]
    vectors = np.array([v for r, n in roots for v in null_vectors(matrix, r, n)])
    assert vectors @ vectors.T == pytest.approx(np.eye(3), abs=1e-12)
    assert matrix.astype(float) @ vectors.T == pytest.approx(vectors.T * [45, 45, 18], abs=1e-9)
