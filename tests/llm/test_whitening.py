from __future__ import annotations

from itertools import islice

import numpy as np
import pytest

from epicohort.llm.whitening import components, polar, whitened_components


@pytest.mark.parametrize("eigenvalues", [[1, 2, 3], [5, 5, 5, 5], [1e9, 3, 2.999999, 1e-6, 0], [0, 0, 1], np.geomspace(1, 1e-12, 40), [7]])
def test_components_are_the_eigenvectors(eigenvalues):
    values = np.array(sorted(eigenvalues, reverse=True), dtype=float)
    for turned in (False, True):
        basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0] if turned else np.eye(len(values))
        matrix = basis * values @ basis.T
        found = [*components((matrix + matrix.T) / 2)]
        assert [e for e, _ in found] == pytest.approx(values, abs=1e-13 * values[0] * len(values))
        vectors = np.stack([v for _, v in found], axis=1)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]


def test_polar_factor_has_the_signs():
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))[0]
    values = np.array([3, 1e-9, 2, -1e-9, -5, -1])
    assert np.abs(polar(basis * values @ basis.T) - basis * np.sign(values) @ basis.T).max() < 1e-6


def test_same_as_numpy_on_whole_vectors(spark):
    pick = np.random.default_rng(3)
    data = (pick.standard_normal((300, 8)) * [9, 7, 5, 3, 2, 1, 1, 1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), "x") for i in range(50)]
    odd = [(2000, None, "x"), (2001, [None] * 8, "x"), (2002, [float("nan")] * 8, "x"), (2003, [float("inf")] + [0.0] * 7, "x"), (2004, [], "x"), (2005, [1.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, x string").repartition(5)
    found = whitened_components(frame).collect()
    assert len(found) == 4 * len(rows)

    x = np.floor(data.astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    whole, sums = fit.astype(int), fit.astype(int).sum(axis=0)
    for r in found:
        row = x[r.vec_id if r.vec_id < 1000 else 0]
        assert r.n == len(fit) and r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
        value = (row - fit.mean(axis=0)) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9
    assert whole.shape[1] == 8 and len([*islice(components(np.eye(3)), 2)]) == 2


def test_large_numbers_stay_exact_and_small_tables_work(spark):
    schema = "vec_id bigint, embedding array<double>"
    far = spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (None, [-1e9, 1.0])], schema)
    found = whitened_components(far).collect()
    assert {r.deviation for r in found} == {(2 * 256 * 10**9) ** 2 + 256**2}
    assert len(found) == 3  # two points lie on one line
    assert whitened_components(far.where("vec_id = 1")).collect() == []
    assert whitened_components(far.where("vec_id > 9")).collect() == []
