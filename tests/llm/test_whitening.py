"""Whitened vectors against numpy's covariance of the distinct vectors, and the odd cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratingtide.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def made(seed: int, n: int, d: int, spread: float = 0.2) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) * spread + 0.3).astype(np.float32).tolist()


@pytest.mark.parametrize("spread", [0.2, 1e7])
def test_whitened_vectors_equal_numpys(spark, spread):
    vectors = made(1, 300, 20, spread)
    odd = [None, [], [1.0] * 19 + [None], [math.nan] * 20, [math.inf] * 20, [1e30] * 20]
    # Repeated vectors, repeated and missing ids; the extra column has the name of one used inside.
    given = list(enumerate([*vectors, *vectors[:100]])) + [(None, vectors[0]), (5, vectors[1])] + [(1000 + i, v) for i, v in enumerate(odd) if v != []]
    frame = spark.createDataFrame([(i, v, "extra") for i, v in given], SCHEMA)
    rows = whitening.whiten(frame, 16).collect()

    sound = [(i, v) for i, v in given if v and all(c is not None and abs(c) < 2**50 for c in v)]
    x = np.floor(64 * np.array([v for _, v in sound], np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = np.cov(fit.T.astype(np.float64), bias=True)
    values, directions = np.linalg.eigh(covariance)
    white = (x - total / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    deviation = [sum((n * int(e) - int(s)) ** 2 for e, s in zip(v, total, strict=True)) for v in x]

    assert len(rows) == 16 * len(sound)
    assert {r.n for r in rows} == {n}
    (error,) = {r.identity_error for r in rows}
    assert 0 <= error < 1e-9
    want = sorted((i is None, i or 0, k + 1, deviation[at], abs(white[at, k])) for at, (i, _) in enumerate(sound) for k in range(16))
    have = sorted((r.vec_id is None, r.vec_id or 0, r.component, int(r.deviation), abs(r.whitened)) for r in rows)
    assert [w[:4] for w in want] == [h[:4] for h in have]
    np.testing.assert_allclose([h[4] for h in have], [w[4] for w in want], atol=1e-7)
    shares = {r.component: r.explained for r in rows}
    np.testing.assert_allclose([shares[k + 1] for k in range(16)], (values[::-1] / values.sum())[:16], rtol=1e-9)


def test_polarised_squares_give_every_covariance():
    x = np.random.default_rng(2).integers(-50, 50, (40, 6))
    squares = whitening.pair_squares(x, np.zeros(6, np.int64))
    for i in range(6):
        for j in range(i + 1, 6):
            assert squares[i, j] - squares[i, i] - squares[j, j] == 2 * (x[:, i] * x[:, j]).sum()


def test_no_vectors_no_variance_and_shorter_vectors(spark):
    frame = lambda rows: spark.createDataFrame([(i, v, "") for i, v in enumerate(rows)], SCHEMA)
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([None, []])).count() == 0
    alike = whitening.whiten(frame([[0.5, 0.25]] * 3)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.identity_error) for r in alike] == [(1, 0, None, None)] * 6
    # The third vector is the second with its last entry, a zero, left out.
    rows = whitening.whiten(frame([[1.0, 0.5], [2.0, 0.0], [2.0]])).collect()
    assert {r.n for r in rows} == {2}
    assert sorted(round(r.whitened, 6) for r in rows if r.component == 1 and r.vec_id > 0) in ([1.0, 1.0], [-1.0, -1.0])
    assert all(r.whitened is None for r in rows if r.component == 2)
