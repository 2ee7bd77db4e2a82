import math

import numpy as np
import pytest

from tessera.llm.spectral_whitening import leading_pairs, whiten


def plain(vectors, scale, offset):
    """Distinct grid vectors, their mean, and the eigenpairs of the whole covariance, largest first."""
    grid = np.array(sorted({tuple(math.floor(scale * c) + offset for c in v) for v in vectors}))
    centred = grid - grid.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / len(grid))
    return grid, values[::-1], found[:, ::-1]


def test_equals_a_full_decomposition(spark):
    """Made-up vectors with a falling spectrum, repeated rows, and vectors that cannot be used."""
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((400, 20)) * 0.9 ** np.arange(20)).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(7, vectors[7], "x"), (None, vectors[8], "x")]
    odd = [(900, None, "x"), (901, [None] * 20, "x"), (902, [float("nan")] * 20, "x"), (903, [float("inf")] * 20, "x"), (904, [1.0], "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, grid string").repartition(4)
    got = whiten(table, components=5, offset=1_000_000).collect()
    grid, values, found = plain(vectors, 64, 1_000_000)
    n, sums = len(grid), [int(s) for s in grid.sum(axis=0)]
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in got) == sorted((i is None, i or 0) for i, _, _ in rows)
    signs = None
    for r in sorted(got, key=lambda r: -1 if r.vec_id is None else r.vec_id):
        x = [math.floor(64 * c) + 1_000_000 for c in vectors[8 if r.vec_id is None else r.vec_id]]
        want = (np.array(x) - grid.mean(axis=0)) @ found[:, :5] / np.sqrt(values[:5])
        signs = np.sign(want * r.whitened) if signs is None else signs
        assert np.allclose(signs * r.whitened, want, atol=1e-8)
        assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
        assert np.allclose(r.explained, values[:5] / values.sum(), rtol=1e-10)
        assert r.identity_error < 1e-9 and r.residual < 1e-10


@pytest.mark.parametrize("spectrum", [
    np.linspace(2, 1, 80), 0.5 ** np.arange(80), np.ones(80), np.append(np.ones(9), np.zeros(71)), np.append([1e9], np.linspace(2, 1, 79))])
def test_leading_pairs_of_many_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((80, 80)))[0]
    covariance = turn * spectrum @ turn.T
    values, vectors, residual = leading_pairs(lambda block: covariance @ block, 80, 8)
    assert np.allclose(values, spectrum[:8], atol=1e-12 * spectrum[0])
    assert np.allclose(vectors.T @ vectors, np.eye(8)) and residual < 1e-12 + 1e-16 * spectrum[0] / spectrum[7]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [None], [[]], [[1e300, 1.0], [-1e300, 5.0]]])
def test_odd_tables(spark, vectors):
    """No variance gives no rows; huge entries are held at the edge of the grid."""
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = whiten(table).collect()
    assert len(got) == (2 if vectors and vectors[0] and vectors[0][0] == 1e300 else 0)
    assert all(len(r.whitened) == 1 and abs(abs(r.whitened[0]) - 1) < 1e-9 and r.deviation is None for r in got)
