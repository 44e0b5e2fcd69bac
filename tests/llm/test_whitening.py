"""Whitening of embedding vectors against an eigendecomposition of exact numbers."""

from fractions import Fraction

import numpy as np
import pytest

from cardwatch.llm.queries import whitened_embeddings
from cardwatch.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, whitened string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "key", None) for i, v in rows], SCHEMA)


def brute_force(vectors):
    """Exact covariance of the fixed-point vectors, and their deviations."""
    x = np.floor(np.float32(vectors).astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    away = n * x - sums
    exact = [[float(Fraction(int(sum(int(a) * int(b) for a, b in zip(p, q))), n ** 3)) for q in away.T] for p in away.T]
    return away, np.array(exact), [int(sum(int(a) ** 2 for a in row)) for row in away]


def test_components_of_nearly_dependent_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 6)) * [300, 80, 20, 5, 1, 0.3]
    vectors = np.c_[base, base[:, 0] * 2 + rng.normal(size=400) * 0.05, base[:, 1] - base[:, 2]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (1, rows[1][1]), (900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8),
           (904, [float("inf")] * 8), (905, [1.0, 2.0])]
    table(spark, rows + odd).repartition(7).write.parquet(str(tmp_path / "embeddings.parquet"))
    used = np.r_[vectors, vectors[:2]]
    away, covariance, deviations = brute_force(used)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == len(used) * 8 and set(found.component) == set(range(1, 9))
    assert (found.n == 402).all() and found.identity_error.max() < 1e-8
    assert sorted(found[found.component == 1].deviation) == sorted(deviations)
    assert np.allclose(found.drop_duplicates("component").sort_values("component").explained, values / values.sum(), rtol=1e-7)
    for k in range(8):
        got = found[(found.component == k + 1) & (found.vec_id > 1)].sort_values("vec_id").whitened.to_numpy()
        want = (away / 402 @ axes[:, k] / np.sqrt(values[k]))[2:400]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-5


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(6)
    flat = [(i, [float(a), float(a), 3.0, float(b)]) for i, (a, b) in enumerate(rng.integers(-50, 50, (60, 2)))]
    docs = table(spark, flat)
    model = fit_whitening(docs)
    assert model.components.shape == (4, 2) and identity_error(docs, model) < 1e-9
    assert whiten(docs, model).count() == 60


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_components(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path))
    assert found.isEmpty() and found.columns[:3] == ["vec_id", "component", "n"]
