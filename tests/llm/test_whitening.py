"""Whitened embeddings against an eigendecomposition of the whole covariance."""

import math

import numpy as np
import pytest

from adpulse.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def exact(vectors, steps=64):
    """Whole-number vectors, their exact mean deviations, and covariance."""
    x = [[math.floor(float(np.float32(c)) * steps) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in x])
    return n, deviation, centred, centred.T @ centred / n


@pytest.mark.parametrize("n, size, kind", [(300, 8, "plain"), (300, 40, "plain"), (20, 40, "plain"), (200, 6, "dependent"), (200, 6, "stretched")])
def test_components_match_the_covariance(spark, n, size, kind):
    x = np.random.default_rng(n + size).normal(0, 1, (n, size))
    if kind == "dependent":
        x[:, 3], x[:, 5] = x[:, 1], 0.5
    if kind == "stretched":
        x *= 10.0 ** np.arange(size)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [float("nan")] * size, "x"), (902, [None] * size, "x"), (903, [1.0], "x"), (904, [], "x"),
           (905, [float("inf")] * size, "x")]
    got = whitened(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    count, deviation, centred, covariance = exact(x.tolist())
    values, axes = np.linalg.eigh(covariance)
    rank = np.linalg.matrix_rank(centred)
    kept = min(32, rank)
    assert len(got) == n * kept and set(got["n"]) == {count}
    assert got["identity_error"].max() < 1e-6 and got["identity_error"].nunique() == 1
    got = got.sort_values(["vec_id", "component"])
    assert got["deviation"].iloc[::kept].astype(object).map(int).tolist() == deviation
    assert np.allclose(got["explained"].to_numpy()[:kept], values[::-1][:kept] / values.sum(), rtol=1e-6)
    z = got["whitened"].to_numpy().reshape(n, kept)
    expected = centred @ axes[:, ::-1][:, :kept] / np.sqrt(values[::-1][:kept])
    assert np.allclose(np.abs((z * expected).mean(axis=0)), 1, atol=1e-6)


def test_tables_without_spread(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)] + [(None, None, "x")], SCHEMA)
    assert whitened(same).count() == whitened(same.limit(0)).count() == whitened(same.limit(1)).count() == 0
    repeated = spark.createDataFrame([(1, [1.0], "x"), (1, [3.0], "x"), (None, [1.0], "x")], SCHEMA)
    assert sorted(round(r["whitened"] ** 2, 6) for r in whitened(repeated).collect()) == [0.5, 0.5, 2.0]
