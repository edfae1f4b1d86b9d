"""Whitened vectors against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from erp_marts.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def rows_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


def test_equals_numpy(spark):
    rng = np.random.default_rng(1)
    plain = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    odd = [(900, None, 0), (901, [None] + [1.0] * 11, 0), (902, [float("nan")] * 12, 0),
           (903, [float("inf")] * 12, 0), (904, [1.0] * 5, 0), (905, [], 0), (906, [1e30] * 12, 0)]
    data = [(i, v.tolist(), 0) for i, v in enumerate(plain)] + odd
    found = rows_of(whitening.whiten(spark.createDataFrame(data, SCHEMA).repartition(5)))
    x = np.floor(1024 * plain.astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    strength, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - total / n) @ directions[:, ::-1][:, :8] / np.sqrt(strength[::-1][:8])
    got = np.array([[found[i][k].whitened for k in range(1, 9)] for i in range(n)])
    assert len(found) == n
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-8
    assert [int(found[i][1].deviation) for i in range(n)] == ((n * x - total) ** 2).sum(1).tolist()
    assert found[0][2].explained == pytest.approx(strength[-2] / strength.sum())
    assert found[0][1].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    """Squares that do not fit 64 bits."""
    data = [(i, [(-1.0) ** i * 5e8, float(i)], 0) for i in range(6)]
    found = rows_of(whitening.whiten(spark.createDataFrame(data, SCHEMA)))
    x = [[int(np.floor(1024 * np.float64(np.float32(c)))) + 100_000 for c in v] for _, v, _ in data]
    total = [sum(c) for c in zip(*x)]
    assert [int(found[i][1].deviation) for i in range(6)] == [
        sum((6 * c - t) ** 2 for c, t in zip(v, total)) for v in x]
    assert found[0][1].identity_error < 1e-4


def test_nothing_to_whiten(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = rows_of(whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0)] * 2, SCHEMA)))
    assert [(r.whitened, r.explained, r.deviation) for r in alone[1].values()] == [(None, 0.0, 0)] * 2
