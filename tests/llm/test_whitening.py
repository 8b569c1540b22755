"""Whitened vectors equal those of a dense computation."""

from __future__ import annotations

import numpy as np

from brook.llm import whitening
from brook.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_equals_dense_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 8)  # many blocks and groups of blocks
    monkeypatch.setattr(whitening, "GROUP_BLOCKS", 2)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(150, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 1)] * 60
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1)]
    short = [(904, [1.0, 2.0], 1), (None, vectors[3].tolist(), 1)]
    found = whitened_vectors(spark.createDataFrame(rows + odd + short, SCHEMA), components=4).collect()

    kept = [(i, np.floor(256 * np.r_[np.array(v, float), np.zeros(6 - len(v))]).astype(np.int64)) for i, v, _ in rows + short]
    different = np.unique([x for _, x in kept], axis=0)
    n, total = len(different), different.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    assert sorted((r.vec_id is None, r.vec_id, r.deviation) for r in found if r.component == 1 and r.vec_id is not None) == sorted((False, i, int(((n * x - total) ** 2).sum())) for i, x in kept if i is not None)
    assert len(found) == 4 * len(kept) and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    by_id = {i: x for i, x in kept}
    for component in range(1, 5):
        own = [r for r in found if r.component == component and r.vec_id is not None]
        expected = np.array([(by_id[r.vec_id] - total / n) @ directions[:, -component] / np.sqrt(variances[-component]) for r in own])
        got = np.array([r.whitened for r in own])
        assert min(np.abs(expected - got).max(), np.abs(expected + got).max()) < 1e-9
        assert abs(own[0].explained - variances[-component] / variances.sum()) < 1e-9


def test_no_vectors_and_no_variance(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA), components=4).collect() == []
    assert whitened_vectors(spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA), components=4).collect() == []
    same = whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], SCHEMA), components=4).collect()
    assert sorted((r.vec_id, r.component, r.deviation, r.whitened, r.identity_error) for r in same) == [(i, c, 0, 0.0, 1.0) for i in (1, 2) for c in (1, 2)]
