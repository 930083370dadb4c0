"""Whitening compared with NumPy on all rows at once."""

import numpy as np
import pytest

from refinery.llm import whitening
from refinery.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, vector array<double>, whitened string"


def table(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)  # several blocks and groups of blocks
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e6
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, 0)])  # a third are copies of one
    fit, error = fit_whitening(table(spark, vectors), 4)
    different = np.unique(vectors, axis=0)
    centred = different - different.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(different))
    assert fit.count == 400 and error < 1e-9
    assert np.allclose(fit.variances, values[::-1][:4]) and np.isclose(fit.total_variance, values.sum())
    rows = whiten(table(spark, vectors), fit).orderBy("vec_id").collect()
    expected = (vectors - different.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [r.vec_id for r in rows] == list(range(600))
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-6)


def test_odd_vectors(spark):
    vectors = [[1, 2, 0], [3, 1, 0], [0, 0, 0], None, [1, None, 0], [float("nan"), 1, 0], [float("inf"), 1, 0], [1, 2, 0]]
    docs = table(spark, vectors, [1, None, 3, 4, 5, 6, 7, 1])
    fit, error = fit_whitening(docs)
    assert fit.count == 3 and len(fit.variances) == 2 and error < 1e-9  # nothing varies in the third direction
    rows = whiten(docs, fit).collect()
    assert sorted((r.vec_id is None, r.vec_id) for r in rows) == [(False, 1), (False, 1), (False, 3), (True, None)]
    assert all(len(r.whitened) == 2 for r in rows)


def test_too_few_vectors(spark):
    for vectors, count in (([], 0), ([[1, 2], [1, 2]], 1)):
        docs = table(spark, vectors) if vectors else spark.createDataFrame([], SCHEMA)
        fit, error = fit_whitening(docs)
        assert (fit.count, len(fit.variances), error) == (count, 0, 0.0)
        assert [r.whitened for r in whiten(docs, fit).collect()] == [[]] * len(vectors)


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        fit_whitening(table(spark, [[1], [1, 2]]))
