"""The factorisation machine: its linear-time identity, held-out accuracy, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from refinery.llm.language_id import held_out
from refinery.llm.quality_classifier import BUCKETS, FACTORS, STRUCTURE, FactorisationMachine, keep_good, score_quality, text_features, train_quality_model


def test_score_equals_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    size = BUCKETS + STRUCTURE
    model = FactorisationMachine(rng.normal(0, 0.1, size), rng.normal(0, 0.1, (size, FACTORS)))
    x = text_features(pa.array(["Some words, some more words!", None, "", "one"]))
    scores = model.sums(x)[0]
    for row, score in enumerate(scores):
        at = range(x.offsets[row], x.offsets[row + 1])
        want = sum(model.weights[x.column[i]] * x.value[i] for i in at)
        for i in at:
            for j in at:
                if i < j:
                    want += model.factors[x.column[i]] @ model.factors[x.column[j]] * x.value[i] * x.value[j]
        assert score == pytest.approx(want, abs=1e-6)


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = train_quality_model(docs, labels)
    new = labels.where(held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    scored = score_quality(docs, model).join(new, "doc_id").select("score", "quality").collect()
    good = [r.score for r in scored if r.quality == 1]
    bad = [r.score for r in scored if r.quality == 0]
    ordered = sum(g > b for g in good for b in bad)
    assert ordered >= 0.97 * len(good) * len(bad)
    assert sum(s >= 0.3 for s in good) >= 0.97 * len(good)
    assert sum(s < 0.3 for s in bad) >= 0.6 * len(bad)


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string, _id int, quality string"
    rows = [(i, "good words here" if i % 2 else "BAD!! 000 BAD!!", "s", 1, "q") for i in range(40)]
    rows += [(50, None, None, None, None), (51, "", None, None, None), (None, "good " * 100_000, None, None, None), rows[0]]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, None), (None, 1), (99, 0)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.score <= 1 for r in scores)
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(40) if i % 2} <= ids
    assert not ids & {i for i in range(40) if not i % 2}
    assert keep_good(docs.limit(0), model).collect() == []
    untrained = train_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}
