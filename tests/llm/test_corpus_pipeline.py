"""The pipeline's stages one by one, and the whole run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_acts_on_what_the_one_before_kept(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.01"
    stored = docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.dtypes == stored.dtypes
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[0] > counts[1] > counts[2] > counts[3] >= counts[4]
    first = spark.read.parquet(f"{scratch_dir}/0")
    good = labels.where("quality = 1").join(stored, "doc_id", "left_semi")
    assert good.join(first, "doc_id", "left_semi").count() >= 0.97 * good.count()
    last = corpus_pipeline.store_tokens(spark, docs, folder)
    assert last.count() == docs.count()


def test_odd_documents(spark, data_dir, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, id int"
    text = "A plain sentence about the weather, the harbour and the people who live near it. "
    rows = [(1, text, "en", "a", 80, 1), (1, text, "en", "a", 80, 1), (2, text, "en", "b", 80, 2), (3, None, None, None, None, None)]
    rows += [(4, "", "en", "a", 0, 0), (None, text + "More.", None, "a", 1, 1), (5, " ".join(str(i) for i in range(50_000)), "en", "a", 1, 1)]
    docs = spark.createDataFrame(rows, schema)
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert once.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in once.collect()) == [0, 1, 3, 4, 5]
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, f"{data_dir}/sf0.001").count()


def test_whole_run(spark, small):
    found = corpus_pipeline.run(spark, small)
    assert {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(found.columns)
    assert found.where(F.col("n_tokens") < 1).count() == 0
    assert found.count() > 0
