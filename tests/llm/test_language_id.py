"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from refinery.llm.language_id import held_out, identify_language, language_dictionaries


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learnt = language_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    assert len(learnt) == docs.select("lang").dropna().distinct().count()
    new = docs.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    found = identify_language(new, learnt).join(new, "doc_id")
    right, total = found.select(F.count_if(F.col("lang_pred") == F.col("lang")), F.count(F.lit(1))).first()
    assert total > 100
    assert right >= 0.95 * total


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string, lang_pred int"
    english = "the cat and the dog sat with them on the mat near the other house "
    spanish = "el gato y el perro se sentaron con ellos en la alfombra de la otra casa "
    learnt = language_dictionaries(
        spark.createDataFrame(
            [(1, english * 9, "en", "", 0), (2, spanish * 9, "es", "", 0), (3, None, "fr", "", 0), (4, english, None, "", 0)], schema
        )
    )
    assert sorted(learnt) == ["en", "es"]
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the other dog"), (5, "la otra casa"), (5, "la otra casa"), (None, spanish * 5_000)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], schema)
    found = identify_language(docs, learnt).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [
        (0, "es"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "es"), (5, "es")
    ]
    assert all(0 <= r.score <= 1 for r in found)
    assert next(r for r in found if r.doc_id is None).confident
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    assert identify_language(docs.limit(0), learnt).collect() == []
    assert language_dictionaries(docs.limit(0)) == {}


def test_shared_openings_do_not_fill_the_dictionaries(spark):
    opening = "this text may be copied and changed by all under the terms of the licence " * 50
    english = "the cat and the dog sat with them on the mat near the other house "
    spanish = "el gato y el perro se sentaron con ellos en la alfombra de la otra casa "
    rows = [(i, opening + text * 60, lang) for i, (text, lang) in enumerate([(english, "en"), (spanish, "es")] * 3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "the other dog sat near them"), (2, "el otro perro de la casa")], "doc_id long, text string")
    found = identify_language(docs, language_dictionaries(labelled)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "en"), (2, "es")]
    sizes = [len(d) for d in language_dictionaries(labelled, documents=2, characters=600).values()]
    assert all(1200 <= size <= 1210 for size in sizes)
