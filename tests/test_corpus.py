"""Corpus rules on invented sheets; the examples pin the documented behaviour."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from refinery.plans import corpus


def apply(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_email_span_removal(spark):
    # Made-up addresses for the test.
    texts = ["write to x@y.org today. bye", "no address here", "mail a@b.com", "hi.\nme@x.es ok!\nend", "ñandú@x.org. a@b.co\nfin"]
    got = apply(spark, texts, corpus.remove_email_spans)
    assert got[0] == "write to  bye"
    email = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"
    assert got == [re.sub(r"[\n^.!?]*" + email + r"[^.!?]*[.!?\n]", "", t) for t in texts]


def test_rewrite_rule_examples(spark):
    got = apply(spark, ["one\n\ntwo\n\nthree", "se anota un gol", "a*b*c", "Intro: Am\nla la"], corpus.apply_rewrite_rules)
    assert got[:3] == ["three", "se a", "c"]
    assert got[3].startswith("INTRO:")


def test_rewrite_rules_agree_with_python_re(spark):
    """The linear-time forms of two rules give what the literal patterns give."""
    texts = [
        "x\nfoo cejillaX y\nbar CEJILLA2\nz\nw",
        "CEJILLA1 first\nsecond",
        "no markers\nat all\n",
        "a\n  3) line\n4) keep\nestrofa uno",
        "top*mid**end\nx",
    ]
    flags = re.IGNORECASE | re.DOTALL
    rules = [(r"\**.*\*", ""), (r"\n.*CEJILLA[^\n]", ""), (r"\n *[0-9]\)", ""), (r"estrofa", "")]
    expected = []
    for t in texts:
        for p, r in rules:
            t = re.sub(p, r, t, flags=flags)
        expected.append(t)
    picked = [(p, r) for p, r in corpus.REWRITE_RULES if p.endswith((r"\**.*\*", r"\n.*CEJILLA[^\n]", r"\n *[0-9]\)", "estrofa"))]
    got = apply(spark, texts, lambda c: corpus.apply_rewrite_rules(c, picked))
    assert got == expected


def test_validation_examples(spark):
    got = apply(spark, ["Am\nx", "Am\n", "DO RE\nx", "letra\nC#", None], corpus.is_valid_sheet)
    assert got == [True, False, False, True, False]


def test_strip_chords_examples(spark):
    got = apply(spark, ["C# luz", "A veces", "Am  G\nla luz\n\n  del sol", "Bbmaj7 hola\nDsus4"], corpus.strip_chords)
    assert got == ["# luz", "veces", "la luz del sol", "hola"]


def test_words(spark):
    assert apply(spark, ["La niña, la NIÑA 2", "y que el sol's"], corpus.words_of) == [["niña", "niña"], ["sol", "s"]]


def _docs(spark):
    rows = [
        ("ana", "b.txt", "Am\nla luz del sol\nG\nla luz\nC\nmar\n"),
        ("ana", "a.txt", "Em\nsol y mar\nD\nsol\nA\nluz\n"),
        ("ana", "a.txt", "Em\nsol y mar\nD\nsol\nA\nluz\n"),  # a repeated row is the same file
        ("bo", "x.txt", "short\n"),
        ("bo", "y.txt", None),
        ("bo", "z.txt", "sin acordes\nsolo\ntexto\naqui\nmas\nfin\n"),
    ]
    return spark.createDataFrame(rows, "artist string, doc_key string, text string")


def test_stage_counts_add_up(spark):
    docs = corpus.read_documents(_docs(spark))
    cleaned = corpus.clean_documents(docs)
    validated = corpus.validate_documents(cleaned)
    counts = {r["stage"]: r["documents"] for r in corpus.stage_counts(docs, cleaned, validated).collect()}
    assert counts == {"raw": 5, "cleaned": 3, "ok": 2, "ko": 1}
    assert counts["ok"] + counts["ko"] == counts["cleaned"] <= counts["raw"]


def test_word_rankings_match_brute_force(spark):
    docs = corpus.read_documents(_docs(spark))
    lyrics = corpus.lyrics_of(corpus.validate_documents(corpus.clean_documents(docs)))
    local = {(r["artist"], r["doc_key"]): r["lyrics"] for r in lyrics.collect()}
    counts = Counter()
    for text in local.values():
        for w in re.findall(r"[a-záéíóúüñ]+", text.lower()):
            if w not in corpus.STOP_WORDS:
                counts[w] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r["word"], r["n"]) for r in corpus.top_words_overall(lyrics, 3).orderBy("rank").collect()]
    assert got == expected
    merged = corpus.merge_artist_text(lyrics).collect()
    assert merged[0]["merged"] == local[("ana", "a.txt")] + "\n" + local[("ana", "b.txt")] + "\n"


def test_approx_top_words_within_bound(spark):
    letters = "bcdfghjklmnpqrstvwxz"
    filler = ["q" + a + b for a in letters for b in letters]
    words = " ".join(["alfa"] * 50 + ["beta"] * 30 + filler)
    df = spark.createDataFrame([("x", f"d{i}", words) for i in range(4)], "artist string, doc_key string, lyrics string")
    total = 4 * (80 + 400)
    for counters, error in ((10_000, 0.001), (200, 3.5 / 200)):
        got = {r["word"]: r["n"] for r in corpus.approx_top_words(df, 2, counters=counters).collect()}
        assert set(got) == {"alfa", "beta"}
        assert abs(got["alfa"] - 200) <= error * total
        assert abs(got["beta"] - 120) <= error * total


def test_verdicts_are_stored_by_status(spark, scratch_dir):
    schema = "artist string, doc_key string, status string, text string"
    first = spark.createDataFrame([("a", "1", "ok", "Am\nx"), ("a", "2", "ko", "x"), ("b", "3", "ko", None)], schema)
    corpus.route_documents(first, f"{scratch_dir}/routed")
    second = first.where("doc_key < 3")
    stored = corpus.route_documents(second, f"{scratch_dir}/routed")
    assert sorted(map(tuple, stored.collect())) == [("a", "1", "ok", "Am\nx"), ("a", "2", "ko", "x")]
    assert spark.read.parquet(f"{scratch_dir}/routed/status=ok").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/routed/status=ko").count() == 1


def test_chord_usage(spark):
    v = spark.createDataFrame(
        [("a", "1", "ok", "C# Am\nCb x"), ("a", "2", "ok", "Am G"), ("a", "3", "ko", "D D D")],
        "artist string, doc_key string, status string, text string",
    )
    names = spark.createDataFrame([("C", "Do"), ("A", "La")], "root string, solfege string")
    got = {r["root"]: (r["solfege"], r["uses"], r["documents"]) for r in corpus.chord_usage(v, names).collect()}
    assert got == {"C": ("Do", 1, 1), "A": ("La", 2, 2), "Cb": (None, 1, 1), "G": (None, 1, 1)}


def test_transposed_chords(spark):
    names = [("C", 0), ("C#", 1), ("Db", 1), ("D", 2), ("D#", 3), ("Eb", 3), ("E", 4), ("F", 5), ("F#", 6), ("Gb", 6), ("G", 7), ("G#", 8), ("Ab", 8), ("A", 9), ("A#", 10), ("Bb", 10), ("B", 11)]
    chords = spark.createDataFrame(names, "root string, pitch_class int")
    # Invented lines, each with its form two semitones up.
    lines = {
        "Bbm7 C#": "Cm7 D#", "A veces": "A veces", "  Am \t G7  ": "  Bm \t A7  ", "INTRO: E  Cb": "INTRO: F#  C#", "[intro]": "[intro]",
        "intro C intro": "intro C intro", "": "", "Fmaj7 Dsus4 Bbmaj7sus27": "Gmaj7 Esus4 Cmaj7sus27", "Hm C": "Hm C", "c": "c", "B C": "C# D", "C," : "C,",
    }
    docs = spark.createDataFrame([("a", "1", "\n".join(lines)), ("a", "2", None), ("a", "3", "")], "artist string, doc_key string, text string")
    found = {r["doc_key"]: r["text"] for r in corpus.transpose_documents(docs, chords).collect()}
    assert found == {"1": "\n".join(lines.values()), "3": ""}
    long = spark.createDataFrame([("a", "1", "C " * 20000)], "artist string, doc_key string, text string")
    assert corpus.transpose_documents(long, chords, -1).first()["text"] == "B " * 20000


def test_import_reads_many_small_files_in_few_tasks(spark, scratch_dir):
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    for artist in ("ana", "luis"):
        os.makedirs(f"{scratch_dir}/in/{artist}")
        for i in range(2000):
            with open(f"{scratch_dir}/in/{artist}/{i}.txt", "w") as fh:
                fh.write("la luz" * (i % 100 > 0))
    stored = corpus.import_sheets(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert (stored.distinct().count(), stored.where("text = ''").count(), stored.count()) == (4000, 40, 4000)
    # Each task that reads files stores one part; so does each shuffle partition with empty files.
    assert len(stored.inputFiles()) <= spark.sparkContext.defaultParallelism + 8 + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


def test_import_replaces_the_table_and_lists_unreadable_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/ana")
    for name, text in (("one.txt", "uno"), ("two.txt", "x" * 600)):
        with open(f"{scratch_dir}/in/ana/{name}", "w") as fh:
            fh.write(text)
    assert corpus.import_sheets(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").count() == 2
    with open(f"{scratch_dir}/in/ana/.two.txt.crc", "wb") as fh:  # a checksum that doesn't fit, made up for the test
        fh.write(b"crc\0" + bytes([0, 0, 2, 0]) + b"wrong   ")
    assert [tuple(r) for r in corpus.import_sheets(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()] == [("ana", "one.txt", "uno")]
    assert [r["doc_key"] for r in spark.read.parquet(f"{scratch_dir}/out/unreadable").collect()] == ["two.txt"]


def test_insights_read_the_sheets_once(spark, scratch_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sheets = _docs(spark)
    status = corpus.corpus_insights(spark, sheets.mapInPandas(counted, sheets.schema), scratch_dir)
    assert set(status.values()) == {"ok"}
    assert rows_read.value == sheets.count()

    def stored(name):
        return sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/{name}").collect()))

    assert [row[:2] for row in stored("cleaned")] == [("ana", "a.txt"), ("ana", "b.txt"), ("bo", "z.txt")]
    assert stored("dropped") == [("bo", "x.txt", "too_short"), ("bo", "y.txt", "unreadable")]
    assert stored("stage_counts") == [("cleaned", 3), ("ko", 1), ("ok", 2), ("raw", 5)]
    lines = [r["value"] for r in spark.read.text(f"{scratch_dir}/rankings/by_artist/artist=ana").collect()]
    assert lines == ["luz: 3", "sol: 3", "mar: 2", "del: 1"]
