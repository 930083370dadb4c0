"""Song-sheet corpus: cleanup, validation, chord removal and word statistics.

Documents are ``(artist, doc_key, text)`` rows, one per stored sheet. Every
stage is a column expression over the previous one, so cleaning, validation and
chord stripping run as one narrow stage; the first shuffle is the word count.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.patterns import (
    CHORD,
    CHORD_ROOT,
    EMAIL_SPAN,
    HAS_INNER_LINE_BREAK,
    INTRO_MARKER,
    OTHER_WORD,
    REWRITE_RULES,
    STOP_WORDS,
    WORD,
)
from refinery.functions.text import normalize_line_ends, strip_ws
from refinery.operators.topk import top_k_per_group
from refinery.session import read_table, store_table, work_dir
from refinery.sources.files import many_small_files, read_corpus

log = logging.getLogger(__name__)

KEYS = ["artist", "doc_key"]


# ---------------------------------------------------------------- reading


def read_documents(sheets: DataFrame) -> DataFrame:
    """One document per (artist, doc_key); line ends normalised, U+FFFD removed.

    Repeated rows are the same stored file. Null text marks an unreadable file
    and is kept as null.
    """
    docs = sheets.select("artist", "doc_key", "text").dropDuplicates(KEYS)
    return docs.select("artist", "doc_key", normalize_line_ends("text").alias("text"))


# ---------------------------------------------------------------- text rules


def remove_email_spans(text: Column) -> Column:
    """Delete each email address through the end of its sentence."""
    return F.when(text.contains("@"), F.regexp_replace(text, EMAIL_SPAN, "")).otherwise(text)


def _rule(text: Column, pattern: str, replacement: str) -> Column:
    # Two rules backtrack quadratically when written as given; both have exact
    # linear-time forms.
    if pattern.endswith(r"\**.*\*"):
        # Everything through the last asterisk goes.
        return F.when(text.contains("*"), F.substring_index(text, "*", -1)).otherwise(text)
    if pattern.endswith(r"\n.*CEJILLA[^\n]"):
        # From the first line break through the last "cejilla" and one more character.
        return F.regexp_replace(text, pattern[:-len(r"\n.*CEJILLA[^\n]")] + r"^([^\n]*)\n.*CEJILLA[^\n]", "$1")
    return F.regexp_replace(text, pattern, replacement)


def apply_rewrite_rules(text: Column, rules=REWRITE_RULES) -> Column:
    for pattern, replacement in rules:
        text = _rule(text, pattern, replacement)
    return text


def clean_text(text: Column) -> Column:
    return apply_rewrite_rules(remove_email_spans(text))


def clean_documents(docs: DataFrame, min_newlines: int = 5) -> DataFrame:
    """Readable documents with at least ``min_newlines`` LFs, emails and boilerplate removed."""
    kept = docs.where(F.col("text").isNotNull() & (F.regexp_count("text", F.lit("\n")) >= min_newlines))
    return kept.select("artist", "doc_key", clean_text(F.col("text")).alias("text"))


def dropped_documents(docs: DataFrame, min_newlines: int = 5) -> DataFrame:
    """Documents left out by :func:`clean_documents`, with the reason."""
    reason = F.when(F.col("text").isNull(), "unreadable").when(
        F.regexp_count("text", F.lit("\n")) < min_newlines, "too_short"
    )
    return docs.select("artist", "doc_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def is_valid_sheet(text: Column) -> Column:
    """A line break with a character on each side, and at least one chord token."""
    return F.coalesce(text.rlike(HAS_INNER_LINE_BREAK) & text.rlike(CHORD), F.lit(False))


def validate_documents(cleaned: DataFrame) -> DataFrame:
    status = F.when(is_valid_sheet(F.col("text")), "ok").otherwise("ko")
    return cleaned.select("artist", "doc_key", status.alias("status"), "text")


def strip_chords(text: Column) -> Column:
    """Delete chord tokens, collapse runs of 2+ white-space characters, trim."""
    no_chords = F.regexp_replace(text, CHORD, "")
    return strip_ws(F.regexp_replace(no_chords, r"(?U)\s{2,}", " "))


def lyrics_of(validated: DataFrame) -> DataFrame:
    """Chord-free lyrics of the ok documents.

    The ok documents are selected by a generator rather than a filter: a
    filter on the status would be pushed below the projection that cleans the
    text and repeat the whole rewrite chain once per reference to the text,
    while a generator's output is computed once.
    """
    ok_text = F.explode(F.when(F.col("status") == "ok", F.array(F.col("text")))).alias("text")
    ok = validated.select("artist", "doc_key", ok_text)
    return ok.select("artist", "doc_key", strip_chords(F.col("text")).alias("lyrics"))


def words_of(lyrics: Column, stop_words=STOP_WORDS) -> Column:
    """Lower-cased words in text order, stop words removed, repeats kept."""
    words = F.regexp_extract_all(F.lower(lyrics), F.lit(WORD), 0)
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def tokens(lyrics: DataFrame) -> DataFrame:
    return lyrics.select("artist", "doc_key", words_of(F.col("lyrics")).alias("words"))


def merge_artist_text(lyrics: DataFrame) -> DataFrame:
    """One text per artist: its lyrics in doc_key order, each followed by a LF.

    The merged text of an artist is one value by definition, so the artist's
    lyrics meet in one task; blank results are dropped.
    """
    per = lyrics.groupBy("artist").agg(F.array_sort(F.collect_list(F.struct("doc_key", "lyrics"))).alias("docs"))
    merged = F.array_join(F.transform("docs", lambda d: F.concat(d["lyrics"], F.lit("\n"))), "")
    out = per.select("artist", merged.alias("merged"))
    return out.where(strip_ws(F.col("merged")) != "")


def word_counts(lyrics: DataFrame) -> DataFrame:
    """(artist, word, n): occurrences per artist, aggregated map-side before the shuffle."""
    words = lyrics.select("artist", F.explode(words_of(F.col("lyrics"))).alias("word"))
    return words.groupBy("artist", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_by_artist(lyrics: DataFrame, k: int = 10) -> DataFrame:
    counts = word_counts(lyrics)
    ranked = top_k_per_group(counts, ["artist"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("artist", "rank", "word", "n")


def top_words_overall(lyrics: DataFrame, k: int = 20) -> DataFrame:
    """Words summed over the per-artist counts, then the k most frequent."""
    totals = word_counts(lyrics).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    top = totals.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int").alias("rank"), "word", "n")


def approx_top_words(lyrics: DataFrame, k: int = 20, counters: int = 10_000) -> DataFrame:
    """Approximate top-k words from frequency sketches of ``counters`` items, one for each task.

    Estimates are within 3.5 / ``counters`` of all word occurrences.
    """
    words = lyrics.select(F.explode(words_of(F.col("lyrics"))).alias("item"))
    found = words.agg(F.expr(f"approx_top_k(item, {counters}, {counters})").alias("top"))
    top = found.select(F.inline("top")).select("item", F.col("count").alias("n"))
    top = top.orderBy(F.col("n").desc(), F.col("item").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("item").asc())).cast("int").alias("rank"),
        F.col("item").alias("word"),
        "n",
    )


def stage_counts(raw: DataFrame, cleaned: DataFrame, validated: DataFrame) -> DataFrame:
    parts = [
        raw.agg(F.count(F.lit(1)).alias("documents")).select(F.lit("raw").alias("stage"), "documents"),
        cleaned.agg(F.count(F.lit(1)).alias("documents")).select(F.lit("cleaned").alias("stage"), "documents"),
        validated.agg(
            F.count_if(F.col("status") == "ok").alias("ok"), F.count_if(F.col("status") == "ko").alias("ko")
        ).select(F.inline(F.array(
            F.struct(F.lit("ok").alias("stage"), F.col("ok").alias("documents")),
            F.struct(F.lit("ko").alias("stage"), F.col("ko").alias("documents")),
        ))),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("stage", F.col("documents").cast("bigint"))


def chord_usage(validated: DataFrame, chord_names: DataFrame) -> DataFrame:
    """Chord tokens of ok sheets counted by root, with the root's solfège name.

    As in :func:`lyrics_of`, a generator selects the ok documents, so the text is cleaned once.
    """
    found = F.when(F.col("status") == "ok", F.regexp_extract_all("text", F.lit(CHORD), 0))
    toks = validated.select("artist", "doc_key", F.explode(found).alias("tok"))
    roots = toks.select("artist", "doc_key", F.regexp_extract("tok", CHORD_ROOT, 0).alias("root"))
    per_doc = roots.groupBy("root", "artist", "doc_key").agg(F.count(F.lit(1)).alias("n"))
    usage = per_doc.groupBy("root").agg(F.sum("n").cast("bigint").alias("uses"), F.count(F.lit(1)).alias("documents"))
    names = chord_names.select("root", "solfege").dropDuplicates(["root"])
    return usage.join(names, "root", "left").select("root", "solfege", "uses", F.col("documents").cast("bigint"))


def chord_roots(chord_names: DataFrame, semitones: int) -> dict[str, str]:
    """Each chord root (a letter, alone or with # or b) and the root it is transposed to.

    New roots are spelled without flats. ``chord_names`` is the table of the
    twelve tones' names, so it is small at any size of the corpus.
    """
    pitch = {r["root"]: r["pitch_class"] for r in chord_names.select("root", "pitch_class").collect()}
    sharp = {p: root for root, p in sorted(pitch.items(), reverse=True) if "b" not in root}
    roots = {letter + sign: pitch[letter] + step for letter in "ABCDEFG" if letter in pitch for sign, step in (("", 0), ("#", 1), ("b", -1))}
    return {root: sharp[(p + semitones) % 12] for root, p in roots.items() if (p + semitones) % 12 in sharp}


def transpose_chords(text: Column, roots: dict[str, str]) -> Column:
    """Replace the root of every chord in chord lines; lyrics and all spacing stay as they are.

    A chord line holds chords only, at least one, after an optional intro marker.
    """
    if not roots:
        return text
    lookup = F.create_map(*[F.lit(x) for pair in roots.items() for x in pair])

    def transpose_word(word: Column) -> Column:
        root = F.regexp_extract(word, CHORD_ROOT, 0)
        return F.concat(F.coalesce(F.try_element_at(lookup, root), root), F.substr(word, F.length(root) + 1))

    def transpose_line(line: Column) -> Column:
        chords = F.regexp_replace(line, INTRO_MARKER, "")
        only_chords = chords.rlike(r"(?U)\S") & ~chords.rlike(OTHER_WORD)
        words = F.regexp_extract_all(line, F.lit(r"(?U)(\s+|\S+)"), 1)
        return F.when(only_chords, F.array_join(F.transform(words, transpose_word), "")).otherwise(line)

    return F.array_join(F.transform(F.split(text, "\n", -1), transpose_line), "\n")


def transpose_documents(docs: DataFrame, chord_names: DataFrame, semitones: int = 2) -> DataFrame:
    """Readable documents with their chords moved by ``semitones`` (down if negative)."""
    moved = transpose_chords(F.col("text"), chord_roots(chord_names, semitones))
    return docs.where(F.col("text").isNotNull()).select("artist", "doc_key", moved.alias("text"))


# ---------------------------------------------------------------- jobs


def import_sheets(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store the sheets of a folder tree, one folder per artist, as one table; returns it.

    The previous import under ``out_dir`` is replaced. Files that can't be read
    are logged and listed in ``<out_dir>/unreadable``; the others are stored.
    """
    documents, files = read_corpus(spark, folder)
    files.persist()
    try:
        with many_small_files(spark):
            documents.withColumnRenamed("group", "artist").write.mode("overwrite").parquet(f"{out_dir}/sheets")
            stored = spark.read.parquet(f"{out_dir}/sheets")
            files.withColumnRenamed("group", "artist").join(stored, KEYS, "left_anti").write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    finally:
        files.unpersist()
    unreadable = spark.read.parquet(f"{out_dir}/unreadable").count()
    if unreadable:
        log.warning("%d sheet files can't be read", unreadable)
    return stored


def write_ranking(df: DataFrame, path: str, order: list) -> None:
    """Ranked ``word: count`` lines, in rank order, as a text dataset."""
    # A ranking is a top-k result, so one ordered file is small by construction.
    lines = df.orderBy(*order).select(F.format_string("%s: %d", "word", "n").alias("value"))
    lines.coalesce(1).write.mode("overwrite").text(path)


def corpus_insights(spark: SparkSession, sheets: DataFrame, out_dir: str, chord_names: DataFrame | None = None) -> dict:
    """Run every corpus stage, each reading the stored output of the stage before.

    Stored under ``out_dir``: ``cleaned``, ``validated/status=ok|ko``, ``lyrics``,
    ``merged``, ``rankings/by_artist``, ``rankings/overall`` (text lines),
    ``stage_counts``. Outputs are overwritten, so a rerun gives the same result.
    A failing stage is logged and recorded, and later stages run on what exists.
    Returns ``{stage: "ok" | error text}``.
    """
    status: dict[str, str] = {}

    def stage(name, fn):
        try:
            fn()
            status[name] = "ok"
        except Exception as exc:  # reported, later stages still run
            log.error("stage %s failed: %s", name, exc)
            status[name] = f"failed: {exc}"

    docs = read_documents(sheets)

    def cleaned():
        nonlocal docs
        # Later stages start from the documents too, so they are stored: their texts are shuffled once.
        docs = store_table(docs, "documents")
        clean_documents(docs).write.mode("overwrite").parquet(f"{out_dir}/cleaned")

    stage("cleaned", cleaned)
    stage("dropped", lambda: dropped_documents(docs).write.mode("overwrite").parquet(f"{out_dir}/dropped"))
    stage(
        "validated",
        lambda: validate_documents(spark.read.parquet(f"{out_dir}/cleaned"))
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(f"{out_dir}/validated"),
    )
    stage(
        "lyrics",
        lambda: lyrics_of(spark.read.parquet(f"{out_dir}/validated")).write.mode("overwrite").parquet(f"{out_dir}/lyrics"),
    )
    stage(
        "merged",
        lambda: merge_artist_text(spark.read.parquet(f"{out_dir}/lyrics")).write.mode("overwrite").parquet(f"{out_dir}/merged"),
    )

    def rankings():
        lyr = spark.read.parquet(f"{out_dir}/lyrics")
        by_artist = top_words_by_artist(lyr, 10)
        by_artist.write.mode("overwrite").parquet(f"{out_dir}/rankings/by_artist_table")
        stored = spark.read.parquet(f"{out_dir}/rankings/by_artist_table")
        (
            stored.select("artist", "rank", F.format_string("%s: %d", "word", "n").alias("value"))
            .repartition("artist")
            .sortWithinPartitions("artist", "rank")
            .select("artist", "value")
            .write.mode("overwrite")
            .partitionBy("artist")
            .text(f"{out_dir}/rankings/by_artist")
        )
        overall = top_words_overall(lyr, 20)
        overall.write.mode("overwrite").parquet(f"{out_dir}/rankings/overall_table")
        write_ranking(spark.read.parquet(f"{out_dir}/rankings/overall_table"), f"{out_dir}/rankings/overall", ["rank"])

    stage("rankings", rankings)

    def counts():
        validated = spark.read.parquet(f"{out_dir}/validated")
        stage_counts(docs, spark.read.parquet(f"{out_dir}/cleaned"), validated).write.mode("overwrite").parquet(
            f"{out_dir}/stage_counts"
        )

    stage("stage_counts", counts)
    if chord_names is not None:
        stage(
            "chord_usage",
            lambda: chord_usage(spark.read.parquet(f"{out_dir}/validated"), chord_names)
            .write.mode("overwrite")
            .parquet(f"{out_dir}/chord_usage"),
        )
    return status


# ---------------------------------------------------------------- table entry points


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(read_table(spark, root, "song_sheets"))


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return validate_documents(clean_documents(_docs(spark, root)))


def _lyrics(spark: SparkSession, root: str) -> DataFrame:
    return lyrics_of(_validated(spark, root))


def run_clean_song_sheets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the stored sheets, log what was dropped, and store the cleaned corpus."""
    out_dir = out_dir or work_dir(spark, "cleaned_song_sheets")
    docs = _docs(spark, root)
    dropped = dropped_documents(docs)
    dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped")
    for r in spark.read.parquet(f"{out_dir}/dropped").groupBy("reason").count().collect():
        log.info("dropped %s documents: %s", r["count"], r["reason"])
    clean_documents(docs).write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    return spark.read.parquet(f"{out_dir}/cleaned")


def run_remove_email_spans(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root).where(F.col("text").isNotNull())
    return docs.select("artist", "doc_key", remove_email_spans(F.col("text")).alias("text"))


def run_apply_rewrite_rules(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root).where(F.col("text").isNotNull())
    return docs.select("artist", "doc_key", apply_rewrite_rules(F.col("text")).alias("text"))


def route_documents(validated: DataFrame, out_dir: str) -> DataFrame:
    """Write ok and ko documents to folders of their own, replacing earlier verdicts, and log how many there are."""
    validated.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    stored = validated.sparkSession.read.schema(validated.schema).parquet(out_dir).select(*validated.columns)
    for r in stored.groupBy("status").count().collect():
        log.info("%s documents: %s", r["status"], r["count"])
    return stored


def run_validate_song_sheets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return route_documents(_validated(spark, root), out_dir or work_dir(spark, "validated_song_sheets"))


def run_strip_chords(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lyrics in a folder of their own, so that a rerun never strips its own output."""
    out_dir = out_dir or work_dir(spark, "song_lyrics")
    _lyrics(spark, root).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def run_song_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokens(_lyrics(spark, root))


def run_merge_artist_text(spark: SparkSession, root: str) -> DataFrame:
    return merge_artist_text(_lyrics(spark, root))


def run_top_words_by_artist(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_words_by_artist(_lyrics(spark, root), k)


def run_top_words_overall(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return top_words_overall(_lyrics(spark, root), k)


def run_approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approx_top_words(_lyrics(spark, root), k)


def run_song_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    cleaned = clean_documents(docs)
    return stage_counts(docs, cleaned, validate_documents(cleaned))


def run_transpose_song_sheets(spark: SparkSession, root: str, semitones: int = 2) -> DataFrame:
    docs = read_documents(read_table(spark, root, "song_sheets"))
    return transpose_documents(docs, read_table(spark, root, "chord_names"), semitones)


def run_chord_usage(spark: SparkSession, root: str) -> DataFrame:
    return chord_usage(_validated(spark, root), read_table(spark, root, "chord_names"))


def run_corpus_word_insights(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "corpus_insights")
    corpus_insights(spark, read_table(spark, root, "song_sheets"), out_dir, read_table(spark, root, "chord_names"))
    return spark.read.parquet(f"{out_dir}/rankings/overall_table")


def run_near_duplicate_song_sheets(spark: SparkSession, root: str) -> DataFrame:
    from refinery.operators.similarity import near_duplicates

    docs = _docs(spark, root).where(F.col("text").isNotNull())
    pairs = near_duplicates(docs, KEYS, "text")
    return pairs.select(
        F.col("artist_a"), F.col("doc_key_a"), F.col("artist_b"), F.col("doc_key_b"), "similarity"
    )
