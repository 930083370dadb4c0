"""Mix document sources to target weights, with a cap on how often a source repeats.

The mix takes ``budget`` words. They are dealt to the sources by weight, like
water poured into vessels: a source may be read at most ``max_epochs`` times,
and what it can't hold goes to the others in proportion to their weights until
no source is above its cap. Each source then gives every document as many whole
repetitions as fit its target, and one last, partial epoch over its documents in
a seeded random order, in which the last document gives only the words that are
still missing. The words taken therefore equal the rounded target exactly.

Everything is DataFrame functions. A source may hold most of the corpus: its
running word count is summed over fixed hash ranges first, so no task ever
holds more than one range of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.session import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """``(source, source_size)`` to targets: ``source, source_size, target``.

    Sources take the ``weights`` in turn, in code-point order, null last. The
    table has one row per source, so its ordered windows stay small however
    large the corpus. Sorted by how soon they fill up (cap divided by weight),
    the sources that end at their cap are a prefix; the level of the rest
    follows from what that prefix leaves over.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    dealt = sizes.select("source", "source_size", weight.alias("weight")).withColumns(
        {"cap": F.col("source_size") * max_epochs, "total": F.sum("source_size").over(everything) * share}
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    poured = dealt.withColumn("level", level)
    # The first source whose cap is above its level sets the level of all later ones.
    settled = F.first(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True)
    final = settled.over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return poured.select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("cap"), final * F.col("weight")), F.col("cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    ranges: int = 4096,
) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` has ``doc_id, text, source``. Returns one row per input row:
    ``doc_id, size, source, source_size, target, repeats`` (whole repetitions),
    ``extra_words`` (of one more, partial repetition) and ``taken`` (words in
    all). The mix takes ``share`` times all words; a null source is a source of
    its own. Documents without words take part with size 0 and give nothing. The
    same ``seed`` gives the same mix; rows equal in ``doc_id`` and size are
    interchangeable. An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        order.alias("_order"),
        F.floor((order / F.lit(2.0**64) + 0.5) * ranges).cast("int").alias("_range"),
    )
    per_range = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(
        per_range.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_epochs
    )
    so_far = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    known = targets.select(F.col("source").alias("_s"), "source_size", "target")
    offsets = (
        per_range.withColumn("_offset", F.coalesce(F.sum("_words").over(so_far), F.lit(0)))
        .join(known, F.col("source").eqNullSafe(F.col("_s")))
        .select("_s", F.col("_range").alias("_r"), "_offset", "source_size", "target")
    )
    earlier = (
        Window.partitionBy("source", "_range")
        .orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sized.withColumn("_within", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r"))
    )
    wanted = F.round("target").cast("long")
    whole = F.coalesce(F.floor(wanted / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("long")
    left = wanted - F.col("repeats") * F.col("source_size") - F.col("_offset") - F.col("_within")
    return (
        placed.withColumn("repeats", whole)
        .withColumn("extra_words", F.greatest(F.lit(0), F.least(left, F.col("size"))).cast("long"))
        .withColumn("taken", F.col("repeats") * F.col("size") + F.col("extra_words"))
        .select("doc_id", "size", "source", "source_size", "target", "repeats", "extra_words", "taken")
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, in the columns of ``docs``.

    ``doc_id`` must identify a row. A partial repetition holds the document's
    first ``extra_words`` words with their spacing. Documents of which nothing is
    taken are left out, those without any word are kept once.
    """
    plan = mix_sources(docs, **options).select(F.col("doc_id").alias("_id"), "size", "repeats", "extra_words")
    # A word run with the space before it, as often as the partial copy needs it.
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.when(F.col("extra_words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("extra_words").cast("int")), "")
    )
    whole = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("repeats")).cast("int")
    copies = F.concat(
        F.array_repeat(F.col("text"), whole),
        F.when(F.col("extra_words") > 0, F.array(part)).otherwise(F.array().cast("array<string>")),
    )
    # Packed, so that no column of ``docs`` can clash with the plan's.
    packed = docs.select("text", F.struct("*").alias("doc"))
    joined = packed.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("_id")))
    out = joined.select("doc", F.explode(copies).alias("copy"))
    return out.select(*[F.col("copy" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents: size, source size, target and words taken of each."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats", "extra_words"
    )
