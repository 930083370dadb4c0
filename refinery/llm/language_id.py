"""Language identification by compression against one dictionary per language.

A text compresses best after text of its own language. For each language a raw
zstandard dictionary is filled from a bounded sample of labelled documents. A
whole text is cut into pieces short enough for the dictionary to matter in each,
every piece is compressed with every dictionary, and the language with the
smallest total wins. When the runner-up is nearly as small, the answer is marked
as not confident.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.session import read_table

SLICE_CHARACTERS = 300  # of a sampled document, taken at one place
PIECE_BYTES = 3000
LEVEL = 6


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that models never learn from, and for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def spread_slices(text: Column, characters: int) -> Column:
    """About ``characters`` of a text, in slices spread evenly from its beginning to its end; shorter texts whole."""
    count = max(characters // SLICE_CHARACTERS, 1)
    size = characters // count
    step = (F.length(text) - size) / max(count - 1, 1)
    slices = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= characters, text).otherwise(F.concat_ws(" ", slices))


def language_dictionaries(labelled: DataFrame, documents: int = 60, characters: int = 3000) -> dict[str, bytes]:
    """One dictionary per non-null ``lang`` of ``labelled(doc_id, text, lang)``.

    The sample is bounded: ``documents`` per language, those with the smallest id
    hashes, and about ``characters`` of each. These are spread over the whole text, so
    that openings which many documents share, such as licence lines, don't fill a dictionary.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    sample = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "doc_id", F.lower(spread_slices(F.col("text"), characters)).alias("text"))
        .withColumn("turn", F.row_number().over(order))
        .where(F.col("turn") <= documents)
        .orderBy("lang", "turn")
    )
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(parts).encode() for lang, parts in texts.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """``doc_id, text`` to ``doc_id, lang_pred, score, confident``.

    ``score`` is 1 when every other language needs far more bytes and near
    ``1 / languages`` when all need the same. ``confident`` is false when the
    runner-up needs less than ``margin`` more bytes than the winner. Null texts and texts
    without a letter give ``und`` with score 0, as does an empty set of
    dictionaries. Ties go to the language that sorts first.
    """
    names = sorted(dictionaries)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            tools.append(
                zstandard.ZstdCompressor(LEVEL, content, write_content_size=False, write_dict_id=False).compress
            )
        for batch in batches:
            found, scores, sure = [], [], []
            for text in batch.column("text"):
                data = (text.as_py() or "").lower().encode()
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(tool(p)) for p in pieces) for tool in tools])
                best = int(sizes.argmin())
                weight = np.exp((sizes[best] - sizes) / (8.0 * max(len(pieces), 1)))
                rival = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
                found.append(names[best])
                scores.append(float(1 / weight.sum()))
                sure.append(bool(rival - sizes[best] >= margin * sizes[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores), pa.array(sure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "confident"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, confident boolean"
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(names))
    unknown = docs.where(~lettered).select(
        "doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("confident")
    )
    if not names:
        return unknown
    return docs.where(lettered).select("doc_id", "text").mapInArrow(identify, schema).unionByName(unknown)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    learnt = language_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs, learnt)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "confident")
