"""Token ids as Parquet list columns, in document order, for selective reads.

Each document becomes one row ``doc_id, start, n_tokens, ids``. Spark's Parquet
writer stores the ids dictionary- or delta-encoded, in row groups of a set size
and with page indexes, so a trainer reads just the ids of a range of documents
and an auditor just the counts. Rows are range-partitioned and sorted on
``doc_id``; ``start`` numbers the tokens of the whole corpus from 0.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.text_hashing import IS_SPACE, blocks, text_bytes, word_spans
from refinery.session import read_table, work_dir

CACHED_WORDS = 800_000
TOGETHER = 500  # words in one call to the tokenizer
_LOADED: dict[str, WordEncoder] = {}

_UPPER, _LETTER, _CLOSING = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True
_CLOSING[list(b"!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~")] = True  # all ASCII marks but ">", which ends special tokens


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of all texts with their row, in lower case where that is plain ASCII.

    Closing marks after a letter are pieces of their own: both parts encode
    separately, and far fewer different pieces are left.
    """
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return pa.array([], pa.large_string()), rows
    # Few bytes are upper-case or not ASCII, and few words end with a mark: only these are looked at one by one.
    keeps_case = np.zeros(len(starts), bool)
    marks = np.flatnonzero(data >= 128)
    bars = np.flatnonzero(data == ord("|"))
    special = bars[(bars > 0) & (data[bars - 1] == ord("<"))]  # special tokens keep their case
    keeps_case[np.searchsorted(starts, np.concatenate([marks, special]), "right") - 1] = True
    capitals = np.flatnonzero(_UPPER[data])
    capitals = capitals[~keeps_case[np.searchsorted(starts, capitals, "right") - 1]]
    folded = data.copy()
    folded[capitals] += 32
    last = ends - 1
    closed = np.flatnonzero(_CLOSING[data[last]])
    while len(closed):
        last[closed] -= 1
        closed = closed[last[closed] >= starts[closed]]
        closed = closed[_CLOSING[data[last[closed]]]]
    split = np.flatnonzero((last >= starts) & (last < ends - 1) & _LETTER[data[last]])
    twice = np.ones(len(starts), np.int8)
    twice[split] = 2
    lengths = np.repeat(ends - starts, twice)
    tail = split + np.arange(1, len(split) + 1)
    lengths[tail] = (ends - 1 - last)[split]
    lengths[tail - 1] -= lengths[tail]
    cuts = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=cuts[1:])
    letters = folded[~IS_SPACE[data]]
    pieces = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(cuts), pa.py_buffer(letters))
    return pieces, np.repeat(rows, twice)


class WordEncoder:
    """Encodes blocks of texts, calling the tokenizer once for each word it hasn't met.

    Only for vocabularies that treat words on their own, as those do that drop
    white space: then a text's ids are its words' ids in a row. Words are kept in
    a table of at most ``CACHED_WORDS`` entries, which starts afresh when full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words, as bytes of 32-bit integers."""
        simple, other = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        # Words of letters only have one end mark each, so many can be encoded as one text.
        groups = [simple[i : i + TOGETHER] for i in range(0, len(simple), TOGETHER)]
        coded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, coded, strict=True):
            ids = np.array(found.ids, np.int32)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update(zip(group, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
            else:
                other += group
        coded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((word, array("i", found.ids).tobytes()) for word, found in zip(other, coded, strict=True))

    def word_ids(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        return [*map(self.known.__getitem__, words)]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text with ``end_id`` appended; a null text gives ``end_id`` alone."""
        pieces, rows = word_pieces(*text_bytes(texts))
        coded = pieces.dictionary_encode()
        ids = self.word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        first = np.append(np.cumsum(sizes, dtype=np.int32) - sizes, np.int32(len(flat)))
        flat, sizes = np.append(flat, np.int32(end_id)), np.append(sizes, np.int32(1))
        # Every text ends with one more "word", the end id, after its last real one.
        last = np.cumsum(np.bincount(rows, minlength=len(texts)) + 1) - 1
        real = np.ones(len(rows) + len(texts), bool)
        real[last] = False
        code = np.full(len(real), len(ids), np.int32)
        code[real] = np.asarray(coded.indices)
        count = sizes[code]
        after = np.cumsum(count, dtype=np.int32)
        at = np.repeat(first[code] - (after - count), count)
        at += np.arange(len(at), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), after[last])), pa.array(flat.take(at)))


def _encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordEncoder(path)
    return _LOADED[path]


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_tokens, ids``; a null text gives the end id alone."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", 4_000_000):
                ids = _encoder(vocabulary).encode(part.column("text"), end_id)
                sizes = pa.array(np.diff(np.asarray(ids.offsets)), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, ids], ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids array<int>")


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = 2,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending ``doc_id`` order, null ids first.

    ``encoding`` is ``dictionary`` or ``delta`` (delta-packed integers). The
    columns are ``doc_id, n_tokens, ids``; file names follow the document order.
    """
    ordered = encode_documents(
        docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first()), vocabulary, end_id
    ).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    (
        ordered.write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of stored token files, read from the ids themselves.

    ``start`` counts the ids of all documents before. Files hold disjoint ranges
    of documents, so a file's offset is the sum over the files before it (one row
    per file), and only counts, no ids, take part in the running sums.
    """
    in_order = Window.rowsBetween(Window.unboundedPreceding, -1)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, cuts = np.asarray(ids.values).astype("<u4"), np.asarray(ids.offsets)
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            kept = [batch.column(c) for c in ("doc_id", "file", "row")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.diff(cuts), pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "file", "row", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(path).select(
        "doc_id", "ids", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    counts = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("f"))
    sizes = counts.agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    offset = F.coalesce(F.sum("n").over(in_order.orderBy(F.col("first").asc_nulls_first())), F.lit(0))
    within = F.coalesce(F.sum("n_tokens").over(in_order.partitionBy("file").orderBy("row")), F.lit(0))
    kind = stored.schema["doc_id"].dataType.simpleString()
    return (
        stored.mapInArrow(checksums, f"doc_id {kind}, file string, row long, n_tokens long, ids_crc32 long")
        .withColumn("within", within)
        .join(sizes.select("f", offset.alias("offset")), F.col("file") == F.col("f"))
        .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def run_token_files(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's token ids to Parquet and read them back.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = work_dir(spark, "token-files")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary)
    return read_token_files(spark, path)
