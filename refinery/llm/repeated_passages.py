"""Remove every passage of 100 bytes or more that appeared earlier in the corpus.

The method is anchor hashing, not suffix sorting: no suffixes are ordered and no
common-prefix values are computed, because a sorted list of all suffixes takes many
times the corpus's size on disk. Every window of 100 bytes is assigned to the smallest
hashed gram inside it, its *anchor*: equal windows have equal anchors at equal
places, and neighbouring windows mostly share theirs, so a run of some forty
windows needs one tuple. Tuples are sorted externally, by Spark's spilling sort.
A run whose surroundings all occur earlier is settled at once. Where equal
anchors have different surroundings, as at the ends of a repeated passage, the
run is cut into shorter ones, which are keyed by the longest string common to
their windows and sorted again, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.text_hashing import BASE, blocks, gram_hashes, mix, text_bytes
from refinery.session import read_table, store_table

GRAM = 24
PIECE = 1 << 16  # windows looked at together
NO_ID = 2**63 - 1  # stands for a null id, so such documents come last
SHORTER_RUNS = (8, 1)  # windows in a run, the second and the third time

# A run is one number, to keep the tuples small: its first window's start in the text,
# its number of windows (24 bits), and the place of the anchor in the first window (8 bits).
TUPLE = "id long, run long, key long, around long"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def pack_runs(start: np.ndarray, windows: np.ndarray, lead: np.ndarray) -> np.ndarray:
    return (start << 32) | (windows << 8) | lead


def unpack_runs(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run >> 32, (run >> 8) & 0xFFFFFF, run & 0xFF


def surroundings(spans: np.ndarray, start: np.ndarray, windows: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each run and the anchor's place in them; ``spans`` has the hash of every window."""
    # The first and the last window cover all bytes of a run.
    first = mix(spans[start] * BASE + lead.astype(np.uint64))
    return mix((first + spans[start + windows - 1]) * BASE + windows.astype(np.uint64))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: ``start, windows, lead, key, around``.

    ``start`` is the first window's position in ``data``. Two runs with equal key and
    surroundings have equal windows, one by one; equal windows always have equal keys.
    """
    found = []
    place = np.uint64(PIECE * 2 - 1)
    for low in range(0, len(data) - length + 1, PIECE):
        piece = data[low : low + PIECE + length - 1]
        grams = mix(gram_hashes(piece, GRAM))
        marked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        anchor = (sliding_minimum(marked, length - GRAM + 1) & place).astype(np.int64)
        whole = np.ones(len(anchor), bool)  # false where a window would cross into the next text
        first, last = np.searchsorted(offsets, [low, low + len(piece)])
        for end in offsets[first:last]:
            whole[max(end - low - length + 1, 0) : max(end - low, 0)] = False
        change = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
        start = np.flatnonzero(change)
        windows = np.diff(np.append(start, len(anchor)))
        start, windows = start[whole[start]], windows[whole[start]]
        lead = anchor[start] - start
        around = surroundings(gram_hashes(piece, length), start, windows, lead)
        found.append((start + low, windows, lead, grams[anchor[start]].view(np.int64), around.view(np.int64)))
    return tuple(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found, strict=True)) or (np.zeros(0, np.int64),) * 5


def _first_of_equals(keys: list[np.ndarray], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for the earliest row (id, then start) among those with equal ``keys``."""
    order = np.lexsort([starts, ids, *keys])
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    first = np.ones(len(order), bool)
    # Rows of a repeated document, equal in id and start too, are all first.
    again = same & ((ids[order[1:]] != ids[order[:-1]]) | (starts[order[1:]] != starts[order[:-1]]))
    begins = np.flatnonzero(np.append(True, ~same)[: len(order)])
    later = np.concatenate([[0], np.cumsum(np.append(False, again)[: len(order)])])
    group = np.repeat(begins, np.diff(np.append(begins, len(order))))
    first[order] = later[1:] - later[group] == 0
    return first


def tuples(ids: np.ndarray, run: np.ndarray, key: np.ndarray, around: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort. Runs that repeat within the batch are settled here: their ``around`` is null.

    Common passages thus send one row per batch, and neighbouring settled runs become one.
    """
    again = ~_first_of_equals([around, key], ids, run)
    order = np.lexsort([run, ids])
    ids, run, key, around, again = (x[order] for x in (ids, run, key, around, again))
    start, windows, lead = unpack_runs(run)
    joined = again[1:] & again[:-1] & (ids[1:] == ids[:-1]) & (start[:-1] + windows[:-1] == start[1:])
    joined &= start[1:] >> 16 == start[:-1] >> 16  # so that the windows stay within 24 bits
    begins = np.flatnonzero(np.append(True, ~joined)[: len(ids)])
    windows = np.add.reduceat(windows, begins) if len(begins) else windows
    ids, start, lead, key, around, again = (x[begins] for x in (ids, start, lead, key, around, again))
    # Any key will do for settled runs, if they don't all go to one task.
    key = np.where(again, mix(ids.view(np.uint64) * BASE + start.view(np.uint64)).view(np.int64), key)
    columns = [pa.array(ids), pa.array(pack_runs(start, windows, lead)), pa.array(key), pa.array(around, mask=again)]
    return pa.RecordBatch.from_arrays(columns, ["id", "run", "key", "around"])


def judge(found: DataFrame) -> DataFrame:
    """``id, run, key`` of runs that repeat earlier ones (``key`` is null) and of those to be cut further."""
    place = F.struct("id", "run")
    same_key = Window.partitionBy("key")
    return (
        found.withColumn("first", F.min(place).over(Window.partitionBy("key", "around")))
        .withColumn("mixed", F.min("around").over(same_key) != F.max("around").over(same_key))
        .withColumn("again", F.col("around").isNull() | (place > F.col("first")))
        .where("again or mixed")
        .select("id", "run", F.when(~F.col("again"), F.col("key")).alias("key"))
    )


def sampled_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all windows of ``docs(id, text)``, one for each anchor."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", 4_000_000):
                data, offsets = text_bytes(part.column("text"))
                start, windows, lead, key, around = anchors(data, offsets, length)
                row = np.searchsorted(offsets, start, "right") - 1
                yield tuples(np.asarray(part.column("id"))[row], pack_runs(start - offsets[row], windows, lead), key, around)

    return docs.mapInArrow(sample, TUPLE)


def shorter_runs(docs: DataFrame, runs: DataFrame, length: int, width: int) -> DataFrame:
    """The unsettled ``runs`` cut into runs of at most ``width`` windows, at places that depend on the anchor only."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", 1_000_000):
                data, offsets = text_bytes(part.column("text"))
                listed = part.column("runs")
                flat = listed.flatten()
                row = np.repeat(np.arange(len(listed)), np.asarray(listed.value_lengths()))
                start, n, lead = unpack_runs(np.asarray(flat.field("run")))
                # One entry for each window, then one for each shorter run.
                inside = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                of, lead = np.repeat(np.arange(len(n)), n), np.repeat(lead, n) - inside
                turn = lead // width
                begins = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (turn[1:] != turn[:-1]))[: len(of)])
                of, lead, turn = of[begins], lead[begins], turn[begins]
                windows = np.diff(np.append(begins, len(inside)))
                row, start = row[of], start[of] + inside[begins]
                at = offsets[row] + start
                common = gram_hashes(data, length - width + 1)[at + lead - turn * width]
                key = mix(common * BASE + np.asarray(flat.field("key")).view(np.uint64)[of] + turn.astype(np.uint64))
                around = surroundings(gram_hashes(data, length), at, windows, lead)
                ids = np.asarray(part.column("id"))[row]
                yield tuples(ids, pack_runs(start, windows, lead), key.view(np.int64), around.view(np.int64))

    listed = runs.where("key is not null").groupBy(F.col("id").alias("_id"))
    listed = listed.agg(F.collect_list(F.struct("run", "key")).alias("runs"))
    joined = docs.join(listed, F.col("id") == F.col("_id"), "left").where("runs is not null").select("id", "text", "runs")
    return joined.mapInArrow(cut, TUPLE)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Texts without the bytes that a string of ``length`` bytes repeats from earlier on.

    ``docs`` has ``doc_id`` (an integer) and ``text``. Earlier means a smaller
    ``doc_id``, or a smaller position in the same document; null ids come last.
    Strings are judged on the input and never cross documents. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes, which may
    cut a character), one row per input row; rows that repeat a ``doc_id`` with the same text
    are judged as one document. Null texts count as empty.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    runs = store_table(judge(sampled_runs(source, length)), "repeated-runs")
    settled = runs.where("key is null")
    for width in SHORTER_RUNS:
        runs = judge(shorter_runs(source, runs, length, width))
        settled = settled.unionByName(runs.where("key is null"))
    listed = settled.groupBy(F.col("id").alias("_id")).agg(F.collect_list("run").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", 4_000_000):
                data, offsets = text_bytes(part.column("text"))
                spans = part.column("spans").fill_null([])
                row = np.repeat(np.arange(len(spans)), np.asarray(spans.value_lengths()))
                start, windows, _ = unpack_runs(np.asarray(spans.flatten(), np.int64))
                start = start + offsets[row]
                depth = np.bincount(start, minlength=len(data) + 1)
                depth -= np.bincount(start + windows + length - 1, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
                removed, begun = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
                texts = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = part.column("id")
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(np.diff(x)) for x in (offsets, removed, begun)), pa.array(texts, pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = source.join(listed, F.col("id") == F.col("_id"), "left").select("id", "text", "spans")
    out = joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 100 bytes are gone."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
