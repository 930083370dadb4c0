"""Find stretches of text that repeat one passage back to back, and keep the passage once.

A run is a stretch of words with a smallest period ``p``: words ``p`` apart are
equal, over at least two periods, and no neighbouring word continues it. Texts
are searched octave by octave: for periods from ``P`` to ``2 * P - 1`` they are
cut into overlapping tiles, half a ``P`` apart. Any run of such a period covers
a whole half tile, which then occurs again one period later; hashes find the
tiles where that happens. Each of these is solved on its own: Z-functions at
its boundary tell for every period how far the words before and after it match
those one period on. The matches, cut at the tiles' edges, are then grouped by
document and period and stitched together to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.text_hashing import BASE, IS_SPACE, blocks, mix, text_bytes, word_spans

SHORT = 16  # shorter periods are looked for by comparing all words with those a period on
COMPARED = 2_000_000  # hashes compared at once
RUNS = "array<struct<start:long,length:long,period:long>>"


def words_of(column: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words of all texts, as runs of characters other than ASCII white space, and their number per text."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    cuts = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(data[~IS_SPACE[data]]))
    return words, np.bincount(rows, minlength=len(column)).astype(np.int64)


def z_function(words: list[int], count: int) -> list[int]:
    """For each of the first ``count`` places, how many words from there on equal those from the start on."""
    z, size, left, right = [len(words)] * min(count, 1), len(words), 0, 0
    for i in range(1, count):
        same = 0
        if i < right:
            same = z[i - left]
            if same < right - i:
                z.append(same)
                continue
            same = right - i
        while i + same < size and words[same] == words[i + same]:
            same += 1
        z.append(same)
        if i + same > right:
            left, right = i, i + same
    return z


class TextRuns:
    """The words of several texts as numbers end to end; a number of its own parts each text from the next.

    ``search`` gives ``text, period, start, stop`` of matches: from word
    ``start`` of the text up to ``stop``, each word equals the one ``period``
    words on. Matches that touch belong together.
    """

    def __init__(self, column: pa.Array, min_length: int):
        words, counts = words_of(column)
        coded = words.dictionary_encode()
        self.stop = np.cumsum(counts + 1) - 1
        self.start = self.stop - counts
        self.codes = np.empty(len(words) + len(counts), np.int64)
        own = np.ones(len(self.codes), bool)
        own[self.stop] = False
        self.codes[own] = np.asarray(coded.indices)
        self.codes[self.stop] = -1 - np.arange(len(counts))
        self.min_length = min_length
        self.longest = int(counts.max(initial=0))

    def _enough(self, period: int) -> int:
        """How many words must match for a run."""
        return max(self.min_length - period, period)

    def search(self) -> np.ndarray:
        found = [self._short(period) for period in range(1, min(SHORT, self.longest // 2 + 1))]
        hashes, width, octave = mix(self.codes.astype(np.uint64)), 1, SHORT
        while 2 * octave <= self.longest:
            while 2 * width < octave:
                hashes = mix(hashes[:-width] * BASE + hashes[width:])
                width *= 2
            found += [self._tile(int(edge), octave) for edge in self._candidates(hashes, octave)]
            octave *= 2
        parts = np.concatenate([np.zeros((0, 3), np.int64), *found])
        text = np.searchsorted(self.stop, parts[:, 1])
        return np.column_stack([text, parts[:, 0], parts[:, 1:] - self.start[text, None]])

    def _short(self, period: int) -> np.ndarray:
        """Whole matches of a short period, without those of a shorter one that divides it."""
        same = np.flatnonzero(self.codes[period:] == self.codes[:-period])
        first = np.flatnonzero(np.diff(same, prepend=-2) > 1)
        start, size = same[first], np.diff(first, append=len(same))
        long = size >= self._enough(period)
        start, size = start[long], size[long]
        once = self.codes[start[:, None] + np.arange(period)]
        whole = np.ones(len(start), bool)
        for part in range(1, period // 2 + 1):
            if period % part == 0:
                whole &= (once[:, part:] != once[:, :-part]).any(1)
        return np.column_stack([np.full(len(start), period), start, start + size])[whole]

    def _candidates(self, hashes: np.ndarray, octave: int) -> np.ndarray:
        """Tile boundaries whose next ``octave / 2`` words occur again a period later."""
        half = octave // 2
        edges = np.arange(0, len(self.codes), half)
        edges = edges[edges + half + octave <= self.stop[np.searchsorted(self.stop, edges)]]
        later = np.lib.stride_tricks.sliding_window_view(np.append(hashes, np.zeros(2 * octave, np.uint64)), octave)
        step = max(COMPARED // octave, 1)
        hits = [
            (later[part + octave] == hashes[part, None]).any(1)
            for part in (edges[i : i + step] for i in range(0, len(edges), step))
        ]
        return edges[np.concatenate([np.zeros(0, bool), *hits])]

    def _tile(self, edge: int, octave: int) -> np.ndarray:
        """Matches of the octave's periods around one boundary, as far as the tile reaches."""
        text = int(np.searchsorted(self.stop, edge))
        low, high = max(edge - octave // 2, int(self.start[text])), min(edge + 3 * octave, int(self.stop[text]))
        ahead = self.codes[edge:high].tolist()
        longest = min(2 * octave, len(ahead))
        after = z_function(ahead, longest)
        back = self.codes[low:edge][::-1].tolist()
        before = z_function([*back, None, *ahead[:longest][::-1]], len(back) + 1 + longest - octave + 1)
        out, part = [], 1
        for period in range(octave, longest):
            if after[period] < octave // 2:
                continue
            while part + after[part] < period:
                part += 1
            if part < period and period % part == 0:
                continue  # the passage itself repeats a shorter one
            behind = before[len(back) + 1 + longest - period] if back else 0
            goes_on = behind == octave // 2 or (period + after[period] == len(ahead) and high < self.stop[text])
            if goes_on or behind + after[period] >= self._enough(period):
                out.append((period, edge - behind, edge + after[period]))
        return np.array(out, np.int64).reshape(-1, 3)


def _same_text(left: DataFrame, right: DataFrame, columns: tuple[str, ...]):
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id, text_hash, runs`` of every text with a run of at least ``min_length`` words.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start, then period. ``text_hash`` is ``xxhash64(text)``: it keeps texts
    apart whose ids are null or repeat.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = TextRuns(part.column("text"), min_length).search()
                rows = pa.array(found[:, 0])
                columns = [part.column("doc_id").take(rows), part.column("text_hash").take(rows)]
                columns += [pa.array(found[:, i]) for i in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "period", "start", "stop"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    matches = keyed.mapInArrow(search, f"doc_id {kind}, text_hash long, period long, start long, stop long")
    by_period = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "stop")
    reached = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    stitched = matches.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_period))
    runs = stitched.groupBy("doc_id", "text_hash", "period", "run").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length")
    )
    runs = runs.where(F.col("length") >= F.greatest(F.lit(min_length), 2 * F.col("period")))
    listed = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    in_order = F.transform(listed, lambda r: F.struct(r["start"], r["length"], r["period"]))
    return runs.groupBy("doc_id", "text_hash").agg(in_order.cast(RUNS).alias("runs"))


def keep_once(column: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the words that repeat a run's first period, the others joined by one space."""
    words, counts = words_of(column)
    first = np.cumsum(counts) - counts
    cuts, each = np.asarray(runs.offsets), runs.flatten()
    start, length, period = (np.asarray(each.field(i), np.int64) for i in range(3))
    start = start + np.repeat(first, np.diff(cuts))
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.cumsum(depth[:-1]) == 0
    left = np.append(0, np.cumsum(kept))[np.append(first, len(words))].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)).cast(pa.string())), " ")


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id, text`` to ``doc_id, runs, text``, each run's passage kept once.

    A word goes if any run holds it after that run's first period. White space
    between words becomes one space. One row comes back for each row, repeated
    rows and null ids included; null and empty texts have no runs and an empty
    text, and other columns are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                runs = part.column("runs")
                columns = [part.column("doc_id"), runs, keep_once(part.column("text"), runs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs = periodic_runs(docs, min_length)
    both = keyed.join(runs, _same_text(keyed, runs, ("doc_id", "text_hash")), "left")
    both = both.select(keyed["doc_id"], F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, text string")
