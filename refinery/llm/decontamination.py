"""Find benchmark items that leaked into documents, small edits included.

By the q-gram lemma, a passage within ``e`` edits of an item of ``m`` letters
shares at least ``m + 1 - q (e + 1)`` of its q-grams, and they lie within ``e``
diagonals of each other. Documents are therefore scanned for shared q-grams,
which are counted in overlapping diagonal bands; bands that reach the bound are
confirmed by aligning item and passage.

Items come in blocks of bounded size. Each block is sent to every task and
checked in one pass over the documents, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refinery.llm.text_hashing import blocks, gram_hashes, mix, text_bytes
from refinery.session import read_table

BLOCK_BYTES = 1_000_000
FILTER_BITS = 23
PIECE = 160  # letters; a passage of one and a half times as many always holds a whole piece
PAIRS = 1_000_000  # shared q-grams counted at once
CELLS = 400_000  # of all alignments done at once

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PLAIN = np.where(_LETTER, np.arange(256), 32).astype(np.uint8)
_PLAIN[65:91] += 32


def plain_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case text in which a run of other characters is one space: bytes, offsets, source positions."""
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the first character after a letter stands for its run
    at = np.flatnonzero(kept)
    return _PLAIN[data[at]], np.searchsorted(at, offsets), at


def alignments(items: list[np.ndarray], edits: np.ndarray, low: np.ndarray, late: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Banded alignments of items with passages of ``data``: one row ``edits, start, end`` for each item.

    The passage of item ``i`` starts ``0 .. 4 * edits[i] + 1`` letters after ``low[i]``.
    Items are read from the end where ``late`` is false. Those that need more than
    their ``edits`` are given up on the way; they get a number above every limit.
    """
    sizes = np.array([len(t) for t in items])
    width = 4 * int(edits.max()) + 2
    letters = np.zeros((len(items), int(sizes.max())), np.uint8)
    for row, (text, forward) in enumerate(zip(items, late, strict=True)):
        letters[row, : len(text)] = text if forward else text[::-1]
    steps = np.arange(width)
    # A cell holds the edits above and, to choose among equals, the shortest passage's start below.
    cost = np.int64(1) << 32
    cells = np.tile(width - 1 - steps, (len(items), 1)).astype(np.int64)
    first = np.where(late, low, low + sizes + width - 2)
    way = np.where(late, 1, -1)
    out = np.full((len(items), 3), 2**31, np.int64)
    active = np.arange(len(items))
    for at in range(int(sizes.max()) + 1):
        ended = sizes[active] == at
        if ended.any():
            done, last = active[ended], cells[ended].argmin(1)
            best = cells[ended, :][np.arange(len(done)), last]
            begin = first[done] + way[done] * (width - 1 - best % cost)
            end = first[done] + way[done] * (at + last)
            back = way[done] < 0
            out[done] = np.stack([best // cost, np.where(back, end, begin) + back, np.where(back, begin, end) + back], 1)
        if ended.any() or at % 8 == 7:
            going = ~ended & (cells.min(1) // cost <= edits[active])
            active, cells = active[going], cells[going]
        if not len(active):
            break
        where = first[active, None] + way[active, None] * (at + steps)
        same = (data.take(where, mode="clip") == letters[active, at, None]) & (where >= 0) & (where < len(data))
        new = cells + cost * ~same
        new[:, :-1] = np.minimum(new[:, :-1], cells[:, 1:] + cost)
        cells = np.minimum.accumulate(new - steps * cost, axis=1) + steps * cost
    return out


@dataclass
class ItemIndex:
    """The q-grams of a block of items, with what each item needs to count as found."""

    ids: list
    texts: list[np.ndarray]
    q: int
    share: float

    def __post_init__(self) -> None:
        # Long items are also searched in pieces, each overlapping the next by half.
        self.owner, self.part = [*range(len(self.ids))], [False] * len(self.ids)
        for item, text in enumerate(self.texts[:]):
            for start in range(0, len(text) - PIECE + 1, PIECE // 2) if len(text) >= 2 * PIECE else ():
                self.texts.append(text[start : start + PIECE])
                self.owner.append(item)
                self.part.append(True)
        self.sizes = sizes = np.array([len(t) for t in self.texts])
        self.edits = np.minimum((self.share * sizes).astype(int), sizes // self.q - 1)
        self.least = sizes + 1 - self.q * (self.edits + 1)
        grams = [mix(gram_hashes(t, self.q)) for t in self.texts]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        # An item's passage is covered by windows of this width; one of them holds its share of the q-grams.
        self.window = int(sizes.min())
        self.reach = int((sizes + self.edits).max())
        self.dense = int((-(-self.least // -(-(sizes + self.edits) // self.window))).min())

    def _hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of known q-grams wherever a passage around a window with enough of them can lie."""
        hashes = mix(gram_hashes(data, self.q))
        known = self.known[hashes >> np.uint64(64 - FILTER_BITS)]
        total = np.concatenate([[0], np.cumsum(known, dtype=np.int32), np.full(self.window, known.sum(), np.int32)])
        full = np.flatnonzero(total[self.window :] - total[: -self.window] >= self.dense)
        marks = np.zeros(len(total) + 1, np.int32)
        np.add.at(marks, np.maximum(full - self.reach, 0), 1)
        np.add.at(marks, np.minimum(full + self.window + self.reach, len(total)), -1)
        at = np.flatnonzero(known & (np.cumsum(marks)[: len(known)] > 0))
        return at, hashes[at]

    def _candidates(self, at: np.ndarray, slot: np.ndarray, row: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Columns ``row, text, band, late`` of diagonal bands with enough shared q-grams.

        ``late`` tells that most of them lie in the text's second half. Where many items share
        q-grams, documents are read in overlapping stretches, each longer than any passage.
        """
        pairs = np.cumsum(self.count[slot])
        start = 0
        while start < len(at):
            stop = int(np.searchsorted(pairs, pairs[start] + PAIRS))
            stop = max(stop, int(np.searchsorted(at, at[start] + 2 * self.reach)), start + 1)
            count = self.count[slot[start:stop]]
            pair = np.repeat(self.first[slot[start:stop]] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            text, place = self.item[pair], self.place[pair]
            where, rows = np.repeat(at[start:stop], count), np.repeat(row[start:stop], count)
            band = (where - offsets[rows] - place) // (self.edits[text] + 1)
            least, most = int(band.min()) - 1, int(band.max()) + 1
            key = ((rows - rows[0]) * len(self.texts) + text) * (most - least) + band - least
            late = 2 * place > self.sizes[text]
            keys = np.sort(np.concatenate([key, key - 1]) * 2 + np.tile(late, 2))
            first = np.flatnonzero(np.append(True, keys[1:] >> 1 != keys[:-1] >> 1))
            sizes, lates = np.diff(np.append(first, len(keys))), np.add.reduceat(keys & 1, first)
            found, band = np.divmod(keys[first] >> 1, most - least)
            found, text = np.divmod(found, len(self.texts))
            enough = sizes >= self.least[text]
            yield np.stack([found + rows[0], text, band + least, 2 * lates > sizes], 1)[enough]
            if stop == len(at):
                break
            start = max(int(np.searchsorted(at, at[stop] - self.reach)), start + 1)

    def leaks(self, texts: pa.Array) -> list[tuple[int, object, int, int, int, bool]]:
        """``row, item id, edits, start, end, whole`` of the closest passage for each text and item; bytes of the text."""
        raw, raw_offsets = text_bytes(texts)
        data, offsets, source = plain_letters(raw, raw_offsets)
        at, hashes = self._hits(data)
        slot = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        row = np.searchsorted(offsets, at, "right") - 1
        real = (self.hashes[slot] == hashes) & (at + self.q <= offsets[row + 1])
        found: dict[tuple[int, int], tuple[bool, int, int, int]] = {}

        def keep(row: int, text: int, edits: int, start: int, end: int) -> None:
            key, new = (row, self.owner[text]), (self.part[text], edits, start, end)
            if edits <= self.edits[text]:
                found[key] = min(found.get(key, new), new)

        for candidates in self._candidates(at[real], slot[real], row[real], offsets):
            unsure: list[tuple[int, int, int, int]] = []
            for row, text, band, late in candidates.tolist():
                if found.get((row, self.owner[text]), (True, 1))[:2] <= (self.part[text], 0):
                    continue
                edits, letters = int(self.edits[text]), self.texts[text]
                low = int(offsets[row]) + band * (edits + 1) - edits
                start, stop = max(low, int(offsets[row])), min(low + len(letters) + 4 * edits + 2, int(offsets[row + 1]))
                exact = data[start:stop].tobytes().find(letters.tobytes())
                if exact >= 0:
                    keep(row, text, 0, start + exact, start + exact + len(letters))
                elif edits:
                    unsure.append((row, text, low, late))
            unsure.sort(key=lambda c: (c[0], len(self.texts[c[1]])))
            while unsure:
                # Texts of one document and similar length are aligned together.
                widest = 4 * int(self.edits[unsure[-1][1]]) + 2
                together = unsure[-max(CELLS // (widest + len(self.texts[unsure[-1][1]])), 1) :]
                together = [c for c in together if c[0] == unsure[-1][0]]
                del unsure[-len(together) :]
                rows, numbers, lows, lates = map(np.array, zip(*together, strict=True))
                begin, end = int(offsets[rows[0]]), int(offsets[rows[0] + 1])
                chosen = [self.texts[n] for n in numbers]
                aligned = alignments(chosen, self.edits[numbers], lows - begin, lates.astype(bool), data[begin:end])
                for text, (edits, start, stop) in zip(numbers.tolist(), aligned.tolist(), strict=True):
                    keep(int(rows[0]), text, edits, max(start + begin, begin), min(stop + begin, end))
        out = []
        for (row, item), (part, edits, start, end) in found.items():
            first, last = (int(source[p]) - int(raw_offsets[row]) for p in (start, end - 1))
            out.append((row, self.ids[item], edits, first, last + 1, not part))
        return out


def item_blocks(items: DataFrame, q: int, share: float) -> Iterator[ItemIndex]:
    """Indexes over ``item_id, text``, each of about ``BLOCK_BYTES``; items of fewer than ``q`` letters are left out."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        plain = plain_letters(data, np.array([0, len(data)]))[0]
        plain = plain[:-1] if len(plain) and plain[-1] == 32 else plain
        if len(plain) >= q:
            ids.append(row.item_id)
            texts.append(plain)
            size += len(plain)
        if size >= BLOCK_BYTES:
            yield ItemIndex(ids, texts, q, share)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex(ids, texts, q, share)


def find_leaks(docs: DataFrame, items: DataFrame, q: int = 12, share: float = 0.05) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, edits, start_byte, end_byte, whole``.

    A document holds an item if a passage of it differs in at most ``share`` of
    the item's letters. Case, white space and punctuation don't count. Items of
    ``2 * PIECE`` letters or more are also found by a piece of ``PIECE`` letters; if
    only pieces are there, ``whole`` is false and the other columns describe the closest one. There is
    one row per document and item, for the closest passage; its place is in bytes
    of the UTF-8 text. Null and empty texts and items of fewer than ``q`` letters
    match nothing; repeated items are reported one by one.
    """
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, edits int, start_byte long, end_byte long, whole boolean"

    def scan(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch, "text", 250_000):
                    found = index.leaks(part.column("text"))
                    if found:
                        rows, ids, edits, starts, ends, whole = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                part.column("doc_id").take(pa.array(rows)),
                                pa.array(ids, items_type),
                                pa.array(edits, pa.int32()),
                                pa.array(starts, pa.int64()),
                                pa.array(ends, pa.int64()),
                                pa.array(whole, pa.bool_()),
                            ],
                            ["doc_id", "item_id", "edits", "start_byte", "end_byte", "whole"],
                        )

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    items_type = items.limit(0).select("item_id").toArrow().schema.field(0).type
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(items, q, share):
        found = found.unionByName(scan(index))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, q: int = 12, share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds none of ``items``, by the rule of ``find_leaks``, with all columns."""

    def keep(index: ItemIndex):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch, "text", 250_000):
                    kept = np.ones(part.num_rows, bool)
                    kept[[row for row, *_ in index.leaks(part.column("text"))]] = False
                    yield part.filter(pa.array(kept))

        return clean

    for index in item_blocks(items, q, share):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
