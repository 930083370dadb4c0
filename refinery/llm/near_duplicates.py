"""Groups of near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every document gets a signature of ``SYMBOLS`` MinHash values, 16 bits each. Two
documents whose shingle sets have a Jaccard similarity of 0.8 differ in about a
fifth of them, and with probability over 0.999 in at most ``MOST_ERRORS``. A
signature is split into ``CHUNKS`` chunks; by the pigeonhole principle, two
signatures within that distance have a chunk with at most one differing symbol.
A document is filed under each chunk with each of its symbols left out in turn,
so every pair within the distance shares a key.

No step lists all pairs of a group. Documents that share a key are joined by a
spanning forest of pairs within the distance; the components of these forests
hold all links, and in each component the full shingle sets are compared by a
search that visits every document once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.text_hashing import BASE, blocks, mix, shingle_sets
from refinery.operators.graph import connected_components
from refinery.session import cut_lineage, read_table

SYMBOLS = 48
CHUNKS = 10
MOST_ERRORS = 2 * CHUNKS - 1
BUCKET_ROWS = 4_000  # signatures compared in one group
GROUP_SHINGLES = 4_000_000  # shingles compared in one group
NO_ID = 2**63 - 1  # stands for a null id

_FACTORS = np.random.Generator(np.random.PCG64(48)).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SYMBOLS`` 16-bit MinHash values for each non-empty set between consecutive offsets."""
    spread = mix(values)
    out = np.empty((len(offsets) - 1, SYMBOLS), np.uint16)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(spread * factor, offsets[:-1])
        out[:, k] = mix(least) >> np.uint64(48)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk with one symbol left out, in turn."""
    keys = []
    for number, chunk in enumerate(np.array_split(np.arange(SYMBOLS), CHUNKS)):
        for hole in chunk:
            key = np.full(len(signature), number * SYMBOLS + int(hole), np.uint64)
            for symbol in chunk[chunk != hole]:
                key = mix(key * BASE + signature[:, symbol])
            keys.append(key)
    return np.stack(keys, axis=1)


def forest(count: int, near) -> Iterator[tuple[int, int]]:
    """Edges that span the components of a graph; ``near(x, others)`` tells which others x is linked with."""
    left = np.arange(count)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            linked = near(node, left)
            for other in left[linked]:
                yield int(node), int(other)
            queue.extend(left[linked])
            left = left[~linked]


def _within_distance(marks: np.ndarray):
    """Tells which rows of ``marks`` differ from one row in at most ``MOST_ERRORS`` symbols."""
    return lambda x, others: (marks[others] != marks[x]).sum(1) <= MOST_ERRORS


def signature_edges(ids: np.ndarray, marks: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Spanning pairs of ids within ``MOST_ERRORS``, for each group of signatures."""
    sizes = np.diff(offsets)
    first = np.repeat(offsets[:-1], sizes)
    close = (marks != marks[first]).sum(1) <= MOST_ERRORS
    simple = np.repeat(np.logical_and.reduceat(close, offsets[:-1]), sizes) & (first != np.arange(len(ids)))
    edges = [np.stack([ids[simple], ids[first[simple]]])]
    for at in np.flatnonzero(~np.logical_and.reduceat(close, offsets[:-1])):
        own, own_ids = marks[offsets[at] : offsets[at + 1]], ids[offsets[at] : offsets[at + 1]]
        pairs = list(forest(len(own), _within_distance(own)))
        if pairs:
            edges.append(own_ids[np.array(pairs).T])
    return edges


def set_edges(ids: np.ndarray, values: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Spanning pairs of ids whose sets have ``100 * intersection >= percent * union``."""
    sizes = np.diff(offsets)
    dense = np.unique(values, return_inverse=True)[1]
    mark = np.zeros(int(dense.max()) + 1, bool)

    def near(x: int, others: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
        able = np.flatnonzero(100 * small >= percent * large)
        linked = np.zeros(len(others), bool)
        if len(able):
            chosen = others[able]
            mark[dense[offsets[x] : offsets[x + 1]]] = True
            starts = np.cumsum(sizes[chosen]) - sizes[chosen]
            at = np.arange(int(sizes[chosen].sum())) + np.repeat(offsets[chosen] - starts, sizes[chosen])
            common = np.add.reduceat(mark[dense[at]], starts, dtype=np.int64)
            linked[able] = 100 * common >= percent * (sizes[chosen] + sizes[x] - common)
            mark[dense[offsets[x] : offsets[x + 1]]] = False
        return linked

    return [(int(ids[a]), int(ids[b])) for a, b in forest(len(ids), near)]


def _components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node, component`` from pairs ``a, b``."""
    links = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("key"))
    return connected_components(nodes, links)


def _pairs(edges: list[np.ndarray]) -> pa.RecordBatch:
    both = np.concatenate([np.zeros((2, 0), np.int64), *edges], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, one, two, marks``: a set's size, a 128-bit print of it, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", 500_000):
                values, offsets = shingle_sets(part.column("text"), words)
                sizes = np.diff(offsets)
                full = sizes > 0
                prints, marks = np.zeros((2, len(sizes)), np.int64), [None] * len(sizes)
                if full.any():
                    starts = offsets[:-1][full]
                    for k in (0, 1):
                        prints[k, full] = np.add.reduceat(mix(values + np.uint64(k << 50)), starts).view(np.int64)
                    for at, mark in zip(np.flatnonzero(full), signatures(values, np.append(starts, len(values))), strict=True):
                        marks[at] = mark.tobytes()
                columns = part.column("id"), pa.array(sizes), *map(pa.array, prints), pa.array(marks, pa.binary())
                yield pa.RecordBatch.from_arrays([*columns], ["id", "n_shingles", "one", "two", "marks"])

    return docs.mapInArrow(run, "id long, n_shingles long, one long, two long, marks binary")


def signature_links(sketches: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of documents within the distance that connect all documents within the distance."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                found = chunk_keys(marks).view(np.int64)
                ids = np.repeat(np.asarray(batch.column("id")), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.ravel())], ["id", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            if len(members):
                flat = members.flatten()
                marks = np.frombuffer(b"".join(flat.field("marks").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                offsets = np.concatenate([[0], np.cumsum(np.asarray(members.value_lengths()))])
                yield _pairs(signature_edges(np.asarray(flat.field("id")), marks, offsets))

    filed = sketches.select("id", "marks").mapInArrow(keys, "id long, key long")
    buckets = filed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), F.sum(F.xxhash64("id") % 2**40).alias("who")
    )
    # Near copies share many keys; one key for each set of documents is enough.
    shared = buckets.where("n > 1").groupBy("n", "least", "who").agg(F.min("key").alias("k")).select("k", "n", "least")
    members = filed.join(shared, F.col("key") == F.col("k")).select("id", "key", "n", "least")
    known = sketches.select(F.col("id").alias("i"), "marks")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BUCKET_ROWS)).alias("part")
    groups = (
        cut_lineage(members)
        .join(known, F.col("id") == F.col("i"))
        .groupBy("key", part)
        .agg(F.collect_list(F.struct("id", "marks")).alias("members"))
    )
    # The parts of a very large bucket are tied together; this can only widen a component.
    ties = members.where(F.col("n") > BUCKET_ROWS).select(F.col("id").alias("a"), F.col("least").alias("b"))
    return groups.select("members").mapInArrow(compare, "a long, b long").unionByName(ties).distinct()


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect all similar documents within each group.

    ``groups`` has ``node, component, n_shingles``. A group with more shingles than fit
    one task is split into parts, and every two parts meet in a task of their own.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                values, offsets = shingle_sets(part.column("text"), words)
                shingles = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
                kept = [part.column(c) for c in ("id", "component", "parts")]
                yield pa.RecordBatch.from_arrays([*kept, shingles], ["id", "component", "parts", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def finish() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            lists = table.column("shingles").combine_chunks()
            offsets = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
            edges = set_edges(np.asarray(table.column("id")), np.asarray(lists.flatten()), offsets, percent)
            return _pairs([np.array(edges, np.int64).reshape(-1, 2).T])

        for batch in batches:  # sorted, so a group's rows follow one another
            names = np.stack([np.asarray(batch.column(c)) for c in ("component", "low", "high")])
            cuts = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if stop > start:
                    if held and key != tuple(names[:, start]):
                        yield finish()
                        held = []
                    key = tuple(names[:, start])
                    held.append(batch.slice(start, stop - start))
        if held:
            yield finish()

    total = groups.groupBy(F.col("component").alias("c")).agg(
        F.ceil(F.sum("n_shingles") * 2 / GROUP_SHINGLES).alias("parts"), F.count(F.lit(1)).alias("n")
    )
    wanted = groups.join(total.where("n > 1"), F.col("component") == F.col("c")).select("node", "component", "parts")
    texts = docs.join(wanted, F.col("id") == F.col("node")).select("id", "text", "component", "parts")
    spread = texts.mapInArrow(sets, "id long, component long, parts long, shingles array<long>")
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    # With at most two parts, all documents of a group meet at once.
    partners = F.when(F.col("parts") <= 2, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    )
    placed = spread.withColumn("own", F.when(F.col("parts") <= 2, F.lit(0)).otherwise(own)).withColumn(
        "other", F.explode(partners)
    )
    pairs = placed.select(
        "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "shingles"
    )
    names = ("component", "low", "high")
    return pairs.repartition(*names).sortWithinPartitions(*names).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their sets of ``words``-word shingles (A-Z
    lower-cased) satisfy ``100 * intersection >= percent * union``; shorter texts are one
    shingle. ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    that document. Texts without words, and null ones, are linked with nothing.
    ``doc_id`` is an integer that identifies a document; null ids count as one
    document that comes last. ``percent`` below 80 loses recall.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    sketches = cut_lineage(sketch(source, words))
    prints = ("one", "two", "n_shingles")
    full = sketches.where("n_shingles > 0")
    unique = cut_lineage(full.groupBy(*prints).agg(F.min("id").alias("id"), F.min("marks").alias("marks")))
    nodes = unique.select(F.col("id").alias("node"), "n_shingles").groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    candidates = _components(nodes, signature_links(unique)).join(nodes, "node")
    links = confirmed_links(source, candidates, words, percent)
    found = _components(nodes.select("node"), links)
    first = unique.select(*(F.col(c).alias(f"{c}_") for c in prints), F.col("id").alias("first"))
    same = [F.col(c) == F.col(f"{c}_") for c in prints]
    component = F.coalesce("component", "id")
    return (
        sketches.join(first, same, "left")
        .join(found, F.col("first") == F.col("node"), "left")
        .select(
            F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
            "n_shingles",
            F.nullif(component, F.lit(NO_ID)).alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
