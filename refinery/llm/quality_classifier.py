"""Document quality by a factorisation machine over hashed words and text structure.

The machine scores a sparse feature vector x as ``b + w.x`` plus a product of
factor vectors for every pair of features. By the identity
``sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i (v_if x_i)^2]``
the pairs cost no more than the features themselves. Features are the words of
the whole text, hashed to buckets, and a few measures of its structure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.language_id import held_out
from refinery.llm.text_hashing import blocks, text_bytes, word_hashes, word_spans
from refinery.session import read_table

BUCKETS = 1 << 14
STRUCTURE = 8
FACTORS = 8
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3  # documents that score less are rejected


@dataclass
class Features:
    """Sparse rows: row ``i`` has the ``column``/``value`` entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    column: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


def _share(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of true values between consecutive offsets; 0 for an empty stretch."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)


def text_features(texts: pa.Array) -> Features:
    """Features of each text: structure first, then its distinct word buckets, scaled to length 1."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    n = len(texts)
    words = np.bincount(rows, minlength=n)
    word_cuts = np.concatenate([[0], np.cumsum(words)])
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    key = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[1:] != key[:-1]
    key = key[fresh]
    row = (key >> np.uint64(40)).astype(np.int64)
    distinct = np.bincount(row, minlength=n)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    structure = np.stack(
        [
            np.ones(n),
            np.minimum(np.log1p(words) / 8, 2),
            _share(~letter & (data > 32), offsets) * 4,
            _share((data >= 65) & (data <= 90), offsets) * 2,
            _share((data >= 48) & (data <= 57), offsets) * 4,
            _share(again, word_cuts) * 2,
            distinct / np.maximum(words, 1),
            np.minimum(np.diff(offsets) / np.maximum(words, 1) / 10, 3),
        ],
        axis=1,
    )
    column = (key % np.uint64(BUCKETS)).astype(np.int32) + STRUCTURE
    sizes = distinct + STRUCTURE
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    all_columns, values = np.empty(cuts[-1], np.int32), np.empty(cuts[-1], np.float32)
    head = (cuts[:-1, None] + np.arange(STRUCTURE)).ravel()
    all_columns[head], values[head] = np.tile(np.arange(STRUCTURE, dtype=np.int32), n), structure.ravel()
    rest = np.ones(cuts[-1], bool)
    rest[head] = False
    all_columns[rest], values[rest] = column, (1 / np.sqrt(np.maximum(distinct, 1)))[row]
    return Features(all_columns, values, cuts)


@dataclass
class FactorisationMachine:
    """Weights of the single features and factor vectors of their pairs."""

    weights: np.ndarray
    factors: np.ndarray

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Raw scores, and what the gradient needs: weighted factors and their sum for each row."""
        at = x.offsets[:-1]
        scaled = self.factors[x.column] * x.value[:, None]
        total = np.add.reduceat(scaled, at, axis=0)
        pairs = 0.5 * ((total**2).sum(1) - np.add.reduceat((scaled**2).sum(1), at))
        return np.add.reduceat(self.weights[x.column] * x.value, at) + pairs, scaled, total

    def probability(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -30, 30)))


def _rows(x: Features, chosen: np.ndarray) -> Features:
    sizes = np.diff(x.offsets)[chosen]
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(cuts[-1]) + np.repeat(x.offsets[chosen] - cuts[:-1], sizes)
    return Features(x.column[at], x.value[at], cuts)


def fit_machine(x: Features, y: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.02) -> FactorisationMachine:
    """Logistic loss with both labels weighing the same in total, by ``steps`` AdaGrad steps.

    A score thus says what the text alone tells, whatever the share of good
    documents. The batches are shuffled by a fixed seed, so fits repeat.
    """
    rng = np.random.default_rng(5)
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    size = STRUCTURE + BUCKETS
    model = FactorisationMachine(
        np.zeros(size, np.float32), rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32)
    )
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32)
    done = 0
    while done < steps:
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch)[: steps - done]:
            done += 1
            chosen = order[start : start + batch]
            part = _rows(x, chosen)
            score, scaled, total = model.sums(part)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[chosen]) * weight[chosen] / len(chosen)
            sizes = np.diff(part.offsets)
            pull = (np.repeat(error, sizes) * part.value).astype(np.float32)
            columns, place = np.unique(part.column, return_inverse=True)
            by_factor = pull[:, None] * (np.repeat(total, sizes, axis=0) - scaled)
            grad_w = np.bincount(place, pull) + 1e-6 * model.weights[columns]
            grad_v = np.stack([np.bincount(place, by_factor[:, f]) for f in range(FACTORS)], 1)
            grad_v += 1e-5 * model.factors[columns]
            seen_w[columns] += grad_w**2
            seen_v[columns] += grad_v**2
            model.weights[columns] -= 5 * rate * grad_w / np.sqrt(seen_w[columns])
            model.factors[columns] -= rate * grad_v / np.sqrt(seen_v[columns])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents, those with the smallest id hashes.

    ``labels(doc_id, quality)`` marks good documents 1 and bad ones 0; null labels
    don't count. Held-out documents are never learnt from. Without any label the
    model scores everything 0.5.
    """
    marked = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = marked.select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_y"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_y").limit(sample_rows)  # so small enough to broadcast

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                x = text_features(part.column("text"))
                cuts = pa.array(x.offsets, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_y"),
                        pa.ListArray.from_arrays(cuts, pa.array(x.column)),
                        pa.ListArray.from_arrays(cuts, pa.array(x.value)),
                    ],
                    ["y", "column", "value"],
                )

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    found = sample.select("_y", "text").mapInArrow(extract, "y double, column array<int>, value array<float>").toArrow()
    if not found.num_rows:
        return FactorisationMachine(
            np.zeros(STRUCTURE + BUCKETS, np.float32), np.zeros((STRUCTURE + BUCKETS, FACTORS), np.float32)
        )
    found = found.combine_chunks()
    columns, values = (found.column(c).combine_chunks() for c in ("column", "value"))
    sizes = np.asarray(columns.value_lengths())
    x = Features(np.asarray(columns.flatten()), np.asarray(values.flatten()), np.concatenate([[0], np.cumsum(sizes)]))
    return fit_machine(x, np.asarray(found.column("y")))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, text`` to ``doc_id, score``: the probability that a document is good.

    Every text gets a score, null and empty ones too; equal texts score alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = model.probability(text_features(part.column("text"))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield part.filter(pa.array(model.probability(text_features(part.column("text"))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def run_quality_scores(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
