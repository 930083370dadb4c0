"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from refinery.llm.near_duplicates import near_duplicates
from refinery.llm.text_hashing import shingle_sets

SCHEMA = "doc_id long, text string, id string, node int, component string, kept int, n_shingles string"


def brute_force(rows, size):
    sets = {}
    for doc_id, text, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def documents(seed, size):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8)))
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE  two\n", "Ä ä", "ä ä", " ".join(word() for _ in range(30_000))]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(2, 150))]
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(rng.randint(0, 6)):  # chains of copies, each a little further from the first
            at = rng.randrange(len(base))
            base = base[:at] + [word() for _ in range(rng.randint(0, 1 + len(base) // (12 * size)))] + base[at + 1 :]
            texts.append(" ".join(base))
    rows = [(i, t, "x", 1, "y", 2, "z") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "size"), [(1, 2), (2, 5)])
def test_equals_all_pairs(spark, seed, size):
    rows = documents(seed, size)
    rows.append(rows[0])
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), words=size).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    want = brute_force([tuple(r) for r in docs.collect()], 2)
    found = near_duplicates(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c", "", 0, "", 0, ""), (3, "a b c", "", 0, "", 0, "")], SCHEMA)
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {None: (3, False), 3: (3, True)}
    assert near_duplicates(docs.limit(0)).collect() == []


def test_set_size_of_a_very_long_text():
    """Five million different shingles: hashes of fewer than 64 bits would make some of them equal."""
    text = " ".join(map(str, range(5_000_000)))
    values, offsets = shingle_sets(pa.array(["a b", text, None, "a b"]), 2)
    assert offsets.tolist() == [0, 1, 5_000_000, 5_000_000, 5_000_001]
    assert values[0] == values[-1]
