"""Source mixing: targets against a step-by-step dealing of words, and what documents give."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from refinery.llm.source_mixing import mix_sources, repeat_documents

SCHEMA = "doc_id long, text string, source string, size string, repeats int, _copy string"


def deal(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    """Give every open source its part, close those above their cap, and share out the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, targets, still_open = share * sum(sizes.values()), {}, set(names)
    while still_open:
        total = sum(weight[s] for s in still_open)
        full = {s for s in still_open if left * weight[s] / total > cap * sizes[s]}
        for s in full or still_open:
            targets[s] = cap * sizes[s] if full else left * weight[s] / total
        left -= sum(targets[s] for s in full)
        still_open = still_open - full if full else set()
    return targets


def documents(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        source = rng.choice(["hot"] * 8 + ["a", "b", "ß", "Z", None])
        rows.append((i, " ".join(["w x"] * rng.randint(0, 30)) + "\x0b", source, "s", 1, "c"))
    return [*rows, (900, None, "only null", None, None, None), (901, "", "b", None, None, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix(spark, seed):
    rows = documents(seed)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[2]] += size[r[0]]
    want = deal(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in found} == size
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    assert sorted(mix_sources(docs.repartition(7)).collect()) == sorted(found)

    plan = {r.doc_id: r.taken for r in found}
    copies = repeat_documents(docs)
    assert copies.columns == docs.columns
    words = defaultdict(int)
    for r in copies.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert all(words[i] == n for i, n in plan.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == []
    assert repeat_documents(docs).collect() == []
