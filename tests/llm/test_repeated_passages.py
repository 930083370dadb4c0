"""Removal of repeated passages against a brute-force scan of all windows."""

from __future__ import annotations

import random

from refinery.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, id long, start int, n int, key string"


def brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is None, r[0])):
        data = text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        out[doc_id] = (len(data), sum(gone), spans, kept)
    return out


def texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (15, 30, 60, 120)]
    made = [text(50), None, "", "short", "ab" * 400, "x" * 99, "x" * 100, "x" * 350]
    for _ in range(60):
        parts = [text(rng.randint(0, 30)) for _ in range(3)] + rng.sample(shared, rng.randint(0, 3))
        rng.shuffle(parts)
        made.append(" ".join(parts))
    made += [made[0], made[20], made[20][3:] + "!", text(20_000) + shared[2]]
    return made


def test_equals_brute_force(spark):
    for seed in (1, 2):
        rows = [(i, t, 7, 7, 7, "k") for i, t in enumerate(texts(seed))]
        rows += [rows[10], (None, rows[12][1], None, None, None, None)]
        random.Random(seed).shuffle(rows)
        found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
        assert len(found) == len(rows)
        want = brute_force(rows, 100)
        for r in found:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
