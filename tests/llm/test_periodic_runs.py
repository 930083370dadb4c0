"""Periodic runs compared with a search of every period at every word."""

import random
import re

from refinery.llm.periodic_runs import collapse_runs, periodic_runs


def search_all(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs; of equal stretches only the smallest period counts."""
    runs, seen = [], set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            stretch = (start, stop + period)
            if stop + period - start >= max(min_length, 2 * period) and stretch not in seen:
                seen.add(stretch)
                runs.append((start, stop + period - start, period))
            start = max(stop, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def keep_once(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def repetitive_text(rng: random.Random) -> str:
    """Made-up words with passages that repeat one to five times, some of them repetitive themselves."""
    kinds = rng.choice([1, 2, 3, 50, 1000])
    words = [str(rng.randrange(kinds)) for _ in range(rng.randint(0, 400))]
    for _ in range(rng.randint(0, 4)):
        passage = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 150))]
        if rng.random() < 0.3:
            passage = passage[: len(passage) // 3 + 1] * 3
        at = rng.randint(0, len(words))
        words[at:at] = (passage * 6)[: rng.randint(len(passage), 4 * len(passage) + 5)]
    return rng.choice([" ", "\n", "\t "]).join(words)


def check(docs, min_length):
    rows = collapse_runs(docs, min_length).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    expected = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = search_all(words, min_length)
        expected.append((doc_id, runs, keep_once(words, runs)))
    key = lambda r: (r[0] is None, r[0], r[2], r[1])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in rows), key=key) == sorted(expected, key=key)


def test_random_texts(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, repetitive_text(rng)) for i in range(300)], "doc_id long, text string")
    check(docs, 12)
    check(docs, 40)


def test_odd_rows(spark):
    texts = [None, "", " \n", "a", "a " * 12, "a " * 11, "a " * 3000, "x y " * 6 + "x", "a b " * 700 + "c " + "a b " * 700, "a b " * 6]
    rows = [(i if i % 3 else None, t, i, "clash") for i, t in enumerate(texts + texts[4:7])]
    rows += rows[4:6] + [(1, "b " * 20, 0, "same id, other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(3)
    check(docs, 12)
    assert collapse_runs(docs.limit(0)).collect() == []
    assert periodic_runs(docs.where("text is null")).collect() == []


def test_run_that_spans_many_tiles(spark):
    passage = [f"w{i}" for i in range(1700)]
    words = ["lead"] + (passage * 7)[:11000] + ["end"]
    row = collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 11000, 1700)]
    assert row.text == " ".join(["lead", *passage, "end"])
