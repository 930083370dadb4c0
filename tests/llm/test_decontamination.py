"""Benchmark leaks: planted passages with and without edits, against a plain edit distance."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from refinery.llm.decontamination import ItemIndex, drop_leaks, find_leaks

SCHEMA = "doc_id long, text string, item_id string, edits int"


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_planted_passages(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((12, 25, 50, 8))]
    edited = items[2][1].replace("e", "x", 4)
    wrecked = "".join(c if i % 6 else "#z" for i, c in enumerate(items[1][1]))
    docs = {
        1: f"{prose(rng, 300)} {items[0][1]} {prose(rng, 200)}",
        2: f"{prose(rng, 40)}, {items[1][1].upper().replace(' ', ' -- ')}!",
        3: f"{prose(rng, 20)} {edited} {prose(rng, 20)}",
        4: f"{prose(rng, 20)} {wrecked} {prose(rng, 20)}",
        5: prose(rng, 500),
        6: None,
        7: "",
        8: prose(rng, 30_000) + " " + items[3][1],
        9: " ".join(items[2][1].split()[:20]),
        10: items[0][1] + " " + items[1][1],
    }
    rows = [(i, t, "extra", 1) for i, t in docs.items()] + [(None, docs[1], None, None), (1, docs[1], "extra", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame([*items, (4, None), (5, "tiny"), (6, "")], "item_id long, text string")
    found = find_leaks(table, bench).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in found) == [
        (0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 1, 0), (3, 2, 4), (8, 3, 0), (10, 0, 0), (10, 1, 0)
    ]
    whole = next(r for r in found if r.doc_id == 1)
    assert docs[1].encode()[whole.start_byte : whole.end_byte].decode() == items[0][1]

    clean = drop_leaks(table, bench)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7, 9]


def test_all_allowed_edits_at_one_end(spark):
    """Most shared q-grams lie in the passage's clean part, but those between the edits are needed as well."""
    rng = random.Random(7)
    long, short = prose(rng, 100)[:389] + "a", prose(rng, 30)[:79] + "a"
    edited = "".join("9" if i % 13 == 12 and i < 247 else c for i, c in enumerate(long))
    docs = [(1, f"{prose(rng, 200)} {edited} {prose(rng, 200)}", "", 0), (2, edited, "", 0), (3, prose(rng, 400), "", 0)]
    bench = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 19), (2, 1, 19)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text of a document", "", 0)], SCHEMA)
    bench = spark.createDataFrame([(1, "some text of a document")], "item_id long, text string")
    assert find_leaks(docs.limit(0), bench).collect() == []
    assert find_leaks(docs, bench.limit(0)).collect() == []
    assert drop_leaks(docs, bench.limit(0)).count() == 1
    assert drop_leaks(docs, bench).count() == 0


def fewest_edits(item, text):
    """Edits that turn ``item`` into the closest part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_equals_full_alignment(spark):
    """Random edits around the limit: one in twenty letters."""
    rng = random.Random(11)
    items = [(i, prose(rng, 60)[: rng.randint(90, 250)].strip()) for i in range(6)]
    docs = []
    for number in range(60):
        letters = list(items[number % 6][1])
        for _ in range(rng.randint(0, 16)):
            at = rng.randrange(len(letters))
            letters[at : at + 1] = rng.choice(["", "q", letters[at] + "z"])
        docs.append((number, f"{prose(rng, rng.randint(0, 9))} {''.join(letters)} {prose(rng, rng.randint(0, 9))}".strip(), "", 0))
    want = {}
    for number, text, *_ in docs:
        for item, letters in items:
            edits = fewest_edits(letters, text)
            if edits <= int(0.05 * len(letters)):
                want[number, item] = edits
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert 10 < len(want) < 60
    assert {(r.doc_id, r.item_id): r.edits for r in found} == want


def test_half_of_a_long_item(spark):
    rng = random.Random(13)
    item = prose(rng, 120)
    half = item[150 : 150 + len(item) // 2]
    docs = [(1, f"{prose(rng, 50)} {half} {prose(rng, 50)}", "", 0), (2, item, "", 0), (3, item[:150], "", 0)]
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.whole, r.edits) for r in found.collect()) == [(1, False, 0), (2, True, 0)]


def test_items_that_share_an_opening():
    """A thousand items with one opening, and a document that repeats it: only the item that is there is found."""
    rng = random.Random(17)
    opening = prose(rng, 18)[:100]
    texts = [f"{opening} {prose(rng, 20)[:100]}".strip() for _ in range(1000)]
    document = " ".join(f"{opening} {prose(rng, 22)}" for _ in range(100)) + " " + texts[5]
    index = ItemIndex([*range(1000)], [np.frombuffer(t.encode(), np.uint8) for t in texts], 12, 0.05)
    start = time.monotonic()
    assert [(row, item, edits) for row, item, edits, *_ in index.leaks(pa.array([document]))] == [(0, 5, 0)]
    assert time.monotonic() - start < 60
