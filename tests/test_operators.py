"""Distributed operators checked against brute-force versions on small invented data."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.operators.graph import connected_components
from refinery.operators.ids import forward_fill, sequential_ids
from refinery.operators.profile import categorical_profile, duplicate_count, duplicate_rows, numeric_profile
from refinery.operators.similarity import near_duplicates


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text("abc", max_size=2)), min_size=0, max_size=60), st.integers(1, 7))
def test_sequential_ids_are_gap_free_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, s string").repartition(parts)
    got = sequential_ids(df, ["k", "s"], "id", partitions=parts).collect()
    assert sorted(r["id"] for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r["k"], r["s"]) for r in sorted(got, key=lambda r: r["id"])]
    assert ordered == sorted(rows)


def test_forward_fill_matches_sequential_scan(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, None, f"v{i}"])) for i in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "id int, v string").repartition(5)
    got = {r["id"]: r["v"] for r in forward_fill(df, ["id"], "v").collect()}
    last, expected = None, {}
    for i, v in sorted(rows):
        expected[i] = v if v is not None else last
        last = v if v is not None else last
    assert got == expected


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 201))
    edges = [(n, f"k{rng.randint(0, 150)}") for n in nodes if rng.random() < 0.8]
    edges += [(n, None) for n in nodes[:5]]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in comp.values() for n in ms}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"),
        spark.createDataFrame(edges, "node int, key string"),
    ).collect()
    assert {r["node"]: r["component"] for r in got} == expected


def test_connected_components_long_chain_and_hot_key(spark):
    """A 400-node chain in shuffled id order, a key shared by 100 nodes, and isolated nodes."""
    rng = random.Random(11)
    ids = list(range(1, 601))
    rng.shuffle(ids)
    chain = ids[:400]
    edges = []
    for i in range(len(chain) - 1):
        edges += [(chain[i], f"c{i}"), (chain[i + 1], f"c{i}")]
    hot = ids[400:500]
    edges += [(n, "hot") for n in hot]
    edges.append((chain[-1], "hot"))
    expected = {n: min(chain + hot) for n in chain + hot}
    expected.update({n: n for n in ids[500:]})
    got = connected_components(
        spark.createDataFrame([(n,) for n in ids], "node int"),
        spark.createDataFrame(edges, "node int, key string"),
    ).collect()
    assert {r["node"]: r["component"] for r in got} == expected


def test_profiles_against_pandas(spark):
    import pandas as pd

    rows = [("a", 1.0), ("a", 2.0), (None, 3.5), ("b", None), ("b", 10.0), ("a", 2.0)]
    df = spark.createDataFrame(rows, "c string, x double")
    p = numeric_profile(df, {"x": F.col("x")}).collect()[0]
    s = pd.Series([r[1] for r in rows], dtype="float64").dropna()
    assert p["count"] == 5 and abs(p["mean"] - s.mean()) < 1e-9 and abs(p["stddev"] - s.std()) < 1e-9
    assert [p["p25"], p["p50"], p["p75"]] == [s.quantile(0.25), s.quantile(0.5), s.quantile(0.75)]
    c = categorical_profile(df, ["c"]).collect()[0]
    assert (c["count"], c["distinct_values"], c["top"], c["freq"]) == (5, 2, "a", 3)
    assert duplicate_count(df).collect()[0]["duplicates"] == 1
    dups = duplicate_rows(df, ["c"]).collect()
    assert sorted(r["group_size"] for r in dups) == [2, 2, 3, 3, 3]


def _shingles(text):
    w = re.findall(r"[^\W_]+", text.lower())
    return {tuple(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_find_close_pairs_and_only_those(spark):
    rng = random.Random(11)
    vocab = [f"pal{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(26)]
    base = [" ".join(rng.choice(vocab) for _ in range(120)) for _ in range(6)]
    docs = []
    for i, b in enumerate(base):
        docs.append(("x", f"d{i}", b))
        words = b.split()
        words[5] = "cambio"
        docs.append(("x", f"d{i}-2", " ".join(words)))
    docs.append(("y", "copy", base[0]))
    docs.append(("y", "tiny", "dos palabras"))
    df = spark.createDataFrame(docs, "artist string, doc_key string, text string")
    got = {(r["artist_a"], r["doc_key_a"], r["artist_b"], r["doc_key_b"]): r["similarity"] for r in near_duplicates(df, ["artist", "doc_key"], "text").collect()}
    sets = {(a, k): _shingles(t) for a, k, t in docs if len(_shingles(t)) > 0}
    keys = sorted(sets)
    expected = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                expected[a + b] = j
    assert set(expected) <= set(got)
    for k, v in got.items():
        assert v >= 0.6
        exact = len(sets[k[:2]] & sets[k[2:]]) / len(sets[k[:2]] | sets[k[2:]])
        assert abs(v - exact) < 1e-9


def test_near_duplicates_list_every_pair_of_a_copied_text(spark):
    """A text stored 25 times, one edited version, and an unrelated text."""
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    text = " ".join(rng.choice(vocab) for _ in range(150))
    other = " ".join(rng.choice(vocab) for _ in range(150))
    edited = text.split()
    edited[70] = "otra"
    docs = [("hot", f"c{i:02d}", text) for i in range(25)] + [("ed", "v2", " ".join(edited)), ("un", "o", other)]
    df = spark.createDataFrame(docs, "artist string, doc_key string, text string").repartition(4)
    got = {(r["artist_a"], r["doc_key_a"], r["artist_b"], r["doc_key_b"]): r["similarity"] for r in near_duplicates(df, ["artist", "doc_key"], "text").collect()}
    sets = {(a, k): _shingles(t) for a, k, t in docs}
    keys = sorted(sets)
    expected = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                expected[a + b] = j
    assert len(expected) == 25 * 24 // 2 + 25
    assert got.keys() == expected.keys()
    for k, v in got.items():
        assert abs(v - expected[k]) < 1e-9


def test_sequential_ids_leave_no_cached_table(spark):
    """The numbering follows the total order however many ranges there are, and nothing stays cached."""
    rng = random.Random(8)
    rows = [(rng.randint(0, 30), f"s{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(5)
    expected = {s: i + 1 for i, (_, s) in enumerate(sorted(rows))}
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    for partitions in (None, 1, 7):
        got = sequential_ids(df, ["k", "s"], "id", partitions=partitions).collect()
        assert {r["s"]: r["id"] for r in got} == expected
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before


def test_components_join_through_a_node_with_two_keys(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "node long")
    edges = spark.createDataFrame([(1, "a"), (5, "a"), (2, "b"), (5, "b")], "node long, key string")
    rows = connected_components(nodes, edges).collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 1)]
