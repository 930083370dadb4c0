"""Top-k search against a brute-force ranking."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from refinery.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score double, v string"


def brute_force(rows, k, scale=1024):
    usable = {}
    for vec_id, vector, *_ in rows:
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault((vec_id, len(vector)), [math.floor(scale * x) for x in vector])
    out = set()
    for (query, width), q in usable.items():
        if query % 5 == 0:
            scores = sorted(
                (-sum(a * b for a, b in zip(q, v, strict=True)), other)
                for (other, size), v in usable.items()
                if size == width and other != query
            )
            out |= {(query, rank, other, -score) for rank, (score, other) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize(("shard_rows", "block_queries"), [(10_000, 10_000), (40, 7)])
def test_equals_brute_force(spark, shard_rows, block_queries):
    rng = random.Random(3)
    # Multiples of 1/8 are exact in single precision and give many ties.
    rows = [(i, [rng.randrange(-8, 9) / 8 for _ in range(6)], 0.0, "x") for i in range(300)]
    rows += [(300 + i, [1.0, -0.5, 0.25, 0.0, 0.0, 1.0], None, None) for i in range(30)]
    rows += [(0, rows[0][1], 0.0, "again"), (5, rows[5][1], None, None)]
    rows += [(None, [1.0] * 6, 0.0, ""), (500, None, 0.0, ""), (505, [1.0, None] * 3, 0.0, ""), (510, [], 0.0, "")]
    rows += [(515, [float("nan")] * 6, 0.0, ""), (520, [float("inf")] * 6, 0.0, ""), (525, [1.0, 2.0], 0.0, "")]
    rows += [(526, [0.5, 0.5], 0.0, "")]
    found = top_inner_products(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 4, shard_rows=shard_rows, block_queries=block_queries
    )
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 4)


def test_empty_table(spark):
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
