"""Near-duplicate document pairs by MinHash with banded locality-sensitive hashing.

1. Each document becomes the set of 64-bit hashes of its 3-word shingles
   (built-in ``xxhash64``, in the JVM).
2. Documents with the same shingle set (exact copies, re-uploads) form one copy
   group, identified by two independent 64-bit hashes of the sorted set. Only one
   set per group goes on, so a text copied a million times costs one signature
   and one bucket entry per band, not a million.
3. A vectorised NumPy step (a pandas UDF) computes ``bands * rows`` MinHash values
   per distinct set and folds each band into one bucket key.
4. Sets sharing a (band, bucket) become candidate pairs through an equi-join on
   the bucket; only sets whose signatures agree on a whole band meet, so
   dissimilar documents are never paired. Each candidate pair gets its exact
   Jaccard index from the two hash sets; pairs under ``threshold`` are dropped.
5. Set pairs are expanded to document pairs through the group members, and the
   members of each copy group are paired with each other (similarity 1). Every
   such pair is a result row, so this output grows with the square of a copy
   group's size; the member joins are equi-joins on the group id, which adaptive
   execution splits when one group is hot.

With 16 bands of 8 rows a pair of similarity 0.9 becomes a candidate with
probability above 0.999, one of 0.5 with about 0.06.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WORD = r"[\p{L}\p{Nd}]+"


def words_of(text) -> F.Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def shingle_hashes(words) -> F.Column:
    """Distinct hashes of the runs of 3 consecutive words of an array column.

    The three shifted slices are zipped, so the word array is read a fixed
    number of times per document rather than once per shingle.
    """
    n = F.size(words)
    triples = F.arrays_zip(
        F.slice(words, 1, F.greatest(n - 2, F.lit(1))),
        F.slice(words, 2, F.greatest(n - 2, F.lit(1))),
        F.slice(words, 3, F.greatest(n - 2, F.lit(1))),
    )
    hashed = F.transform(triples, lambda t: F.xxhash64(t["0"], t["1"], t["2"]))
    return F.when(n >= 3, F.array_distinct(hashed))


def band_keys(hashes: Column, bands: int = 16, rows: int = 8, seed: int = 20240601) -> Column:
    """``bands`` bucket keys of a set of 64-bit hashes: each folds ``rows`` MinHash values."""
    rng = np.random.default_rng(seed)
    m = bands * rows
    a = rng.integers(1, 2**63, size=m, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63, size=m, dtype=np.uint64)
    mix = rng.integers(1, 2**63, size=rows, dtype=np.uint64) | np.uint64(1)

    @pandas_udf("array<bigint>")
    def keys(sets: pd.Series) -> pd.Series:
        def one(h):
            h = np.asarray(h, dtype=np.int64).view(np.uint64)
            sig = ((h[:, None] * a[None, :] + b[None, :]) >> np.uint64(32)).min(axis=0)
            return (sig.reshape(bands, rows) * mix[None, :]).sum(axis=1).view(np.int64)

        return sets.map(one)

    return keys(hashes)


def _set_id(hashes: Column, salt: str) -> Column:
    return F.xxhash64(F.lit(salt), F.array_sort(hashes))


def _ordered_pair(keys: Sequence[str], x: str, y: str) -> list[Column]:
    """Pair columns ``<key>_a``, ``<key>_b`` from members ``x`` and ``y``, a before b by the keys."""
    before = None
    for k in reversed(keys):
        lt, eq = F.col(f"{x}.{k}") < F.col(f"{y}.{k}"), F.col(f"{x}.{k}") == F.col(f"{y}.{k}")
        before = lt if before is None else (lt | (eq & before))
    return [F.when(before, F.col(f"{x}.{k}")).otherwise(F.col(f"{y}.{k}")).alias(f"{k}_a") for k in keys] + [
        F.when(before, F.col(f"{y}.{k}")).otherwise(F.col(f"{x}.{k}")).alias(f"{k}_b") for k in keys
    ]


def near_duplicates(
    docs: DataFrame,
    keys: Sequence[str],
    text: str,
    threshold: float = 0.8,
    bands: int = 16,
    rows: int = 8,
    seed: int = 20240601,
) -> DataFrame:
    """Unordered pairs ``(<key>_a, <key>_b, similarity)`` with Jaccard >= ``threshold``.

    ``keys`` identify a document (one row per document); pair members are
    ordered by them. Documents with fewer than 3 words have no shingles and are
    left out.
    """
    keys = list(keys)
    words = docs.select(*keys, words_of(F.col(text)).alias("_words"))
    sets = words.select(*keys, shingle_hashes(F.col("_words")).alias("hashes")).where(F.col("hashes").isNotNull())
    sets = sets.select(*keys, "hashes", _set_id(F.col("hashes"), "a").alias("g1"), _set_id(F.col("hashes"), "b").alias("g2"))
    members = sets.select("g1", "g2", *keys)
    # any_value aggregates partially, so a hot copy group ships one set per map task.
    distinct_sets = sets.groupBy("g1", "g2").agg(F.any_value("hashes").alias("hashes"))

    buckets = distinct_sets.select(
        "g1", "g2", F.posexplode(band_keys(F.col("hashes"), bands, rows, seed)).alias("band", "bucket")
    )
    a = buckets.select(F.col("g1").alias("a1"), F.col("g2").alias("a2"), "band", "bucket")
    b = buckets.select(F.col("g1").alias("b1"), F.col("g2").alias("b2"), "band", "bucket")
    a_first = (F.col("a1") < F.col("b1")) | ((F.col("a1") == F.col("b1")) & (F.col("a2") < F.col("b2")))
    candidates = a.join(b, ["band", "bucket"]).where(a_first).select("a1", "a2", "b1", "b2").distinct()
    ha = distinct_sets.select(F.col("g1").alias("a1"), F.col("g2").alias("a2"), F.col("hashes").alias("ha"))
    hb = distinct_sets.select(F.col("g1").alias("b1"), F.col("g2").alias("b2"), F.col("hashes").alias("hb"))
    scored = candidates.join(ha, ["a1", "a2"]).join(hb, ["b1", "b2"])
    inter = F.size(F.array_intersect("ha", "hb"))
    sim = (inter / (F.size("ha") + F.size("hb") - inter)).cast("double")
    set_pairs = scored.select("a1", "a2", "b1", "b2", sim.alias("similarity")).where(F.col("similarity") >= threshold)

    ma = members.select(F.col("g1").alias("a1"), F.col("g2").alias("a2"), F.struct(*keys).alias("x"))
    mb = members.select(F.col("g1").alias("b1"), F.col("g2").alias("b2"), F.struct(*keys).alias("y"))
    across = set_pairs.join(ma, ["a1", "a2"]).join(mb, ["b1", "b2"]).select(*_ordered_pair(keys, "x", "y"), "similarity")

    mx = members.select("g1", "g2", F.struct(*keys).alias("x"))
    my = members.select("g1", "g2", F.struct(*keys).alias("y"))
    x_first = None
    for k in reversed(keys):
        lt, eq = F.col(f"x.{k}") < F.col(f"y.{k}"), F.col(f"x.{k}") == F.col(f"y.{k}")
        x_first = lt if x_first is None else (lt | (eq & x_first))
    copies = mx.join(my, ["g1", "g2"]).where(x_first).select(
        *[F.col(f"x.{k}").alias(f"{k}_a") for k in keys],
        *[F.col(f"y.{k}").alias(f"{k}_b") for k in keys],
        F.lit(1.0).alias("similarity"),
    )
    return across.unionByName(copies)
