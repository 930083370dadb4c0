"""Exact top-k inner-product search with a ball tree in every shard of the vectors.

Vectors are spread over shards of bounded size. In a shard, a ball tree encloses
ever smaller groups of vectors in balls; for a query q, no vector in a ball with
centre c and radius r scores above ``q.c + |q| r``. The search visits the child
with the larger bound first and skips every ball whose bound is below the k-th
best score known so far. A first pass over one shard gives each query a k-th
score that all other shards start from.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.session import cut_lineage, read_table

LEAF_ROWS = 256
NO_SCORE = -(2**63)


class BallTree:
    """Vectors (rows of a float matrix) in nested balls; leaves hold up to ``LEAF_ROWS`` rows."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows, self.children = rows, []
        own = vectors[rows]
        self.centre = own.mean(0)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(1).max()))
        if len(rows) > LEAF_ROWS and self.radius > 0:
            far = own[((own - self.centre) ** 2).sum(1).argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            side = own @ (far - other)
            order = np.argsort(side, kind="stable")
            half = len(rows) // 2
            self.children = [BallTree(vectors, rows[order[:half]]), BallTree(vectors, rows[order[half:]])]


class ShardSearch:
    """The best ``k`` rows of one shard for each query of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Scores are exact in float64 unless they could pass 2**53; then integers are used.
        bound = float((np.abs(vectors).max(initial=0)) ** 2) * max(vectors.shape[1], 1)
        self.exact = bound < 2**52
        self.ids, self.vectors, self.k = ids, vectors, k
        self.tree = BallTree(vectors.astype(np.float64), np.arange(len(ids)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, ...]:
        """``query row, vec_id, score`` of every hit that can still be among the best ``k`` overall."""
        self.query_ids, self.floor = query_ids, floor.copy()
        kind = np.float64 if self.exact and np.abs(queries).max(initial=0) < 2**22 else np.int64
        self.queries, self.data = queries.astype(kind), self.vectors.astype(kind)
        self.places = queries.astype(np.float64)
        self.norms = np.sqrt((self.places**2).sum(1))
        self.best = np.full((len(queries), self.k), NO_SCORE, np.int64)
        self.found: list[tuple[np.ndarray, ...]] = []
        self.pending = 0
        self._visit(self.tree, np.arange(len(queries)))
        self._compact()
        return self.found[0]

    def _bound(self, node: BallTree, rows: np.ndarray) -> np.ndarray:
        top = self.places[rows] @ node.centre + self.norms[rows] * node.radius
        return top + 1e-9 * np.abs(top) + 1  # room for rounding

    def _visit(self, node: BallTree, rows: np.ndarray) -> None:
        rows = rows[self._bound(node, rows) >= self.floor[rows]]
        if not len(rows):
            return
        if not node.children:
            self._score(node, rows)
            return
        left, right = node.children
        first = self._bound(left, rows) >= self._bound(right, rows)
        for near, far, own in ((left, right, rows[first]), (right, left, rows[~first])):
            if len(own):
                self._visit(near, own)
                self._visit(far, own)

    def _score(self, leaf: BallTree, rows: np.ndarray) -> None:
        for start in range(0, len(leaf.rows), 4096):  # equal vectors can fill a large leaf
            at = leaf.rows[start : start + 4096]
            scores = (self.queries[rows] @ self.data[at].T).astype(np.int64)
            scores[self.query_ids[rows, None] == self.ids[None, at]] = NO_SCORE
            merged = np.concatenate([self.best[rows], scores], axis=1)
            self.best[rows] = np.partition(merged, merged.shape[1] - self.k, axis=1)[:, -self.k :]
            self.floor[rows] = np.maximum(self.floor[rows], self.best[rows].min(1))
            query, column = np.nonzero((scores >= self.floor[rows, None]) & (scores > NO_SCORE))
            self.found.append((rows[query], self.ids[at[column]], scores[query, column]))
            self.pending += len(query)
            if self.pending > 500_000:
                self._compact()

    def _compact(self) -> None:
        """Keep the best ``k`` hits of each query, ties to the smaller id."""
        empty = (np.zeros(0, np.int64),) * 3
        row, vec, score = (np.concatenate(c) for c in zip(empty, *self.found, strict=True))
        order = np.lexsort((vec, -score, row))
        row, vec, score = row[order], vec[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < self.k
        self.found, self.pending = [(row[kept], vec[kept], score[kept])], 0


def _one_per_id(ids: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row for each id: the one whose columns in ``others`` sort first."""
    if len(np.unique(ids)) == len(ids):
        return ids, *others
    columns = [c for other in others for c in other.reshape(len(ids), -1).T]
    order = np.lexsort([*columns[::-1], ids])
    chosen = order[np.unique(ids[order], return_index=True)[1]]
    return ids[chosen], *(other[chosen] for other in others)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.int64).reshape(-1, width)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 20_000,
    block_queries: int = 20_000,
) -> DataFrame:
    """Each query's ``k`` highest integer inner products: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; each component x counts as
    ``floor(scale * x)``. Rows for which ``is_query`` holds are searched against
    all rows but their own; equal scores rank by ``vec_id``. Null ids or vectors,
    vectors with null or non-finite components and empty vectors take no part,
    and vectors only meet others of their length. Rows that repeat a ``vec_id``
    count once, with the vector that sorts first. Fewer than ``k`` candidates give
    fewer rows.

    Shards and blocks of queries have a bounded number of rows, and every block
    meets every shard once, in its own task.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q")).first()
    shards, groups = max(1, ceil(counts.n / shard_rows)), max(1, ceil(counts.q / block_queries))
    deal = F.struct(
        F.size("v").alias("width"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    blocks = F.sequence(F.lit(0), F.lit(groups - 1))
    data = rows.select("vec_id", "v", deal.alias("at"), F.explode(blocks).alias("block")).select(
        F.col("at.width").alias("width"), F.col("at.shard").alias("shard"), "block", "vec_id", "v"
    )
    asked = rows.where("is_query").select(
        F.size("v").alias("width"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("block"),
        F.col("vec_id").alias("query_id"),
        F.col("v").alias("q"),
    )

    found_schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(stored: pa.Table, wanted: pa.Table) -> pa.Table:
        if not stored.num_rows or not wanted.num_rows:
            return found_schema.empty_table()
        width = len(stored.column("v")[0])
        ids, data = _one_per_id(np.asarray(stored.column("vec_id")), _matrix(stored.column("v"), width))
        queries, asked, floor = _one_per_id(
            np.asarray(wanted.column("query_id")),
            _matrix(wanted.column("q"), width),
            np.asarray(wanted.column("floor"), np.int64),
        )
        row, vec, score = ShardSearch(ids, data, k).search(queries, asked, floor)
        return pa.table([queries[row], vec, score], schema=found_schema)

    def searched(shard_filter: Column, queries: DataFrame, shard_ids: Column) -> DataFrame:
        spread = queries.withColumn("shard", F.explode(shard_ids))
        keys = ("width", "shard", "block")

        grouped = data.where(shard_filter).groupBy(*keys).cogroup(spread.groupBy(*keys))
        return grouped.applyInArrow(search, "query_id long, vec_id long, score long")

    def best(hits: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    start = asked.withColumn("floor", F.lit(NO_SCORE))
    hits = searched(F.col("shard") == 0, start, F.array(F.lit(0)))
    if shards > 1:
        hits = cut_lineage(hits)
        known = hits.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n"))
        floors = known.where(F.col("n") >= k).select(F.col("query_id").alias("_q"), "low")
        warm = asked.join(floors, F.col("query_id") == F.col("_q"), "left").select(
            *asked.columns, F.coalesce("low", F.lit(NO_SCORE)).alias("floor")
        )
        rest = F.sequence(F.lit(1), F.lit(shards - 1))
        hits = hits.unionByName(searched(F.col("shard") > 0, warm, rest))
    return best(hits).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
