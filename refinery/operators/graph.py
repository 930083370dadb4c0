"""Connected components of a bipartite node–key graph, as iterated DataFrame joins.

Nodes (for example orders) are linked through shared keys (an email, a phone).
Each key first becomes a star: every node of the key is linked to the key's
smallest node, so a key shared by a third of all nodes adds one edge per node,
never a clique. The node graph is then contracted with the alternating
large-star / small-star operations of Kiveris et al. ("Connected Components in
MapReduce and Beyond", SoCC 2014): the number of rounds grows with the
logarithm of the component size, not with the length of its longest chain.

Edges are kept oriented ``(hi, lo)`` with ``hi > lo``. When every ``lo`` is a
root (a node that is no edge's ``hi``) and every ``hi`` has one edge, the edges form one star per component
centred on its smallest node, and the labels are read off. Every round's edges
are checkpointed into the shared checkpoint folder, so the lineage stays short
and a lost executor costs one round. Per-node minima are partial aggregates,
and the joins back on a hot node are left to adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import cut_lineage


def _oriented(pairs: DataFrame, distinct: bool = True) -> DataFrame:
    """``(hi, lo)`` edges from ``(a, b)`` pairs, self-loops dropped, repeats dropped if ``distinct``."""
    out = pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    )
    return out.distinct() if distinct else out


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(low, "u")
    # Repeats are harmless to the small star that follows, which drops them.
    return _oriented(linked.select(F.col("v").alias("a"), F.col("m").alias("b")), distinct=False)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = edges.join(low, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    return _oriented(spokes.unionByName(low.select(F.col("hi").alias("a"), F.col("m").alias("b"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every ``hi`` has one edge, and no edge's ``lo`` is itself the ``hi`` of another."""
    inner = edges.select(F.col("lo").alias("hi")).join(edges.select("hi"), "hi", "left_semi")
    shared = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hi")
    return inner.unionByName(shared).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``nodes(node)`` and ``edges(node, key)`` to ``(node, component)``.

    ``component`` is the smallest node id of the component. Nodes without an
    edge form components of their own. Raises if the contraction has not
    converged after ``max_rounds`` rounds (each round at least halves the
    number of distinct labels on a path, so this is far beyond any real input).
    """
    links = edges.select("node", "key").where(F.col("key").isNotNull() & F.col("node").isNotNull()).distinct()
    key_root = links.groupBy("key").agg(F.min("node").alias("root"))
    star = links.join(key_root, "key").select(F.col("node").alias("a"), F.col("root").alias("b"))
    current = cut_lineage(_oriented(star))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = cut_lineage(_small_star(_large_star(current)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    ids = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    labelled = ids.join(current.withColumnRenamed("hi", "node"), "node", "left")
    return labelled.select("node", F.coalesce(F.col("lo"), F.col("node")).alias("component"))
