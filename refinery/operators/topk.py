"""Exact per-group rankings.

Per-group top-k uses ``row_number`` with a ``<= k`` filter, which Spark
plans as a window group limit: each partition keeps at most k rows per group
before the shuffle, so a hot group never reaches a task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence, k: int) -> DataFrame:
    """Rows ranked 1..k within each group under a total ``order``; adds ``rank``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
