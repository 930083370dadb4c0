"""Small whole-frame operators: first row per key, union of members, column set-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key group under ascending ``order`` (nulls first).

    Written as an aggregate (the minimum of ``(order..., row)``), so partial
    aggregation runs before the shuffle and a key holding a third of the rows
    never has to be sorted in one task, as a window would.
    """
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*rest).alias("_row"))).alias("_m"))
    return best.select(*keys, *[F.col(f"_m._row.{c}").alias(c) for c in rest]).select(*df.columns)


def union_distinct(*frames: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` across several frames."""
    parts = [f.select(column) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(column).isNotNull()).distinct()


def ensure_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add absent columns of ``schema`` as typed nulls; present ones are left as they are."""
    have = set(df.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in have]
    return df.select("*", *missing) if missing else df


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with every key present."""
    return df.na.drop(how="any", subset=list(keys))
