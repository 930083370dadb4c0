"""Quality checks that return small report tables, and the gate that enforces them.

Checks never stop at the first failure: every check is computed, the report is
returned (or written), and only then does :func:`enforce` raise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when a gate or audit finds violations."""


def check_rows(report: DataFrame) -> list[Row]:
    """Collect a report; reports have one row per check, so they are small."""
    return report.collect()


def enforce(rows: Iterable[Row], what: str) -> None:
    failed = []
    for r in rows:
        d = r.asDict()
        if not d.get("passed", True):
            name = d.get("check_name") or d.get("constraint_name") or str(d)
            table = d.get("table_name")
            failed.append(f"{name}@{table}" if table else str(name))
    if failed:
        raise DataQualityError(f"{what} failed: {', '.join(failed)}")


def key_group_violations(df: DataFrame, keys: Sequence[str], count_null_keys: bool = False) -> DataFrame:
    """One row, ``violations``: key groups with more than one row (plus null keys if asked).

    Counts groups, not rows: a key present three times is one violation. The
    ``groupBy`` aggregates partially before its shuffle, so a hot key costs one
    row per map task.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dup = F.count_if(F.col("_n") > 1)
    nulls = F.sum(F.when(any_null, F.col("_n")).otherwise(0))
    v = dup + nulls if count_null_keys else dup
    return groups.agg(F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"))


def orphan_count(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: fact rows whose key is null or missing from ``dim``."""
    orphans = fact.select(key).join(dim.select(key).distinct(), key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
