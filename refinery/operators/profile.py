"""Column profiles computed in as few scans as possible.

Each profile is one aggregate over the table (every column's statistic in the
same pass), reshaped into one row per column afterwards. Nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows(agg: DataFrame, fields: dict[str, list[Column]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per column via ``inline`` of structs."""
    structs = []
    for i, name in enumerate(names):
        structs.append(F.struct(*[e[i].alias(k) for k, e in fields.items()]))
    return agg.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, nulls`` for every column, in table order."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    return _rows(
        agg,
        {"column_name": [F.lit(c) for c in cols], "nulls": [F.col(f"_{i}").cast("bigint") for i in range(len(cols))]},
        cols,
    )


def schema_summary(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null`` for every column."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"_{i}") for i, f in enumerate(fields)])
    names = [f.name for f in fields]
    return _rows(
        agg,
        {
            "position": [F.lit(i + 1).cast("int") for i in range(len(fields))],
            "column_name": [F.lit(n) for n in names],
            "data_type": [F.lit(f.dataType.simpleString()) for f in fields],
            "non_null": [F.col(f"_{i}").cast("bigint") for i in range(len(fields))],
        },
        names,
    )


def numeric_profile(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    ``columns`` maps an output name to a double-valued expression. Exact
    ``percentile`` keeps a count per distinct value, so its memory grows with
    the number of distinct values, not rows; see :func:`approx_profile` for
    inputs where that is too much.
    """
    aggs = []
    for i, (name, e) in enumerate(columns.items()):
        aggs += [
            F.count(e).alias(f"n{i}"),
            F.avg(e).alias(f"mean{i}"),
            F.stddev_samp(e).alias(f"sd{i}"),
            F.min(e).alias(f"min{i}"),
            F.percentile(e, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(e).alias(f"max{i}"),
        ]
    agg = df.agg(*aggs)
    idx = range(len(columns))
    return _rows(
        agg,
        {
            "column_name": [F.lit(n) for n in columns],
            "count": [F.col(f"n{i}").cast("bigint") for i in idx],
            "mean": [F.col(f"mean{i}") for i in idx],
            "stddev": [F.col(f"sd{i}") for i in idx],
            "min": [F.col(f"min{i}") for i in idx],
            "p25": [F.col(f"q{i}")[0] for i in idx],
            "p50": [F.col(f"q{i}")[1] for i in idx],
            "p75": [F.col(f"q{i}")[2] for i in idx],
            "max": [F.col(f"max{i}") for i in idx],
        },
        list(columns),
    )


def approx_profile(df: DataFrame, columns: dict[str, Column], accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Exact count, approximate quartiles (rank error about 1/accuracy) and distinct count."""
    aggs = []
    for i, (name, e) in enumerate(columns.items()):
        aggs += [
            F.count(e).alias(f"n{i}"),
            F.percentile_approx(e, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            F.approx_count_distinct(e, rsd).alias(f"d{i}"),
        ]
    agg = df.agg(*aggs)
    idx = range(len(columns))
    return _rows(
        agg,
        {
            "column_name": [F.lit(n) for n in columns],
            "count": [F.col(f"n{i}").cast("bigint") for i in idx],
            "p25": [F.col(f"q{i}")[0] for i in idx],
            "p50": [F.col(f"q{i}")[1] for i in idx],
            "p75": [F.col(f"q{i}")[2] for i in idx],
            "approx_distinct": [F.col(f"d{i}").cast("bigint") for i in idx],
        },
        list(columns),
    )


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the smallest) and its count.

    The columns are unpivoted into (column, value) pairs and counted in one
    grouped aggregate; map-side partial aggregation keeps a hot value cheap.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value")
    freq = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top"),
    )
    names = out.select(
        "column_name", "count", "distinct_values", F.col("top.v").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq")
    )
    # Columns with no non-null value still get a row.
    all_cols = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return all_cols.join(names, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "top",
        "freq",
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """``duplicates``: rows minus distinct rows, nulls comparing equal."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key group holds more than one row, with ``group_size``.

    Group sizes come from a partially aggregated ``groupBy`` joined back with
    null-safe equality, rather than a window, so a hot key group is never
    gathered into one task; AQE splits a skewed join partition.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    s = sizes.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], "group_size")
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(s[f"_k_{i}"])
        cond = c if cond is None else cond & c
    return df.join(s, cond, "inner").select(*df.columns, "group_size")


def value_counts(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Frequencies of a non-null expression, most frequent first, then by value."""
    v = df.select(expr.alias(name)).where(F.col(name).isNotNull())
    return v.groupBy(name).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(name).asc())
