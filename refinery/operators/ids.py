"""Gap-free ordered ids and ordered carry-forward without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Both operators here range-partition
the rows by the sort key, number rows inside each partition, and add per-partition
offsets. The offset table has one row per partition, so broadcasting it is safe
whatever the data size.

Range bounds are sampled when the exchange runs, and two plan branches over the
same ranged input may sample different bounds. The ranged, sorted rows are
therefore checkpointed (reliably, in the shared checkpoint folder) before they
are numbered, so positions and offsets come from the same stored partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, order: Sequence, partitions: int | None) -> DataFrame:
    cols = _sort_cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    return ranged.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_pos"),
    ).drop("_mid")


def sequential_ids(
    df: DataFrame, order: Sequence, name: str, id_type: str = "bigint", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..N in the total order ``order`` (columns or sort expressions).

    ``order`` should be a total order; rows equal in it get distinct but
    interchangeable ids. Runs one job to store the ranged rows.
    """
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid", "left")
    ids = (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast(id_type)
    return out.withColumn(name, ids).drop("_pid", "_pos", "_off")


def forward_fill(df: DataFrame, order: Sequence, value: str, out: str | None = None) -> DataFrame:
    """Fill nulls of ``value`` with the last non-null value of an earlier row in ``order``.

    Rows are range-partitioned on ``order``; each partition's last non-null value
    (one row per partition) is carried into the following partitions through a
    small broadcast table, and a window within each partition fills the rest.
    """
    out = out or value
    ranged = _ranged(df, order, None)
    last_per_part = ranged.groupBy("_pid").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_pos"))).alias("_last")
    )
    carry_in = last_per_part.select(
        "_pid",
        F.last("_last", ignorenulls=True)
        .over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    w = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    filled = ranged.join(F.broadcast(carry_in), "_pid", "left").withColumn(
        out,
        F.coalesce(F.col(value), F.last(F.col(value), ignorenulls=True).over(w), F.col("_carry")),
    )
    return filled.drop("_pid", "_pos", "_carry")
