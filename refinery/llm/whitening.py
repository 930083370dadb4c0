"""Whiten embeddings: uncorrelated components of equal variance, by distributed block matrices.

Centred vectors become the rows of an MLlib ``BlockMatrix``. Its transpose times
itself is the scatter matrix, as wide as one vector, whose eigenvectors are found
on the driver. The rows times the whitening matrix are the whitened vectors.
Sums over many rows run in groups of blocks, so no task holds a whole column.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.ids import sequential_ids

BLOCK_ROWS = 2048
BLOCKS_A_TASK = 16


@dataclass
class Whitening:
    """A fitted whitening: ``matrix`` has one column per component, of falling variance."""

    count: int  # different vectors it was fitted on
    mean: np.ndarray
    variances: np.ndarray
    total_variance: float
    matrix: np.ndarray


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` isn't null and holds neither null nor non-finite entries."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))


def _blocks(rows: DataFrame, mean: np.ndarray) -> tuple[DataFrame, BlockMatrix | None]:
    """Stored ``rows`` with their number, ``row`` from 0, and their centred vectors as a block matrix."""
    numbered = sequential_ids(rows, [F.col(c).asc_nulls_first() for c in rows.columns], "row").withColumn("row", F.col("row") - 1)
    count, width = numbered.count(), len(mean)
    if not count:
        return numbered, None

    def fill(part: pa.Table) -> pa.Table:
        part = part.sort_by("row")
        vectors = np.asarray(part.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, width) - mean
        return pa.table({"block": part.column("block")[:1], "rows": [len(vectors)], "entries": [vectors.tobytes("F")]})

    dealt = numbered.select(F.floor(F.col("row") / BLOCK_ROWS).alias("block"), "row", "vector").groupBy("block")
    blocks = dealt.applyInArrow(fill, "block long, rows long, entries binary")
    blocks = blocks.rdd.map(lambda b: ((b.block, 0), DenseMatrix(b.rows, width, bytes(b.entries))))
    return numbered, BlockMatrix(blocks, BLOCK_ROWS, width, count, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, summed over groups of blocks."""
    groups = ceil(matrix.numRows() / (BLOCK_ROWS * BLOCKS_A_TASK))
    # The public method sends all blocks of a sum to one task; the JVM's takes a number of groups.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, whitening: Whitening) -> BlockMatrix:
    size = whitening.matrix.shape
    block = DenseMatrix(*size, whitening.matrix.tobytes("F"))
    context = SparkSession.active().sparkContext
    return matrix.multiply(BlockMatrix(context.parallelize([((0, 0), block)], 1), *size, *size))


def fit_whitening(vectors: DataFrame, components: int | None = None) -> tuple[Whitening, float]:
    """Fit on the usable rows of ``vector``, copies counting once; also the largest error of the result.

    The error is the largest absolute entry of the whitened vectors' covariance
    minus the identity. Vectors must be of one length. Directions in which
    nothing varies are left out, so there can be fewer ``components`` than
    asked for, and none if there are fewer than two different vectors.
    """
    different = usable(vectors).select("vector").distinct()
    width, least = different.agg(F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if width != least:
        raise ValueError(f"vectors have between {least} and {width} entries")
    if not width:
        return Whitening(0, np.zeros(0), np.zeros(0), 0.0, np.zeros((0, 0))), 0.0
    mean = np.array(different.agg(*[F.avg(F.get("vector", F.lit(i))) for i in range(width)]).first())
    rows, matrix = _blocks(different, mean)
    count = matrix.numRows()
    values, directions = np.linalg.eigh(scatter(matrix) / count)
    order = np.argsort(-values, kind="stable")[: int((values > values[-1] * width * 1e-14).sum())][:components]
    found = directions[:, order] / np.sqrt(values[order])
    whitening = Whitening(count, mean, values[order], float(values.sum()), found)
    if not len(order):
        return whitening, 0.0
    covariance = scatter(_project(matrix, whitening)) / count
    return whitening, float(np.abs(covariance - np.eye(len(order))).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vec_id, vector`` to ``vec_id, vector, whitened``, one entry for each component.

    Unusable vectors are left out; repeated rows and null ids stay.
    """
    rows, matrix = _blocks(usable(vectors).select("vec_id", "vector"), whitening.mean)
    if matrix is None or not len(whitening.variances):
        return rows.select("vec_id", "vector", F.array().cast("array<double>").alias("whitened"))
    projected = _project(matrix, whitening).blocks.flatMap(
        lambda b: [(b[0][0] * BLOCK_ROWS + i, row) for i, row in enumerate(b[1].toArray().tolist())]
    )
    found = projected.toDF("row long, whitened array<double>")
    return rows.join(found, "row").select("vec_id", "vector", "whitened")
