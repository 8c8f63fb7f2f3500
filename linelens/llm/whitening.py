"""Embedding whitening with distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import number_lines
from ..session import stored

# Rows of a block: 4096 rows of 1024 doubles take 32 MB.
BLOCK_ROWS = 4096
# Rows of blocks that one task multiplies into its share of a scatter matrix.
BLOCKS_PER_TASK = 16
# Part of the total variance below which a component counts as constant.
NO_VARIANCE = 1e-12


def _usable(vectors: DataFrame, scale: int, key: str, vector: str) -> DataFrame:
    """Keys and integer vectors of the rows without null or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))).select(
        key, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))).alias("_x")
    )


def _blocks(rows: DataFrame, centre: np.ndarray, block_rows: int) -> BlockMatrix:
    """Block matrix of ``rows`` (_index, _x) less ``centre``; missing indices are rows of zeros."""
    middle = F.array(*[F.lit(float(m)) for m in centre])
    centred = F.zip_with("_x", middle, lambda a, m: a.cast("double") - m)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("_index", array_to_vector(centred).alias("_v")), "_v")
    return IndexedRowMatrix(indexed).toBlockMatrix(block_rows, len(centre))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, as a local array.

    The result is one block, so the rows are the only dimension to split the
    work by; without the splits every block would go to one task.
    """
    splits = max(1, matrix.numRowBlocks // BLOCKS_PER_TASK)
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    product = BlockMatrix(left.call("multiply", right, splits), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


def whiten(
    vectors: DataFrame,
    components: int = 4,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Project vectors on their main components, each scaled to variance 1.

    Entries are first rounded down to multiples of 1 / ``scale``, which makes
    sums exact. Mean and covariance come from every distinct rounded vector
    once, so copies have no weight. Returns one row per usable vector:

    - the key, ``n`` (distinct vectors) and ``deviation``, the exact squared
      distance of the rounded vector from the mean, times (n * scale)^2;
    - ``whitened`` and ``explained``: the coordinate and the share of the total
      variance per component, by falling variance. A component without
      variance has a null coordinate;
    - ``identity_error``: the largest difference between the covariance of the
      whitened vectors and the identity.

    Vectors that are null or hold null or non-finite entries are left out, as
    are those of another length than the longest. Repeated keys give a row
    each; an empty table gives none.
    """
    spark = vectors.sparkSession
    numbered = number_lines(_usable(vectors, scale, key, vector)).withColumn("_index", F.col("line_no") - 1).drop("line_no")
    width = numbered.agg(F.max(F.size("_x"))).first()[0] or 0
    rows = numbered.where((F.size("_x") == width) & (F.size("_x") > 0))
    # One row per distinct vector, at the place of its first occurrence.
    fit, _ = stored(rows.groupBy("_x").agg(F.min("_index").alias("_index")), "distinct-vectors")
    n = fit.count()
    if n == 0:
        nothing = {"n": "long", "deviation": "decimal(38,0)", "whitened": "array<double>", "explained": "array<double>", "identity_error": "double"}
        return rows.select(key, *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]).limit(0)
    totals = fit.select(F.posexplode("_x").alias("_at", "_c")).groupBy("_at").agg(F.sum("_c").alias("_s")).orderBy("_at").collect()
    sums = [r["_s"] for r in totals]
    centre = np.array([s / n for s in sums])

    distinct = _blocks(fit, centre, block_rows)
    values, directions = np.linalg.eigh(_scatter(distinct) / n)
    order = np.argsort(values)[::-1][:components]
    total = float(values.sum())
    varies = [k for k in order if values[k] > NO_VARIANCE * total]
    explained = [float(values[k] / total) if total > 0 else None for k in order]
    whitened, error = F.array(*[F.lit(None).cast("double") for _ in order]), None
    result = rows
    if varies:
        matrix = directions[:, varies] / np.sqrt(values[varies])
        local = Matrices.dense(width, len(varies), matrix.ravel(order="F").tolist())
        projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, len(varies))
        error = float(np.abs(_scatter(distinct.multiply(projection)) / n - np.eye(len(varies))).max())
        projected = _blocks(rows, centre, block_rows).multiply(projection).toIndexedRowMatrix().rows
        coordinates = projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("_index long, _w array<double>")
        result = rows.join(coordinates, "_index")
        whitened = F.concat("_w", F.array_repeat(F.lit(None).cast("double"), len(order) - len(varies)))
    exact = "decimal(38,0)"
    gap = F.zip_with("_x", F.array(*[F.lit(s) for s in sums]), lambda a, s: (a * F.lit(n) - s).cast("decimal(19,0)"))
    return result.select(
        key,
        F.lit(n).cast("long").alias("n"),
        F.aggregate(gap, F.lit(0).cast(exact), lambda total, d: (total + d * d).cast(exact)).alias("deviation"),
        whitened.alias("whitened"),
        F.array(*[F.lit(e).cast("double") for e in explained]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
