"""Whitening of embeddings: uncorrelated components of unit variance, on distributed block matrices.

Centred vectors are dealt into blocks of rows. The product of their transpose with them is the scatter,
whose eigenvectors (a small local problem: one row and column per dimension) make the whitening matrix.
A second block product projects every vector.
"""

from __future__ import annotations

from decimal import Decimal
from operator import add

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.storage import stored
from brook.sources.tables import read_table

#: Vectors in one block, and blocks whose products one task adds up.
BLOCK_ROWS, GROUP_BLOCKS = 4096, 8

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbered(rows: DataFrame) -> DataFrame:
    """Written rows with ``place``: 0, 1, 2, ... A count per partition shifts the positions within each."""
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("id", 33).alias("part")
    counts = rows.groupBy(part).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(counts.select("part", before.alias("start")))
    return rows.withColumn("part", part).join(starts, "part").select(*rows.columns[:-1], (F.col("start") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))).alias("place"))


def _blocks(rows: DataFrame, n_rows: int, mean: np.ndarray) -> BlockMatrix:
    """The vectors ``x`` less their mean, at their places; places without a row hold zeros."""
    centred = F.zip_with("x", F.array(*map(F.lit, mean.tolist())), lambda x, m: x - m)
    indexed = rows.select(F.col("place").alias("index"), array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n_rows, len(mean))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(mean))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix.

    As such it would be one block, made by one task. So every group of row blocks gets columns of its own
    on the left side, which makes one small product for each group, and these are added up.
    """
    rows, width = matrix.numRows(), matrix.numCols()
    groups = -(-rows // (BLOCK_ROWS * GROUP_BLOCKS))
    spread = matrix.blocks.map(lambda block: ((block[0][0], block[0][0] // GROUP_BLOCKS), block[1]))
    left = BlockMatrix(spread, BLOCK_ROWS, width, rows, groups * width).transpose()
    return left.multiply(matrix).blocks.map(lambda block: block[1].toArray()).treeReduce(add)


def whitened_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """The first whitened components of each vector, with figures that tell how well they fit.

    ``vectors`` has an id and an array of numbers; an entry c counts as floor(256 * c). The covariance is
    that of the different vectors, each taken once, so copies don't pull it. Returns for each vector and
    component (from 1, by falling variance): vec_id, component, n (different vectors), deviation (sum of
    squares of n * x - S over the dimensions, S being the sum of the different vectors; null beyond 64
    bits), whitened, explained (the component's share of the variance) and identity_error (largest
    difference between the covariance of the whitened vectors and the identity).

    Left out are null vectors and vectors with a null or non-finite entry. Shorter vectors count as ending
    in zeros; ids may be null or repeated; other columns are ignored. There are no more components than
    dimensions. A component without variance can't be scaled: it is 0 everywhere, and identity_error 1.
    """
    spark, (vec_id, values) = vectors.sparkSession, vectors.columns[:2]
    fine = F.forall(F.col(values), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.where(F.col(values).isNotNull() & fine).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(values, lambda c: F.floor(c.cast("double") * 256)).alias("x")
    )
    rows = _numbered(whole)
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n_rows or not width:
        return spark.createDataFrame([], SCHEMA)
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    rows = rows.withColumn("x", padded)
    fit = stored(rows.groupBy("x").agg(F.min("place").alias("place")), "different_vectors")
    sums = [r.s for r in fit.select(F.posexplode("x").alias("dim", "x")).groupBy("dim").agg(F.sum("x").alias("s")).orderBy("dim").collect()]
    n = fit.count()

    mean = np.array([s / n for s in sums])
    fit_blocks = _blocks(fit, n_rows, mean)
    covariance = _scatter(fit_blocks) / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    k = min(components, width)
    real = variances[:k] > max(variances[0], 0.0) * width * np.finfo(float).eps
    scale = np.divide(1, np.sqrt(variances[:k], where=real, out=np.ones(k)), where=real, out=np.zeros(k))
    local = Matrices.dense(width, k, (directions[:, :k] * scale).ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, k, width, k)
    error = float(np.abs(_scatter(fit_blocks.multiply(whitening)) / n - np.eye(k)).max())
    explained = (np.maximum(variances[:k], 0) / (np.trace(covariance) or 1)).tolist()

    projected = _blocks(rows, n_rows, mean).multiply(whitening).toIndexedRowMatrix().rows
    projected = spark.createDataFrame(projected.map(lambda row: (row.index, row.vector.toArray().tolist())), "place long, whitened array<double>")

    def total(column):
        return F.aggregate(column, F.lit(0).cast("long"), add).cast("decimal(38,0)")

    squares, cross = total(F.transform("x", lambda x: x * x)), total(F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: x * s))
    deviation = squares * F.lit(Decimal(n * n)) - cross * F.lit(Decimal(2 * n)) + F.lit(Decimal(sum(s * s for s in sums)))
    return (
        rows.select("place", "vec_id", deviation.try_cast("long").alias("deviation"))
        .join(projected, "place")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=4)
