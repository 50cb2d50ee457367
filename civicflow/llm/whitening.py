"""Whitening of embeddings with MLlib's distributed block matrices.

Centred rows are indexed into blocks. The transposed matrix times the matrix gives the scatter,
which is only as wide as the vectors are long; its eigenvectors are found locally, and the blocks
are multiplied by the whitening matrix that these make.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import materialize
from civicflow.sources.tables import read_table

#: Rows to a block of the distributed matrix. The driver sees the number of each block, never its rows.
BLOCK_ROWS = 1024
#: Directions with a smaller share of the largest eigenvalue hold rounding noise only.
LEAST_SHARE = 1e-12
#: Bits of Spark's increasing ids that count rows within a partition.
_ROW_BITS = 33


def _indexed(rows: DataFrame) -> DataFrame:
    """Number written ``rows`` from 0 without gaps by their increasing ``place``."""
    part = F.shiftright("place", _ROW_BITS)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per partition
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    return rows.join(starts, part == F.col("part")).withColumn("index", F.col("start") + F.col("place").bitwiseAND(2**_ROW_BITS - 1)).drop("part", "start", "place")


def _block_matrix(rows: DataFrame, width: int, height: int) -> BlockMatrix:
    """Rows (``index``, ``centred``) as a matrix of blocks that are as wide as a row."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, height, width).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The transposed matrix times the matrix.

    The product is a single block. PySpark's own ``multiply`` would sum it up in one task, so the
    JVM method is called with the number of tasks that make partial sums first.
    """
    jvm = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    product = BlockMatrix(jvm, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()
    return (product + product.T) / 2


def _directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * max(values.max(initial=0), 0)]
    return values[order], vectors[:, order]


def _deviation(vector: str, sums: list[int], n: int) -> Column:
    """Exact sum of squares of n times a vector minus the sums; null if no long can hold it."""
    apart = F.zip_with(vector, F.array(*map(F.lit, sums)), lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)"))
    total = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda all_, d: (all_ + d * d).cast("decimal(38,0)"))
    return total.try_cast("long")


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their main directions, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (longs). Null vectors and
    vectors with null entries take no part; shorter vectors count as filled up with zeros; repeated
    rows count each time. Returns a row per vector and component (numbered from 1 by falling
    eigenvalue): ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (exact sum of squares of
    n * vector - sums), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (how far the result's covariance is from the identity at most). Directions
    without spread give no components, so equal vectors or a single one give no rows.
    """
    spark = vectors.sparkSession
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    clean = vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    placed = materialize(clean.select("vec_id", "vector", F.monotonically_increasing_id().alias("place")), "vectors")
    n, width = placed.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not n or not width:
        return spark.createDataFrame([], names)
    filled = placed.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
    by_entry = filled.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"))
    sums = [r["total"] for r in by_entry.orderBy("pos").collect()]  # one for each entry of a vector
    means = F.array(*[F.lit(s / n) for s in sums])

    rows = _indexed(filled).withColumn("centred", F.zip_with("vector", means, lambda x, m: x - m))
    matrix = _block_matrix(rows, width, n).persist(StorageLevel.MEMORY_AND_DISK)  # multiplied twice
    tasks = min(-(-n // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    covariance = _scatter(matrix, tasks) / n
    values, directions = _directions(covariance, components)
    if not len(values):
        return spark.createDataFrame([], names)

    whitening = Matrices.dense(width, len(values), (directions / np.sqrt(values)).ravel(order="F").tolist())
    blocks = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, len(values))
    projected = callMLlibFunc("getIndexedRows", matrix.multiply(blocks).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = projected.select("index", vector_to_array("vector").alias("whitened"))
    result = materialize(rows.select("index", "vec_id", _deviation("vector", sums, n).alias("deviation")).join(whitened, "index").drop("index"), "whitened")

    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    found = result.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return result.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 8 whitened components of every embedding, in steps of 1/1024.

    Vectors with entries that are null, not finite or too large for a whole number take no part.
    """
    table = read_table(spark, data_dir, "embeddings")
    step = lambda x: F.when(F.abs(x) < 2.0**40, F.floor(1024 * x.cast("double")).cast("long") + 100_000)
    return whiten(table.select("vec_id", F.transform("embedding", step).alias("vector")))
