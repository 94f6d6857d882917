"""Whitening of embeddings: distributed block matrices give the covariance and project every vector."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import read, settled
from retailstar.llm.vector_search import integer_vectors

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Size of a matrix block. Small tables get smaller blocks, so that several tasks share the work.
BLOCK_BYTES = 16_000_000
LEAST_BLOCK_ROWS = 1024
# An eigenvalue of at most this share of the largest one counts as none: its direction has no variance to scale.
NO_VARIANCE = 1e-12


@dataclass
class Whitened:
    """Whitened vectors with what was found on the way."""

    rows: DataFrame  # vec_id, v array<long>, whitened array<double>: one value for each component
    n: int
    sums: list[int]  # of every dimension of v
    explained: list[float]  # share of the variance, by component
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def scatter(m: BlockMatrix, n_blocks: int) -> np.ndarray:
    """The product of a tall matrix's transpose and the matrix itself, as a local array.

    The blocks are multiplied in ``n_blocks`` groups whose products are then
    added. PySpark's ``multiply`` cannot set that number and would bring all
    blocks to one task, so the method of the underlying matrix is called.
    """
    product = m.transpose()._java_matrix_wrapper.call("multiply", m._java_matrix_wrapper._java_model, n_blocks)
    return BlockMatrix(product, m.rowsPerBlock, m.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> Whitened | None:
    """Whitens ``vectors`` (vec_id, v array<long>, equally long): uncorrelated components of variance 1.

    Components are the eigenvectors of the covariance by falling eigenvalue,
    either sign, at most ``components``. Directions without variance, as in a
    table of equal vectors, cannot be scaled and are left out. Repeated rows
    and ids each count. None if there are no vectors or none has a dimension.
    """
    spark = vectors.sparkSession
    rows = settled(vectors.withColumn("place", F.monotonically_increasing_id()))
    total = rows.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n"))
    total = sorted(total.collect())
    if not total:
        return None
    sums, n, d = [r.s for r in total], total[0].n, len(total)

    # Block matrices want rows numbered without gaps: each partition starts where the one before it ends.
    part = F.shiftright("place", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0] + [r["count"] for r in sizes])
    starts = spark.createDataFrame([(r.part, int(s)) for r, s in zip(sizes, starts)], "part long, start long")
    rows = rows.withColumn("part", part).join(F.broadcast(starts), "part") \
        .withColumn("index", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1))

    mean = F.lit(np.array(sums, float) / n)
    centred = array_to_vector(F.zip_with("v", mean, lambda x, m: x - m))
    per_block = max(LEAST_BLOCK_ROWS, min(BLOCK_BYTES // (8 * d), n // spark.sparkContext.defaultParallelism + 1))
    n_blocks = n // per_block + 1
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", centred.alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, n, d).toBlockMatrix(per_block, d).persist(StorageLevel.MEMORY_AND_DISK)

    covariance = scatter(blocks, n_blocks) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int(np.count_nonzero(values[:components] > max(values[0], 0) * NO_VARIANCE))
    if not kept:
        return Whitened(rows.select("vec_id", "v", F.array().cast("array<double>").alias("whitened")), n, sums, [], 0.0)
    scaled = directions[:, :kept] / np.sqrt(values[:kept])
    scaled = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(d, kept, scaled.ravel("F")))]), d, kept)
    projected = blocks.multiply(scaled).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(scatter(projected, n_blocks) / n - np.eye(kept)).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = found.select("index", vector_to_array("vector").alias("whitened"))
    return Whitened(rows.join(found, "index").select("vec_id", "v", "whitened"), n, sums,
                    (values[:kept] / values.sum()).tolist(), error)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with their share of the variance.

    Embeddings that are NULL or hold NULL or non-finite components take no
    part; shorter ones are filled up with zeros. ``deviation`` is n squared
    times the squared distance from the mean, in whole numbers; NULL if that
    exceeds a 64-bit integer, as it can from some ten million vectors on.
    """
    vectors = integer_vectors(read(spark, source_dir, "embeddings"), SCALE)
    found = whiten(vectors.select("vec_id", F.transform("v", lambda x: x + OFFSET).alias("v")))
    if found is None:
        return vectors.limit(0).selectExpr("vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                                           "0D AS explained", "0D AS identity_error")
    n = F.lit(found.n).cast("long")
    away = F.zip_with("v", F.lit(found.sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    share = F.lit(found.explained)
    return found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(share, F.col("i")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
