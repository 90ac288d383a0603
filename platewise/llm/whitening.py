"""Whiten embeddings: project them on their principal components, each scaled to variance one.

The centred vectors become the rows of an MLlib BlockMatrix.  Its transpose
times itself gives the scatter matrix, which is only as wide as the vectors, so
the driver computes its eigenvectors.  A second multiplication projects all
rows at once.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.support import stored, table

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
LARGEST = 1 << 40
BLOCK = 1024
PARTITION_ROWS = (1 << 33) - 1
WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def whole_numbers(embedding: Column) -> Column:
    """Entries as whole numbers, floor(SCALE * x) + OFFSET.

    Null if the vector is null or has an entry that is null, not finite or
    beyond LARGEST either way.
    """
    doubles = embedding.cast("array<double>")
    usable = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * SCALE) + OFFSET))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``index``: their place from 0, without gaps."""
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()), "placed-vectors")
    part = F.shiftrightunsigned("place", 33).alias("part")
    counts = placed.groupBy(part).agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    index = F.col("offset") + F.col("place").bitwiseAND(F.lit(PARTITION_ROWS))
    return placed.withColumn("part", part).join(offsets, "part").withColumn("index", index).drop("part", "place", "offset")


def _block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """Distributed matrix of ``index`` and ``row``, an array of doubles."""
    vectors = rows.select("index", array_to_vector("row").alias("row"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row"), count, width).toBlockMatrix(BLOCK, BLOCK)


def _scatter(matrix: BlockMatrix, count: int) -> np.ndarray:
    """The matrix's transpose times itself.

    All row blocks meet in one small product, so the middle dimension is split:
    tasks add up what they hold before products of different tasks meet.
    """
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    product = BlockMatrix(left.call("multiply", right, -(-count // BLOCK)), BLOCK, BLOCK)
    return product.toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Principal components of every row: the columns of WHITENED, one row per vector and component.

    ``vectors`` has ``vec_id`` and ``whole``, an array of whole numbers.  The fit
    covers all rows whose ``whole`` is not null; rows with a null or repeated
    ``vec_id`` count like any other.  Of vectors of different lengths only
    those of the most frequent length take part (ties: the longest).
    Components without variance have a null ``whitened`` and explain nothing.

    ``deviation`` is the squared distance from the mean times ``n`` squared,
    ``identity_error`` how far the result's covariance is from the identity.
    """
    spark = vectors.sparkSession
    known = vectors.where("whole IS NOT NULL").select(F.col("vec_id").cast("long"), "whole")
    known = stored(known, "whole-vectors")
    common = known.groupBy(F.size("whole").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None or common["width"] == 0:
        return spark.createDataFrame([], WHITENED)
    width, n = common["width"], common["count"]
    known = known.where(F.size("whole") == width)
    sums = [row["total"] for row in known.select(F.posexplode("whole")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).orderBy("pos").collect()]

    # n * x - sum, exact, is n times the centred entry.
    total = F.array(*(F.lit(Decimal(value)).cast("decimal(30,0)") for value in sums))
    away = F.zip_with("whole", total, lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda acc, x: (acc + x * x).cast("decimal(38,0)"))
    rows = stored(_numbered(known).select("index", "vec_id", deviation.alias("deviation"), F.transform(
        away, lambda x: x.cast("double") / F.lit(float(n))).alias("row")), "centred-vectors")

    matrix = _block_matrix(rows, n, width)
    variances, axes = np.linalg.eigh(_scatter(matrix, n) / n)
    variances, axes = np.maximum(variances[::-1], 0), axes[:, ::-1]
    explained = variances / max(variances.sum(), np.finfo(float).tiny)
    kept = min(components, width)
    varied = int((explained[:kept] > width * np.finfo(float).eps).sum())
    identity_error, projected = 0.0, rows.select("index", F.array().cast("array<double>").alias("whitened"))
    if varied:
        scaled = axes[:, :varied] / np.sqrt(variances[:varied])
        weights = spark.createDataFrame(list(enumerate(scaled.tolist())), "index long, row array<double>")
        white = matrix.multiply(_block_matrix(weights, width, varied))
        identity_error = float(np.abs(_scatter(white, n) / n - np.eye(varied)).max())
        found = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        projected = found.select("index", vector_to_array("vector").alias("whitened"))

    per_row = rows.select("index", "vec_id", "deviation").join(projected, "index")
    each = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.lit(kept)).alias("component"), "whitened", F.array(
        *(F.lit(float(share)) for share in explained[:kept])).alias("explained")))
    return per_row.select("vec_id", "deviation", each.alias("c")).select(
        "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained",
        F.lit(identity_error).alias("identity_error"))


def whitened_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of all embeddings; a deviation beyond the range of a long is null."""
    vectors = table(spark, base, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("whole"))
    return whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
