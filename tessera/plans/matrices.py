"""Sparse matrix jobs over ``matrix_a`` (sharded), ``matrix_b``, ``vector_x``
and the dense ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linalg
from tessera.tables import load


def matrix_a(spark: SparkSession, root: str) -> DataFrame:
    """Matrix A gathered from every source shard (``src``); cells add up."""
    a = load(spark, root, "matrix_a")
    return linalg.union_shards(a.select("i", "j", "v"))


def matrix_vector_product(spark: SparkSession, root: str) -> DataFrame:
    return linalg.matvec(matrix_a(spark, root), load(spark, root, "vector_x"))


MATRIX_VECTOR_PRODUCT_SQL = """
SELECT a.i, SUM(a.v * coalesce(x.v, 0.0)) AS v FROM matrix_a a LEFT JOIN vector_x x ON a.j = x.j GROUP BY a.i
"""


def matrix_product(spark: SparkSession, root: str) -> DataFrame:
    return linalg.matmul(matrix_a(spark, root), load(spark, root, "matrix_b"))


MATRIX_PRODUCT_SQL = """
SELECT a.i, b.k, SUM(a.v * b.v) AS v FROM matrix_a a JOIN matrix_b b ON a.j = b.j GROUP BY a.i, b.k
"""


def matrix_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """The product as dense rows of ``1 + max(k)`` values, zero-filled."""
    b = load(spark, root, "matrix_b")
    width = b.agg((F.max("k") + 1).alias("K"))
    return linalg.coo_to_rows(matrix_product(spark, root), width)


MATRIX_PRODUCT_ROWS_SQL = f"""
WITH c AS ({MATRIX_PRODUCT_SQL}), w AS (SELECT max(k) + 1 AS kk FROM matrix_b)
SELECT c.i, list_transform(range(0, (SELECT kk FROM w)),
         lambda x: coalesce(map_from_entries(list(struct_pack(k := c.k, v := c.v)))[x], 0.0)) AS values
FROM c GROUP BY c.i
"""


def embedding_to_coo(spark: SparkSession, root: str) -> DataFrame:
    return linalg.dense_to_coo(load(spark, root, "embeddings"), "vec_id", "embedding")


EMBEDDING_TO_COO_SQL = """
SELECT vec_id AS i, CAST(generate_subscripts(embedding, 1) - 1 AS BIGINT) AS j,
       CAST(unnest(embedding) AS DOUBLE) AS v
FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) > 0
"""
