"""Sparse linear algebra on coordinate (COO) tables ``(i, j, v)``.

Repeated coordinates add up and absent cells are zero.  Products are linear
in each entry, so raw rows are joined and summed directly: pre-summing the
cells would cost an extra shuffle for the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_to_coo(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """One ``(i, j, v)`` row per array element; ``j`` counts from 0.

    A null element gives ``v`` null; a null or empty array gives no rows.
    """
    return df.select(
        F.col(id_col).cast("bigint").alias("i"),
        F.posexplode(array_col).alias("j", "v"),
    ).select("i", F.col("j").cast("bigint"), F.col("v").cast("double"))


def matvec(a: DataFrame, x: DataFrame) -> DataFrame:
    """``A · x``: one row per ``i`` of ``A``; ``x[j]`` is 0 where absent.

    Spark broadcasts a small vector; with a large one the same plan runs as a
    shuffled join.
    """
    xv = x.select(F.col("j"), F.col("v").alias("_x"))
    joined = a.select("i", "j", F.col("v").alias("_a")).join(xv, "j", "left")
    return joined.groupBy("i").agg(
        F.sum(F.col("_a") * F.coalesce(F.col("_x"), F.lit(0.0))).alias("v")
    )


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``A · B`` on the cells ``(i, k)`` reachable through some shared ``j``.

    Spark broadcasts a small ``B`` (one shuffle, for the final sum); otherwise
    both sides shuffle on ``j``.  Partial aggregation collapses the
    ``i·j·k`` products per task before the exchange.
    """
    bv = b.select("j", "k", F.col("v").alias("_b"))
    joined = a.select("i", "j", F.col("v").alias("_a")).join(bv, "j")
    return joined.groupBy("i", "k").agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))


def union_shards(*shards: DataFrame) -> DataFrame:
    """One matrix from several coordinate sources; repeated cells add up later."""
    out = shards[0].select("i", "j", "v")
    for s in shards[1:]:
        out = out.unionByName(s.select("i", "j", "v"))
    return out


def coo_to_rows(c: DataFrame, width: DataFrame) -> DataFrame:
    """Dense rows with zero fill: ``values[k]`` is the cell ``(i, k)`` or 0.

    ``width`` is a one-row, one-column DataFrame holding ``K``, the row
    length; it enters the plan as a scalar subquery.  Each row gathers at
    most ``K`` entries, so no group grows with the data.
    """
    entries = F.sort_array(F.collect_list(F.struct("k", "v"))).alias("_e")
    before = lambda i: F.coalesce(F.get("_e", i - 1)["k"], F.lit(-1))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    # Each entry brings the zeros between it and the one before.
    filled = F.flatten(F.transform("_e", lambda e, i: F.concat(zeros(e.k - before(i) - 1), F.array(e.v))))
    rest = zeros(F.col("_K") - F.element_at("_e", -1)["k"] - 1)
    return c.groupBy("i").agg(entries).withColumn("_K", width.scalar()).select("i", F.concat(filled, rest).alias("values"))
