"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """The median of ``value`` for each group, the mean of the middle two for an even number.

    Spark's own exact median gathers a group's values in one task.  Here equal
    values are counted first, then the values are range-partitioned, so a
    large group spans several tasks.  The sizes of these parts, one row for
    each, say which part holds the middle; only there is anything ranked.
    Nulls are left out; a group without values has no row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # Kept, so that both passes see the same parts even if an executor is lost.
    ranged = counts.repartitionByRange(n, *keys, value).withColumn("_part", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_held")).select(
        *keys,
        "_part",
        "_held",
        F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_held").over(group).alias("_total"),
    )
    lower, upper = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = parts.where((F.col("_before") < upper) & (F.col("_before") + F.col("_held") >= lower)).drop("_held")

    # A group's keys may be null, so they are compared null-safely.
    names = [*keys, "_part"]
    found = middle.select(*[F.col(c).alias(f"_m{i}") for i, c in enumerate(names)], "_before", "_total")
    same = [F.col(c).eqNullSafe(F.col(f"_m{i}")) for i, c in enumerate(names)]
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*names).orderBy(value))
    ranked = ranged.join(found, same).withColumn("_upto", upto)
    holds = [((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)).cast("int") for rank in (lower, upper)]
    return (
        ranked.withColumn("_middles", holds[0] + holds[1])
        .where("_middles > 0")
        .groupBy(*keys)
        .agg((F.sum(F.col(value) * F.col("_middles")) / 2).alias("median"))
    )
