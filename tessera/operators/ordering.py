"""Ordering: equal-width range buckets and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def range_bucket(x: Column, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket of ``x`` over (lo, hi] in ``n`` buckets.

    Bucket ``b`` holds ``lo + b*w < x <= lo + (b+1)*w``: a boundary value
    joins the lower bucket, and values outside the range join the end
    buckets.  (``width_bucket`` would send boundaries up and not clamp.)
    """
    width = (hi - lo) / n
    raw = F.ceil((x - F.lit(lo)) / F.lit(width)) - 1
    return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)).cast("int")


def range_sorted(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Globally sorted output: a sampled range exchange, then a sort in each task.

    Sampling the full key (not only a coarse bucket) keeps partitions even
    when one bucket holds most rows.
    """
    return df.orderBy(*order)


def with_sequence(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "seq",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows consecutively in ``order`` without moving them to one task.

    Rows are range-partitioned on the order and sorted inside each task; the
    position inside a task comes from ``monotonically_increasing_id`` and
    each task's offset from a prefix sum over per-task counts (one small row
    per task).  The ordered data is checkpointed to the shared folder first,
    so both passes see the same partitioning even if an executor is lost.
    The order must be total (unique keys) for the numbering to be unique.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(start)).cast("bigint"))
        .drop("_pid", "_mono", "_off")
    )
