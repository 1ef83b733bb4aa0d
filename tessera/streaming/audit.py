"""Late-arrival audit: rows that arrive behind the event time already seen.

A row's watermark is the greatest event time among all rows that arrived
before it, minus an allowed delay.  That is a running maximum over arrival
order.  It is computed without moving the stream to one task:

1. rows are range-partitioned on their arrival position and sorted inside
   each task (checkpointed, so both passes see the same split);
2. each task's maximum is taken (one small row per task) and turned into a
   prefix maximum over the tasks before it;
3. each task scans its rows in order, carrying the running maximum, seeded
   with the prefix of the tasks before it.

On a stream, each micro-batch is audited this way, seeded with the maximum
of all earlier batches, which is kept in a one-row table per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root


def _running_max_before(ts_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            if batch.empty:
                continue
            seed = batch["_seed"].iloc[0]
            if carried is None:
                carried = None if pd.isna(seed) else int(seed)
            micros = batch[ts_col].to_numpy(dtype="int64")
            running = np.maximum.accumulate(micros)
            before = np.empty_like(running)
            before[1:] = running[:-1]
            before[0] = np.iinfo("int64").min
            if carried is not None:
                before = np.maximum(before, carried)
            has = before != np.iinfo("int64").min
            out = batch.drop(columns=["_seed"]).copy()
            out["_prev_max"] = np.where(has, before, 0)
            out["_has_prev"] = has
            carried = int(running[-1]) if carried is None else max(carried, int(running[-1]))
            yield out

    return scan


def late_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    ts: str,
    delay_ms: int = 60_000,
    seed_micros: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rows whose ``ts`` is earlier than (max ``ts`` of earlier rows) − delay.

    ``order`` is the arrival order and must be total.  ``seed_micros`` is an
    optional maximum (in microseconds) from rows before ``df``.  Output: the
    input columns plus ``behind_ms`` (greatest earlier time minus this one,
    whole milliseconds, truncated).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row without an event time can be neither late nor advance the maximum.
    base = df.where(F.col(ts).isNotNull()).withColumn("_us", F.unix_micros(F.col(ts)))
    ranged = (
        base.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
    ).checkpoint(eager=True)
    task_max = ranged.groupBy("_pid").agg(F.max("_us").alias("_tmax"))
    prefix = task_max.select(
        "_pid", F.max("_tmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_seed")
    )
    if seed_micros is not None:
        prefix = prefix.withColumn("_seed", F.greatest(F.col("_seed"), seed_micros))
    seeded = ranged.join(F.broadcast(prefix), "_pid").drop("_pid")
    scan_schema = T.StructType(
        [f for f in seeded.schema.fields if f.name != "_seed"]
        + [T.StructField("_prev_max", T.LongType()), T.StructField("_has_prev", T.BooleanType())]
    )
    scanned = seeded.sortWithinPartitions(*order).mapInPandas(_running_max_before("_us"), scan_schema)
    late = scanned.where(F.col("_has_prev") & (F.col("_us") < F.col("_prev_max") - F.lit(delay_ms * 1000)))
    return late.withColumn("behind_ms", F.floor((F.col("_prev_max") - F.col("_us")) / 1000).cast("bigint")).drop(
        "_us", "_prev_max", "_has_prev"
    )


def late_rows_writer(
    out: str,
    state: str,
    order: Sequence[str],
    ts: str,
    columns: Sequence[str],
    delay_ms: int = 60_000,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer auditing each micro-batch in arrival order.

    The maximum event time after batch ``b`` is stored under
    ``state/batch_id=b``; batch ``b`` reads the value of ``b - 1``.  Both
    outputs are overwritten on replay, so a restart never double counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = None
        if batch_id > 0:
            prev = spark.read.parquet(f"{state}/batch_id={batch_id - 1}")
            seed = prev.scalar()
        rows = late_rows(batch, order, ts, delay_ms, seed_micros=seed)
        rows.select(*columns, "behind_ms").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        current = batch.agg(F.max(F.unix_micros(F.col(ts))).alias("m"))
        if seed is not None:
            current = current.select(F.greatest(F.col("m"), seed).alias("m"))
        current.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    return write
