"""Hourly tips that close by a watermark moving with every row.

A row's watermark is the greatest event time among all rows that arrived
before it, minus an allowed delay.  A row is late when its hour ended at or
before its watermark.  This is decided row by row, so the result is the same
however the stream is cut into micro-batches.

No row is moved or sorted to find out.  For every hour there is one arrival
position that closes it: the first row whose time, less the delay, reaches
the hour's end.  Rows behind that position are late.  The closing positions
come from one aggregation with one small row per file and hour; they are
joined back by hour.

State is the totals of open hours.  A closed hour is written out for good and
is not read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.streaming.ledger import Ledger
from tessera.streaming.tips import top_driver_per_window

HOUR_US = 3_600_000_000
TOTALS = "window_end bigint, driver_id bigint, late boolean, fares bigint, tips decimal(18,2), closed boolean"
LEADERS = "window_end bigint, driver_id bigint, tips decimal(18,2)"
_NEWEST = "newest bigint"


def _hour_start(us: Column) -> Column:
    return us - F.pmod(us, F.lit(HOUR_US))


def closing_positions(rows: DataFrame, order: Sequence[str], delay_us: int) -> DataFrame:
    """For each hour in ``rows``, the position of the row that closes it.

    ``rows`` has ``us`` (event time in microseconds), ``hour_end`` and the
    arrival position ``order``, whose last column is a number.  Output:
    ``hour_end``, ``closed_at``, a struct of the position's columns that is null
    for hours that no row closes, and ``newest``, the hour's latest ``us``.
    """
    *places, number = order
    # An hour is closed by the first row that reaches its end or a later hour's.
    reached = _hour_start(F.col("us") - F.lit(delay_us))
    groups = rows.groupBy(*places, "hour_end", reached.alias("reached")).agg(
        F.min(number).alias(number), F.max("us").alias("newest")
    )
    marks = groups.select(F.col("reached").alias("hour_end"), F.struct(*order).alias("closed_at"))
    hours = groups.select("hour_end", "newest").unionByName(marks, allowMissingColumns=True)
    later = Window.orderBy(F.desc("hour_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = hours.groupBy("hour_end").agg(F.min("closed_at").alias("closed_at"), F.max("newest").alias("newest"))
    return firsts.select("hour_end", F.min("closed_at").over(later).alias("closed_at"), "newest")  # one row an hour


def hourly_tips_writer(
    base: str,
    order: Sequence[str],
    ts: str = "start_time",
    delay_seconds: int = 60,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that totals each hour until it closes.

    ``order`` is the arrival position inside a micro-batch (see
    :func:`tessera.sources.streams.file_stream`).  Rows without an event time
    belong to no hour and are left out.  Read the result with
    :func:`hourly_tips`.
    """
    delay_us = delay_seconds * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch.sparkSession, base)
        us = F.unix_micros(ts)
        rows = batch.where(F.col(ts).isNotNull()).select(
            us.alias("us"), (_hour_start(us) + HOUR_US).alias("hour_end"), "driver_id", "tip", *order
        )
        before = _watermark(ledger.part("closings", batch_id - 1, _NEWEST), delay_us)
        closings = closing_positions(rows, order, delay_us)
        # Written first, so that Spark knows how small the table is when it joins it.
        ledger.write(closings.unionByName(_carried(ledger, batch_id), allowMissingColumns=True), "closings", batch_id)
        closings = ledger.spark.read.parquet(f"{ledger.base}/closings/batch_id={batch_id}")

        closed_before = F.coalesce(F.col("hour_end") <= before, F.lit(False))
        closed_here = F.coalesce(F.struct(*order) > F.col("closed_at"), F.lit(False))
        new = rows.join(closings.select("hour_end", "closed_at"), "hour_end").select(
            F.expr("hour_end div 1000").alias("window_end"),
            "driver_id",
            (closed_before | closed_here).alias("late"),
            F.lit(1).cast("bigint").alias("fares"),
            F.col("tip").cast("decimal(18,2)").alias("tips"),
        )
        still_open = ledger.part("totals", batch_id - 1, TOTALS).where(~F.col("closed")).drop("closed")
        totals = _summed(new.unionByName(still_open))
        closed = F.col("late") | (F.col("window_end") * 1000 <= _watermark(closings, delay_us))
        ledger.write(totals.withColumn("closed", F.coalesce(closed, F.lit(False))), "totals", batch_id, partition_by=("closed",))

    return write


def _watermark(closings: DataFrame, delay_us: int) -> Column:
    """The watermark behind the rows that ``closings`` has seen."""
    return closings.select(F.max("newest") - F.lit(delay_us)).scalar()


def _carried(ledger: Ledger, batch_id: int) -> DataFrame:
    """One row without an hour that keeps the newest time of earlier micro-batches."""
    return ledger.part("closings", batch_id - 1, _NEWEST).agg(F.max("newest").alias("newest"))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_end", "driver_id", "late").agg(
        F.sum("fares").alias("fares"), F.sum("tips").cast("decimal(18,2)").alias("tips")
    )


def open_hours(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the hours that are open after the last micro-batch: the job's whole state."""
    totals = Ledger(spark, base).parts("totals", TOTALS)
    last = totals.select(F.max("batch_id")).scalar()
    return totals.where(~F.col("closed") & (F.col("batch_id") == last)).drop("closed", "batch_id")


def hourly_tips(spark: SparkSession, base: str) -> DataFrame:
    """Fares and tips per hour and driver; late fares have rows of their own.

    Includes the hours still open, as they stand.
    """
    done = Ledger(spark, base).parts("totals", TOTALS).where("closed").drop("closed", "batch_id")
    return _summed(done.unionByName(open_hours(spark, base)))


def hourly_leader_writer(
    base: str,
    order: Sequence[str],
    ts: str = "start_time",
    delay_seconds: int = 60,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that announces an hour's best-tipped driver once the hour closes.

    Totals and maxima are one job: the hours that a micro-batch closes go
    straight into the leaders' table, where they stay unchanged.
    """
    total = hourly_tips_writer(base, order, ts, delay_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        total(batch, batch_id)
        ledger = Ledger(batch.sparkSession, base)
        closed = ledger.part("totals", batch_id, TOTALS).where(F.col("closed") & ~F.col("late"))
        ledger.write(top_driver_per_window(closed), "leaders", batch_id)

    return write


def announced_leaders(spark: SparkSession, base: str) -> DataFrame:
    """The leaders of all hours closed so far."""
    return Ledger(spark, base).parts("leaders", LEADERS).drop("batch_id")


def final_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Every hour's leader after the stream has ended, which closes the open hours."""
    return announced_leaders(spark, base).unionByName(top_driver_per_window(open_hours(spark, base)))
