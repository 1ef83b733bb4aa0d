"""Hourly tips per driver from the fare stream.

Two shapes are offered:

* :func:`windowed_tips` is the classic event-time aggregation: a
  watermark bounds how late a fare may arrive, windows are emitted once the
  watermark passes their end, and state is released then.  Fares later than
  the watermark are dropped and counted in ``numRowsDroppedByWatermark``.
* :func:`write_tip_partials` + :func:`merge_tip_partials` count every fare,
  however late.  Each micro-batch is aggregated on its own into a partial
  table (one folder per batch id, overwritten on replay, so a restart never
  double counts); the final totals are a small aggregate over the partials.
  No streaming state is kept at all, so nothing grows with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import epoch_millis
from tessera.streaming.filters import CITY_BOX, both_ends_in

HOUR = "1 hour"


def _window_end_ms(ts: str, size: str) -> Column:
    return epoch_millis(F.window(ts, size).end)


def windowed_tips(
    fares: DataFrame, ts: str = "start_time", size: str = HOUR, lateness: str = "60 seconds"
) -> DataFrame:
    """Tips per driver per tumbling window, emitted when the window closes."""
    return (
        fares.withWatermark(ts, lateness)
        .groupBy(F.window(ts, size).alias("w"), "driver_id")
        .agg(F.sum("tip").cast("decimal(18,2)").alias("tips"))
        .select(epoch_millis(F.col("w.end")).alias("window_end"), "driver_id", "tips")
    )


def tip_partials(batch: DataFrame, ts: str = "start_time", size: str = HOUR) -> DataFrame:
    """One micro-batch's tips per (window end, driver)."""
    return batch.groupBy(_window_end_ms(ts, size).alias("window_end"), "driver_id").agg(
        F.sum("tip").alias("tips")
    )


def write_tip_partials(out: str, ts: str = "start_time", size: str = HOUR) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of per-batch partial tips under ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tip_partials(batch, ts, size).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def merge_tip_partials(partials: DataFrame) -> DataFrame:
    """Final tips per (window end, driver): the sum of all batches' partials.

    ``sum`` skips nulls, so a group whose tips are all null stays null.
    """
    return partials.groupBy("window_end", "driver_id").agg(
        F.sum("tips").cast("decimal(18,2)").alias("tips")
    )


def top_driver_per_window(tips: DataFrame) -> DataFrame:
    """Per window, the driver with the greatest non-null total; ties to the smallest id."""
    best = F.max(F.struct(F.col("tips"), (-F.col("driver_id")).alias("neg_driver")))
    return (
        tips.where(F.col("tips").isNotNull())
        .groupBy("window_end")
        .agg(best.alias("b"))
        .select("window_end", (-F.col("b.neg_driver")).alias("driver_id"), F.col("b.tips").alias("tips"))
    )


def inside_fares(
    rides: DataFrame, fares: DataFrame, box: tuple[float, float, float, float] = CITY_BOX
) -> DataFrame:
    """Fares of rides with a start event whose both ends lie in ``box``.

    Inside ride ids are de-duplicated before the join, so repeated ride
    events never repeat a fare.  On streams this is a stream-stream inner
    join: a fare is paired whichever side arrives first.
    """
    inside = rides.where(F.col("is_start") & both_ends_in(box)).select(F.col("ride_id").alias("_inside_id"))
    inside = inside.dropDuplicates(["_inside_id"])
    return fares.join(inside, F.col("ride_id") == F.col("_inside_id")).drop("_inside_id")
