"""Alerts on taxi rides that have not ended in time.

A ride ends in time when its end event lies at most ``limit`` after its start
event.  Event times decide, in whatever order the two arrive.  After each
micro-batch a ride leaves the state as soon as it is settled:

* start and end are known: it raises an alert if it took too long;
* only the start is known, and the newest event is past the limit and the
  feed's usual lateness: it raises an alert;
* only the end is known, and the lateness has passed: no start will come.

An end may arrive later than that.  Ends are therefore logged as well (two
columns), and :func:`standing_alerts` leaves out alerts that a logged end
refutes.  So the result does not depend on how late an event is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.ledger import Ledger

_OPEN = "ride_id bigint, driver_id bigint, started timestamp, ended timestamp"
_RIDES = f"{_OPEN}, status string"
_ENDS = "ride_id bigint, ended timestamp"
_NEWEST = "newest timestamp"

LIMIT_SECONDS = 2 * 3600
#: How far events usually arrive behind the newest one.
LATENESS_SECONDS = 95 * 60


def long_ride_writer(
    base: str, limit_seconds: int = LIMIT_SECONDS, lateness_seconds: int = LATENESS_SECONDS
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that raises alerts while the ride stream goes on.

    Rows equal in ``ride_id`` and ``is_start`` are copies of one event.
    """
    limit, lateness = (F.make_dt_interval(secs=F.lit(s)) for s in (limit_seconds, lateness_seconds))

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch.sparkSession, base)
        times = batch.select(F.col("event_time").alias("newest")).unionByName(ledger.part("newest", batch_id - 1, _NEWEST))
        ledger.write(times.agg(F.max("newest").alias("newest")), "newest", batch_id)
        newest = ledger.part("newest", batch_id, _NEWEST).scalar()

        start, end = F.col("is_start"), ~F.col("is_start")
        events = batch.select(
            "ride_id",
            F.when(start, F.col("driver_id")).alias("driver_id"),
            F.when(start, F.col("event_time")).alias("started"),
            F.when(end, F.col("event_time")).alias("ended"),
        )
        ledger.write(events.where("ended IS NOT NULL").select("ride_id", "ended"), "ends", batch_id)
        still_open = ledger.part("rides", batch_id - 1, _RIDES).where("status = 'open'").drop("status")
        rides = events.unionByName(still_open).groupBy("ride_id").agg(
            *(F.max(c).alias(c) for c in ("driver_id", "started", "ended"))
        )
        status = (
            F.when(F.col("ended") > F.col("started") + limit, "alert")
            .when(F.col("started").isNotNull() & F.col("ended").isNotNull(), "settled")
            .when(F.col("started") + limit + lateness < newest, "alert")
            .when(F.col("ended") + lateness < newest, "settled")
            .otherwise("open")
        )
        kept = rides.withColumn("status", status).where("status <> 'settled'")
        ledger.write(kept, "rides", batch_id, partition_by=("status",))

    return write


def raised_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts raised so far."""
    return Ledger(spark, base).parts("rides", _RIDES).where("status = 'alert'").select("ride_id", "driver_id", "started")


def open_rides(spark: SparkSession, base: str) -> DataFrame:
    """Rides not settled after the last micro-batch: the job's whole state."""
    ledger = Ledger(spark, base)
    last = ledger.parts("newest", _NEWEST).select(F.max("batch_id")).scalar()
    rides = ledger.parts("rides", _RIDES)
    return rides.where((F.col("status") == "open") & (F.col("batch_id") == last)).drop("status", "batch_id")


def standing_alerts(spark: SparkSession, base: str, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """The final alerts once the stream has ended and all waiting times have run out."""
    waiting = open_rides(spark, base).where("started IS NOT NULL").select("ride_id", "driver_id", "started")
    alerts = raised_alerts(spark, base).unionByName(waiting).distinct()
    ends = Ledger(spark, base).parts("ends", _ENDS).select(F.col("ride_id").alias("of"), "ended")
    in_time = F.col("ended") <= F.col("started") + F.make_dt_interval(secs=F.lit(limit_seconds))
    return alerts.join(ends, (F.col("ride_id") == F.col("of")) & in_time, "left_anti")
