"""Pairing ride starts with fares from two event streams.

Two pairing rules are offered (:mod:`tessera.streaming.slots` has a third, in
which each waiting record is used once):

* :func:`join_pairs`: every ride row with every fare row of the same ride,
  whichever arrives first (a stream-stream inner join).  With a
  ``tolerance`` the join is time-bounded and both sides are watermarked, so
  state is released once a record can no longer match; without it the
  result equals the batch inner join for any arrival order, at the cost of
  keeping every record in state.
* :func:`expiring_pairs`: a time-bounded full outer join.  Matched pairs are
  emitted at once; a record left without a partner is emitted with status
  ``unmatched_ride`` / ``unmatched_fare`` when the watermark passes it,
  and its state is released.  One job, one output partitioned by status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ["ride_id", "ride_time", "fare_time", "driver_id", "tip", "total_fare"]


def ride_side(rides: DataFrame) -> DataFrame:
    """Ride starts as the pairing's left side: ``(ride_id, ride_time)``."""
    return rides.where(F.col("is_start")).select("ride_id", F.col("event_time").alias("ride_time"))


def fare_side(fares: DataFrame) -> DataFrame:
    """Fares as the pairing's right side, keyed by ``f_ride_id``."""
    return fares.select(
        F.col("ride_id").alias("f_ride_id"),
        F.col("start_time").alias("fare_time"),
        "driver_id",
        "tip",
        "total_fare",
    )


def join_pairs(
    rides: DataFrame,
    fares: DataFrame,
    tolerance: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Every (ride start, fare) pair with the same ride id.

    With a ``tolerance`` their times may differ by that much at most, and
    ``lateness`` must say how late records arrive: later ones find no partner.
    """
    if tolerance and not lateness:
        raise ValueError("a tolerance needs the feed's lateness bound")
    r, f = ride_side(rides), fare_side(fares)
    cond = F.col("ride_id") == F.col("f_ride_id")
    if tolerance:
        r = r.withWatermark("ride_time", lateness)
        f = f.withWatermark("fare_time", lateness)
        cond = cond & F.expr(
            f"fare_time BETWEEN ride_time - INTERVAL {tolerance} AND ride_time + INTERVAL {tolerance}"
        )
    return r.join(f, cond).select(*PAIR_COLUMNS)


def expiring_pairs(
    rides: DataFrame,
    fares: DataFrame,
    lateness: str,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Matched pairs and expired orphans of a time-bounded full outer join.

    ``rides`` should already hold only the ride starts to pair.  A ride and a
    fare match when their ids are equal and their times differ by at most
    ``tolerance_seconds``.  ``lateness`` is the longest time by which records
    of this feed arrive behind the newest event: Spark drops later ones, and
    orphans are reported once it has passed.  Output: ``status``, ``ride_id``, ``ride_time``,
    ``fare_time``, ``driver_id``, ``tip`` and the full ``ride`` and ``fare``
    records as structs (null on the missing side), so the side outputs can
    be read back with every original column.
    """
    r = rides.select(
        F.col("ride_id").alias("r_ride_id"),
        F.col("event_time").alias("ride_time"),
        F.struct(*[F.col(c) for c in rides.columns]).alias("ride"),
    ).withWatermark("ride_time", lateness)
    f = fares.select(
        F.col("ride_id").alias("f_ride_id"),
        F.col("start_time").alias("fare_time"),
        F.struct(*[F.col(c) for c in fares.columns]).alias("fare"),
    ).withWatermark("fare_time", lateness)
    cond = (F.col("r_ride_id") == F.col("f_ride_id")) & F.expr(
        f"fare_time BETWEEN ride_time - INTERVAL {tolerance_seconds} SECONDS "
        f"AND ride_time + INTERVAL {tolerance_seconds} SECONDS"
    )
    joined = r.join(f, cond, "full_outer")
    status = (
        F.when(F.col("r_ride_id").isNotNull() & F.col("f_ride_id").isNotNull(), "matched")
        .when(F.col("f_ride_id").isNull(), "unmatched_ride")
        .otherwise("unmatched_fare")
    )
    return joined.select(
        status.alias("status"),
        F.coalesce("r_ride_id", "f_ride_id").alias("ride_id"),
        "ride_time",
        "fare_time",
        F.col("fare.driver_id").alias("driver_id"),
        F.col("fare.tip").alias("tip"),
        "ride",
        "fare",
    )


def pairs_view(out: DataFrame) -> DataFrame:
    """The flat report of an :func:`expiring_pairs` output."""
    return out.select("status", "ride_id", "ride_time", "fare_time", "driver_id", "tip")


def unmatched_fares_view(out: DataFrame) -> DataFrame:
    """Fares that expired without a ride, with every fare column."""
    return out.where(F.col("status") == "unmatched_fare").select("fare.*")


def unmatched_rides_view(out: DataFrame) -> DataFrame:
    """Ride starts that expired without a fare, with every ride column."""
    return out.where(F.col("status") == "unmatched_ride").select("ride.*")
