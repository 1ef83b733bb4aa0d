"""Consume-once pairing of rides and fares in event-time order.

Each ride has one waiting slot per side.  A record that meets a waiting
record of the other side forms a pair with it and empties the slot; otherwise
it waits, replacing any record of its own side.  The order of events counts,
not the order of arrival, so a late record may change who pairs with whom.

Records are therefore kept in a store, and decisions wait.  With a lateness
bound, everything older than the newest event less the bound is decided after
each micro-batch: its pairs are published for good, and of its records only
those still waiting are looked at again.  Without a bound, all is decided when
the result is read.

Slots need no row-by-row program.  In a ride's time line, call neighbouring
records of one side a run.  After a run of two or more records the last one
waits, whatever came before.  After a run of one record, one waits exactly if
none did before.  So who waits follows from the distance to the last longer run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming.ledger import Ledger
from tessera.streaming.pairing import PAIR_COLUMNS

_FARE = "driver_id bigint, tip decimal(10,2), total_fare decimal(10,2)"
_EVENT = f"ride_id bigint, at timestamp, side int, {_FARE}, place string, row bigint, copies bigint"
_SETTLED = f"{_EVENT}, ride_time timestamp, fare_time timestamp, paired boolean"
_CLOCK = "newest timestamp, horizon timestamp"


def ride_events(rides: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Ride starts as events of side 0.  See :func:`fare_events` for ``order``."""
    starts = rides.where("is_start").select("ride_id", F.col("event_time").alias("at"), F.lit(0).alias("side"), *order)
    no_fare = [F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(_FARE)]
    return _placed(starts.select("*", *no_fare), order)


def fare_events(fares: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Fares as events of side 1.

    ``order`` names a file column and a row number that decide between
    different records of one side with the same ride and time.  Without it
    their contents do, which gives the same result for any order of arrival.
    """
    at = F.col("start_time").alias("at")
    return _placed(fares.select("ride_id", at, F.lit(1).alias("side"), "driver_id", "tip", "total_fare", *order), order)


def _placed(events: DataFrame, order: Sequence[str]) -> DataFrame:
    place, row = (F.col(c) for c in order) if order else (F.lit(None), F.lit(None))
    columns = ["ride_id", "at", "side", "driver_id", "tip", "total_fare"]
    return events.select(*columns, place.cast("string").alias("place"), row.cast("bigint").alias("row"))


def matched(events: DataFrame) -> DataFrame:
    """Pairs and waiting records of complete time lines.

    Equal rows may come as one row with their number in ``copies``.  Output:
    a row for each pair (``paired`` true, both times and the fare's fields) and
    for each record that waits at the end of its ride's time line.
    """
    record = F.struct("at", "side", "place", "row", "driver_id", "tip", "total_fare")
    line = Window.partitionBy("ride_id").orderBy("record")
    turn = F.coalesce(F.col("side") != F.lag("side").over(line), F.lit(True)).cast("int")
    runs = (
        events.select("ride_id", "side", "copies", record.alias("record"))
        .withColumn("turn", turn)
        .withColumn("run", F.sum("turn").over(line))
        .groupBy("ride_id", "run")
        .agg(F.sum("copies").alias("n"), F.min("record").alias("first"), F.max("record").alias("last"))
    )
    line = Window.partitionBy("ride_id").orderBy("run")
    longer = F.max(F.when(F.col("n") > 1, F.col("run"))).over(line.rowsBetween(Window.unboundedPreceding, 0))
    # Before the first run nothing waits, as after a run of one that was paired.
    waits = F.pmod(F.col("run") - F.coalesce(longer, F.lit(-1)), F.lit(2)) == 0
    steps = runs.withColumn("waits", waits).select(
        "ride_id",
        "waits",
        "first",
        "last",
        F.when(F.lag("waits").over(line), F.lag("last").over(line)).alias("partner"),
        F.lead("run").over(line).isNull().alias("ends"),
    )
    ride = F.when(F.col("first.side") == 0, F.col("first")).otherwise(F.col("partner"))
    fare = F.when(F.col("first.side") == 1, F.col("first")).otherwise(F.col("partner"))
    no_time = F.lit(None).cast("timestamp")
    pair = F.struct(fare.alias("record"), ride["at"].alias("ride_time"), fare["at"].alias("fare_time"), F.lit(True).alias("paired"))
    left = F.struct(F.col("last").alias("record"), no_time.alias("ride_time"), no_time.alias("fare_time"), F.lit(False).alias("paired"))
    outcomes = F.array(F.when(F.col("partner").isNotNull(), pair), F.when(F.col("waits") & F.col("ends"), left))
    found = steps.select("ride_id", F.explode(F.array_compact(outcomes)).alias("o"))
    found = found.select("ride_id", "o.record.*", "o.ride_time", "o.fare_time", "o.paired")
    return found.withColumn("copies", F.lit(1).cast("bigint"))


def consume_once_writer(base: str, lateness_seconds: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer over the union of :func:`ride_events` and :func:`fare_events`.

    ``lateness_seconds`` says how far records may arrive behind the newest one;
    pairs up to there are settled after each micro-batch.  A record that comes
    even later is matched with what still waits, and settled pairs stay.  Read
    the result with :func:`consume_once_pairs`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch.sparkSession, base)
        ledger.write(batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("copies")), "events", batch_id)
        events, before = ledger.parts("events", _EVENT), ledger.part("clock", batch_id - 1, _CLOCK)
        times = events.where(F.col("batch_id") == batch_id).select(F.col("at").alias("newest"))
        newest = times.unionByName(before.select("newest")).agg(F.max("newest").alias("newest"))
        bound = F.lit(lateness_seconds).cast("int")
        horizon = F.col("newest") - F.make_dt_interval(secs=bound)
        ledger.write(newest.withColumn("horizon", horizon), "clock", batch_id)

        due = F.col("at") <= ledger.part("clock", batch_id, _CLOCK).select("horizon").scalar()
        undecided = (F.col("batch_id") == batch_id) | _after(before)
        waiting = ledger.part("settled", batch_id - 1, _SETTLED).where(~F.col("paired"))
        lines = events.where(due & undecided).drop("batch_id").unionByName(waiting.select(*_columns(_EVENT)))
        ledger.write(matched(lines), "settled", batch_id, partition_by=("paired",))

    return write


def _columns(schema: str) -> list[str]:
    return T.StructType.fromDDL(schema).fieldNames()


def _after(clock: DataFrame) -> Column:
    """Events that were not decided when ``clock`` was written."""
    horizon = clock.select(F.max("horizon")).scalar()
    return horizon.isNull() | (F.col("at") > horizon)


def consume_once_pairs(spark: SparkSession, base: str) -> DataFrame:
    """All pairs among the records that have arrived: the settled ones, and those of the records since."""
    ledger = Ledger(spark, base)
    settled, events = ledger.parts("settled", _SETTLED), ledger.parts("events", _EVENT)
    last = events.select(F.max("batch_id")).scalar()
    waiting = settled.where(~F.col("paired") & (F.col("batch_id") == last)).select(*_columns(_EVENT))
    clock = ledger.parts("clock", _CLOCK).where(F.col("batch_id") == last)
    open_lines = events.where(_after(clock)).drop("batch_id").unionByName(waiting)
    pairs = settled.where("paired").drop("batch_id").unionByName(matched(open_lines).where("paired"))
    return pairs.select(*PAIR_COLUMNS)
