"""Taxi stream jobs, run over the stored ride and fare tables as streams.

Each function starts a Structured Streaming query that reads the table's
file as a stream, processes everything available (``availableNow``), writes
a Parquet table under the shared checkpoint folder, and returns that table
read back as a batch DataFrame: the job's final result.  The same library
functions run unchanged on a live folder with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.session import fresh_path
from tessera.sources.streams import table_stream
from tessera.streaming import audit, filters, pairing, slots, tips
from tessera.streaming.runner import STATE_ON_DISK, run_available, start
from tessera.tables import FARES_SCHEMA, RIDES_SCHEMA


def ride_stream(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    return table_stream(spark, root, "taxi_rides", RIDES_SCHEMA, with_position=with_position)


def fare_stream(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    return table_stream(spark, root, "taxi_fares", FARES_SCHEMA, with_position=with_position)


def _run_to_table(spark: SparkSession, stream: DataFrame, label: str, partition_by=None, conf=None) -> DataFrame:
    base = fresh_path(spark, label)
    run_available(stream, f"{base}/checkpoint", sink=f"{base}/table", partition_by=partition_by, conf=conf)
    return spark.read.parquet(f"{base}/table")


def ride_geofence(spark: SparkSession, root: str) -> DataFrame:
    """Ride events whose start and end both lie in the city area."""
    return _run_to_table(spark, filters.ride_geofence(ride_stream(spark, root)), "ride-geofence").select(
        *RIDES_SCHEMA.fieldNames()
    )


RIDE_GEOFENCE_SQL = """
SELECT * FROM taxi_rides
WHERE start_lon BETWEEN -74.05 AND -73.70 AND start_lat BETWEEN 40.50 AND 41.00
  AND end_lon BETWEEN -74.05 AND -73.70 AND end_lat BETWEEN 40.50 AND 41.00
"""


def ride_starts(spark: SparkSession, root: str) -> DataFrame:
    """Ride start events, without rides whose id is a multiple of 1000."""
    return _run_to_table(spark, filters.ride_starts(ride_stream(spark, root)), "ride-starts").select(
        *RIDES_SCHEMA.fieldNames()
    )


RIDE_STARTS_SQL = "SELECT * FROM taxi_rides WHERE is_start AND ride_id % 1000 <> 0"


def _tip_totals(spark: SparkSession, fares: DataFrame, label: str, conf: dict[str, str] | None = None) -> DataFrame:
    base = fresh_path(spark, label)
    run_available(fares, f"{base}/checkpoint", foreach_batch=tips.write_tip_partials(f"{base}/partials"), conf=conf)
    return tips.merge_tip_partials(spark.read.parquet(f"{base}/partials"))


def hourly_driver_tips(spark: SparkSession, root: str) -> DataFrame:
    """Tips per driver per UTC hour, stamped with the hour's end (epoch ms)."""
    return _tip_totals(spark, fare_stream(spark, root), "hourly-tips")


HOURLY_DRIVER_TIPS_SQL = """
SELECT CAST(epoch_ms(date_trunc('hour', start_time) + INTERVAL 1 HOUR) AS BIGINT) AS window_end, driver_id,
       CAST(SUM(tip) AS DECIMAL(18,2)) AS tips
FROM taxi_fares GROUP BY 1, 2
"""


def hourly_top_driver(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the driver with the greatest tips (ties to the smallest id)."""
    return tips.top_driver_per_window(hourly_driver_tips(spark, root))


HOURLY_TOP_DRIVER_SQL = f"""
SELECT window_end, arg_max(driver_id, struct_pack(t := tips, d := -driver_id)) AS driver_id, MAX(tips) AS tips
FROM ({HOURLY_DRIVER_TIPS_SQL}) WHERE tips IS NOT NULL GROUP BY window_end
"""


def geofenced_hourly_tips(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tips per driver over fares of rides inside the city area."""
    joined = tips.inside_fares(ride_stream(spark, root), fare_stream(spark, root))
    return _tip_totals(spark, joined, "geofenced-tips", STATE_ON_DISK)


GEOFENCED_HOURLY_TIPS_SQL = """
WITH inside AS (SELECT DISTINCT ride_id FROM taxi_rides WHERE is_start
  AND start_lon BETWEEN -74.05 AND -73.70 AND start_lat BETWEEN 40.50 AND 41.00
  AND end_lon BETWEEN -74.05 AND -73.70 AND end_lat BETWEEN 40.50 AND 41.00)
SELECT CAST(epoch_ms(date_trunc('hour', start_time) + INTERVAL 1 HOUR) AS BIGINT) AS window_end, driver_id,
       CAST(SUM(tip) AS DECIMAL(18,2)) AS tips
FROM taxi_fares WHERE ride_id IN (SELECT ride_id FROM inside) GROUP BY 1, 2
"""


def ride_fare_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ride start paired with every fare of the same ride."""
    pairs = pairing.join_pairs(ride_stream(spark, root), fare_stream(spark, root))
    return _run_to_table(spark, pairs, "ride-fare-pairs", conf=STATE_ON_DISK).select(*pairing.PAIR_COLUMNS)


RIDE_FARE_PAIRS_SQL = """
SELECT r.ride_id, r.event_time AS ride_time, f.start_time AS fare_time, f.driver_id, f.tip, f.total_fare
FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id WHERE r.is_start
"""


def resumable_pairs(
    spark: SparkSession,
    root: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ride/fare pairing as a long-running, resumable query.

    Waiting records live in the checkpoint's state store and progress in its
    offset log, written every ``processing_time``; the checkpoint is kept
    when the query stops, and starting again with the same folder resumes
    with every waiting record.  Without ``processing_time`` the query pairs
    what is there and stops.
    """
    rides, fares = (
        table_stream(spark, root, name, schema, max_files_per_trigger=max_files_per_trigger)
        for name, schema in (("taxi_rides", RIDES_SCHEMA), ("taxi_fares", FARES_SCHEMA))
    )
    pairs = pairing.join_pairs(rides, fares)
    return start(pairs, checkpoint, sink=table, processing_time=processing_time, conf=STATE_ON_DISK)


def ride_fare_pairs_consume_once(spark: SparkSession, root: str) -> DataFrame:
    """Slot-based pairing where each waiting record is used once."""
    base, position = fresh_path(spark, "consume-once-pairs"), ["_file", "_row"]
    rides = slots.ride_events(ride_stream(spark, root, with_position=True), position)
    fares = slots.fare_events(fare_stream(spark, root, with_position=True), position)
    run_available(rides.unionByName(fares), f"{base}/checkpoint", foreach_batch=slots.consume_once_writer(f"{base}/slots"))
    return slots.consume_once_pairs(spark, f"{base}/slots")


def late_fare_audit(spark: SparkSession, root: str, delay_ms: int = 60_000) -> DataFrame:
    """Fares arriving more than ``delay_ms`` behind the greatest earlier start time."""
    base = fresh_path(spark, "late-fares")
    fares = fare_stream(spark, root, with_position=True)
    writer = audit.late_rows_writer(
        f"{base}/late",
        f"{base}/max",
        ["_file", "_row"],  # the stored order: part files by name, rows by position
        "start_time",
        ["ride_id", "driver_id", "start_time"],
        delay_ms,
    )
    run_available(fares, f"{base}/checkpoint", foreach_batch=writer)
    return spark.read.parquet(f"{base}/late").select("ride_id", "driver_id", "start_time", "behind_ms")


LATE_FARE_AUDIT_SQL = """
WITH o AS (SELECT ride_id, driver_id, start_time, row_number() OVER () AS pos FROM taxi_fares),
m AS (SELECT *, max(start_time) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM o)
SELECT ride_id, driver_id, start_time,
       CAST(floor((epoch_us(prev) - epoch_us(start_time)) / 1000) AS BIGINT) AS behind_ms
FROM m WHERE prev IS NOT NULL AND start_time < prev - INTERVAL 60 SECONDS
"""
