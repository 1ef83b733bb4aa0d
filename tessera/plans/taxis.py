"""Batch jobs over the taxi ride and fare tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import cogroup, natural_join
from tessera.operators.relational import select_where
from tessera.operators.userfn import reduce_groups
from tessera.session import fresh_path
from tessera.tables import load


def rides_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "taxi_rides")


def fares_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "taxi_fares")


def natural_join_rides_fares(spark: SparkSession, root: str) -> DataFrame:
    """Ride starts joined with fares on the ride id; repeated rows multiply."""
    starts = select_where(rides_table(spark, root), F.col("is_start")).select(
        "ride_id", "event_time", "start_lon", "start_lat"
    )
    fares = fares_table(spark, root).select("ride_id", "driver_id", "tip")
    return natural_join(starts, fares, ["ride_id"])


NATURAL_JOIN_RIDES_FARES_SQL = """
SELECT r.ride_id, r.event_time, r.start_lon, r.start_lat, f.driver_id, f.tip
FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id WHERE r.is_start
"""


def cogroup_rides_fares(spark: SparkSession, root: str) -> DataFrame:
    """Every ride event and fare record gathered under its ride id."""
    return cogroup(
        {"ride": rides_table(spark, root), "fare": fares_table(spark, root)},
        "ride_id",
        {"ride": "event_time", "fare": "start_time"},
    ).select("ride_id", "entries", "n_rides", "n_fares")


COGROUP_RIDES_FARES_SQL = """
SELECT ride_id, list_sort(list(struct_pack(rel := rel, ts := ts))) AS entries,
       CAST(SUM(CASE WHEN rel = 'ride' THEN 1 ELSE 0 END) AS BIGINT) AS n_rides,
       CAST(SUM(CASE WHEN rel = 'fare' THEN 1 ELSE 0 END) AS BIGINT) AS n_fares
FROM (SELECT ride_id, 'ride' AS rel, event_time AS ts FROM taxi_rides
      UNION ALL SELECT ride_id, 'fare', start_time FROM taxi_fares)
GROUP BY ride_id
"""


def distinct_fare_rows(spark: SparkSession, root: str) -> DataFrame:
    return fares_table(spark, root).distinct()


DISTINCT_FARE_ROWS_SQL = "SELECT DISTINCT * FROM taxi_fares"

#: Output of :func:`driver_summary`, the sample group reduce.
DRIVER_SUMMARY_SCHEMA = "driver_id bigint, fares bigint, cash_fares bigint, best_tip decimal(10,2)"


def driver_summary(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A sample reduce over one driver's whole group of fare rows.

    Yields one row (fares, cash fares, best tip) per driver with at least
    one fare whose payment type is known; drivers with none yield no row.
    """
    known = rows[rows["payment_type"].notna()]
    if known.empty:
        return pd.DataFrame(columns=["driver_id", "fares", "cash_fares", "best_tip"])
    tips = rows["tip"].dropna()
    return pd.DataFrame(
        {
            "driver_id": [key[0]],
            "fares": [len(rows)],
            "cash_fares": [int((known["payment_type"] == "CASH").sum())],
            "best_tip": [tips.max() if len(tips) else None],
        }
    )


def user_reduce_groups(spark: SparkSession, root: str) -> DataFrame:
    """Runs :func:`driver_summary` once per driver's fare rows."""
    fares = fares_table(spark, root).select("driver_id", "payment_type", "tip")
    return reduce_groups(fares, ["driver_id"], driver_summary, DRIVER_SUMMARY_SCHEMA)


USER_REDUCE_GROUPS_SQL = """
SELECT driver_id, CAST(count(*) AS BIGINT) AS fares,
       CAST(SUM(CASE WHEN payment_type = 'CASH' THEN 1 ELSE 0 END) AS BIGINT) AS cash_fares,
       MAX(tip) AS best_tip
FROM taxi_fares GROUP BY driver_id HAVING count(payment_type) > 0
"""


def trip_parts(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row for each ride id of either table, with the names of its absent parts in ``missing``.

    Repeated rows are copies; they meet in partial aggregates before the shuffle.
    """
    start, end = F.col("is_start"), ~F.col("is_start")
    events = rides.select(
        "ride_id", F.when(start, F.col("event_time")).alias("started"), F.when(end, F.col("event_time")).alias("ended")
    )
    fare = F.struct("driver_id", "payment_type", "tip", "total_fare")
    parts = events.unionByName(fares.select("ride_id", fare.alias("fare")), allowMissingColumns=True)
    whole = parts.groupBy("ride_id").agg(*(F.max(c).alias(c) for c in ("started", "ended", "fare")))
    absent = [F.when(F.col(c).isNull(), name) for c, name in (("started", "start"), ("ended", "end"), ("fare", "fare"))]
    return whole.select("ride_id", "started", "ended", "fare.*", F.array_compact(F.array(*absent)).alias("missing"))


def write_trips(trips: DataFrame, path: str) -> None:
    """Write complete trips to ``path/complete=true`` and the others to the quarantine ``path/complete=false``.

    One job fills both tables, in one pass over its input.
    """
    trips.withColumn("complete", F.size("missing") == 0).write.partitionBy("complete").parquet(path)


def taxi_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Ride events and fares as one trip table; trips that lack a part are set apart."""
    path = fresh_path(spark, "taxi-trips")
    trips = trip_parts(rides_table(spark, root), fares_table(spark, root))
    write_trips(trips, path)
    return spark.read.schema(trips.schema).parquet(path).drop("complete")


TAXI_TRIP_TABLE_SQL = """
WITH starts AS (SELECT DISTINCT ON (ride_id) ride_id, event_time AS started FROM taxi_rides WHERE is_start),
ends AS (SELECT DISTINCT ON (ride_id) ride_id, event_time AS ended FROM taxi_rides WHERE NOT is_start),
fares AS (SELECT DISTINCT ON (ride_id) ride_id, driver_id, payment_type, tip, total_fare, true AS paid FROM taxi_fares)
SELECT ride_id, started, ended, driver_id, payment_type, tip, total_fare,
       list_filter([CASE WHEN started IS NULL THEN 'start' END, CASE WHEN ended IS NULL THEN 'end' END,
                    CASE WHEN paid IS NULL THEN 'fare' END], lambda x: x IS NOT NULL) AS missing
FROM starts FULL JOIN ends USING (ride_id) FULL JOIN fares USING (ride_id)
"""
