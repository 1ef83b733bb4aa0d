"""How bikes spread over the stations: daily stock needs and moves without a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.timelines import neighbours, running_extremes
from tessera.tables import load


def trips_once(spark: SparkSession, root: str) -> DataFrame:
    """The trips without repeated rows."""
    columns = ["trip_id", "bike_id", "start_station_id", "start_date", "end_station_id", "end_date"]
    return load(spark, root, "bike_trips").select(*columns).dropDuplicates(["trip_id"])


def station_daily_stock(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks that a station needs at midnight to run out of neither that day."""
    taken = F.struct(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("at"), F.lit(-1).alias("change"))
    brought = F.struct(F.col("end_station_id").alias("station_id"), F.col("end_date").alias("at"), F.lit(1).alias("change"))
    changes = trips_once(spark, root).select(F.inline(F.array(taken, brought)))
    changes = changes.where("station_id IS NOT NULL AND at IS NOT NULL")
    stock = running_extremes(changes, "station_id", "at", "change", F.to_date("at"))
    return stock.select(
        "station_id",
        F.col("period").alias("day"),
        F.greatest(-F.col("low"), F.lit(0)).alias("bikes_needed"),
        F.greatest("high", F.lit(0)).alias("docks_needed"),
    )


STATION_DAILY_STOCK_SQL = """
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
changes AS (
  SELECT start_station_id AS station_id, start_date AS moment, -1 AS change FROM trips
  UNION ALL SELECT end_station_id, end_date, 1 FROM trips),
instants AS (SELECT station_id, moment, sum(change) AS change FROM changes
             WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2),
balances AS (SELECT station_id, CAST(moment AS DATE) AS day,
             sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS balance FROM instants)
SELECT station_id, day, CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed,
       CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed
FROM balances GROUP BY 1, 2
"""


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """How often bikes were moved from one station to another without a trip."""
    trips = trips_once(spark, root).where("bike_id IS NOT NULL")
    moves = neighbours(trips, "bike_id", "start_date", "trip_id", left="end_station_id", right="start_station_id")
    moved = moves.where(F.col("left") != F.col("right"))
    return moved.groupBy(F.col("left").alias("from_station"), F.col("right").alias("to_station")).agg(
        F.count(F.lit(1)).alias("moves")
    )


BIKE_RELOCATIONS_SQL = """
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips WHERE bike_id IS NOT NULL),
pairs AS (SELECT end_station_id AS from_station,
          lead(start_station_id) OVER (PARTITION BY bike_id ORDER BY start_date, trip_id) AS to_station FROM trips)
SELECT from_station, to_station, count(*) AS moves FROM pairs WHERE from_station <> to_station GROUP BY 1, 2
"""
