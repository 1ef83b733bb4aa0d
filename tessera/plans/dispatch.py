"""Taxi operations: drivers' shifts, free taxis near a pickup, and places for taxi stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import in_box
from tessera.operators.clusters import sites
from tessera.operators.nearest import nearest_standing
from tessera.operators.timelines import running_max
from tessera.streaming.filters import CITY_BOX
from tessera.tables import load, stored

#: A shift ends with a break of at least this length.
BREAK = "INTERVAL '8' HOUR"
#: A taxi counts as free for so long after its last ride.
FREE_FOR = "INTERVAL '1' HOUR"
SPHERE_KM = 6371.0
#: Taxi stands to place, and the km in a degree of longitude and latitude in the city.
STANDS, KM_PER_DEGREE = 20, (84.24, 111.19)


def whole_rides(rides: DataFrame, fares: DataFrame | None = None) -> DataFrame:
    """(ride_id, start, end, fare if given) of each ride id; repeated rows are copies, absent parts are null.

    ``start`` and ``end`` are structs of ``at``, ``driver_id``, ``taxi_id``, ``lon`` and ``lat``.
    """

    def event(side: str):
        return F.struct(F.col("event_time").alias("at"), "driver_id", "taxi_id", F.col(f"{side}_lon").alias("lon"), F.col(f"{side}_lat").alias("lat"))

    events = rides.select(
        "ride_id", F.when(F.col("is_start"), event("start")).alias("start"), F.when(~F.col("is_start"), event("end")).alias("end")
    )
    if fares:
        events = events.unionByName(fares.select("ride_id", F.col("total_fare").alias("fare")), allowMissingColumns=True)
    return events.groupBy("ride_id").agg(*(F.max(c).alias(c) for c in events.columns[1:]))


def shifts(rides: DataFrame) -> DataFrame:
    """Shifts of each driver from finished ``rides`` (ride_id, driver_id, started, ended, fare).

    A ride begins a shift if all earlier ones ended long enough before it.
    """
    order = ["driver_id", "started", "ride_id"]
    followed = running_max(stored(rides, "rides"), *order, "ended", "before")
    begins = F.expr(f"CASE WHEN before IS NULL OR before + {BREAK} <= started THEN started END")
    busy = F.greatest(F.unix_micros("ended") - F.unix_micros(F.greatest("started", "before")), F.lit(0))
    marked = stored(followed.select(*order, "ended", "fare", begins.alias("begins"), busy.alias("busy")), "ride-order")
    return running_max(marked, *order, "begins", "shift_start", own=True).groupBy("driver_id", "shift_start").agg(
        F.max("ended").alias("shift_end"),
        F.count(F.lit(1)).alias("rides"),
        (F.sum("busy") / 1e6).alias("busy_seconds"),
        F.sum("fare").cast("decimal(18,2)").alias("takings"),
    )


def driver_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each driver worked: first ride start to last ride end, rides, time with passengers, takings."""
    rides = whole_rides(load(spark, root, "taxi_rides"), load(spark, root, "taxi_fares")).where("end.at >= start.at")
    return shifts(rides.selectExpr("ride_id", "start.driver_id", "start.at AS started", "end.at AS ended", "fare"))


DRIVER_SHIFTS_SQL = """
WITH starts AS (SELECT DISTINCT ON (ride_id) ride_id, driver_id, event_time AS started FROM taxi_rides WHERE is_start),
ends AS (SELECT DISTINCT ON (ride_id) ride_id, event_time AS ended FROM taxi_rides WHERE NOT is_start),
fares AS (SELECT DISTINCT ON (ride_id) ride_id, total_fare FROM taxi_fares),
rides AS (SELECT *, max(ended) OVER (PARTITION BY driver_id ORDER BY started, ride_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
          FROM starts JOIN ends USING (ride_id) LEFT JOIN fares USING (ride_id) WHERE ended >= started),
numbered AS (SELECT *, sum(CASE WHEN earlier IS NULL OR earlier + INTERVAL 8 HOUR <= started THEN 1 ELSE 0 END)
                       OVER (PARTITION BY driver_id ORDER BY started, ride_id) AS shift FROM rides)
SELECT driver_id, min(started) AS shift_start, max(ended) AS shift_end, count(*) AS rides,
       sum(greatest(epoch_us(ended) - epoch_us(greatest(started, earlier)), 0)) / 1e6 AS busy_seconds,
       CAST(sum(total_fare) AS DECIMAL(18, 2)) AS takings
FROM numbered GROUP BY driver_id, shift
"""


def free_stands(rides: DataFrame) -> DataFrame:
    """Where taxis stand free: (owner, since, until, before, lon, lat) for each end of a finished ride.

    ``rides`` has ride_id, taxi_id, started, ended, lon and lat of the end.  A taxi stands from
    a ride's end until ``until``, or up to ``before``, the earliest start of the rides that end later.
    """
    last = F.max_by(F.struct("lon", "lat"), "ride_id").alias("place")
    ends = rides.groupBy("taxi_id", "ended").agg(last, (-F.min(F.unix_micros("started"))).alias("started"))
    turned = running_max(stored(ends, "ride-ends"), "taxi_id", "ended", "ended", "started", "next", backwards=True)
    return turned.select(
        F.col("taxi_id").alias("owner"), F.col("ended").alias("since"), F.expr(f"ended + {FREE_FOR}").alias("until"),
        F.timestamp_micros(-F.col("next")).alias("before"), "place.*",
    )


def nearest_free_taxi(spark: SparkSession, root: str) -> DataFrame:
    """For every pickup at a known place, the nearest other taxi that stood free, and how far it was."""
    whole = stored(whole_rides(load(spark, root, "taxi_rides")), "whole-rides")
    finished = whole.where("end.at >= start.at").selectExpr("ride_id", "start.taxi_id", "start.at AS started", "end.at AS ended", "end.lon", "end.lat")
    known = in_box("lon", "lat", CITY_BOX)
    pickups = whole.where("start IS NOT NULL").selectExpr("ride_id AS point", "start.taxi_id AS owner", "start.at", "start.lon", "start.lat")
    near = nearest_standing(pickups.where(known), free_stands(finished).where(known), CITY_BOX, SPHERE_KM)
    return near.select(F.col("point").alias("ride_id"), F.col("owner").alias("taxi_id"), "km")


NEAREST_FREE_TAXI_SQL = """
WITH starts AS (SELECT DISTINCT ON (ride_id) ride_id, taxi_id, event_time AS started, start_lon AS lon, start_lat AS lat
                FROM taxi_rides WHERE is_start),
ends AS (SELECT DISTINCT ON (ride_id) ride_id, event_time AS ended, end_lon, end_lat FROM taxi_rides WHERE NOT is_start),
rides AS (SELECT ride_id, taxi_id, started, ended, end_lon, end_lat FROM starts JOIN ends USING (ride_id) WHERE ended >= started),
pickups AS (SELECT * FROM starts WHERE lon BETWEEN -74.05 AND -73.70 AND lat BETWEEN 40.50 AND 41.00),
latest AS (SELECT p.ride_id, p.taxi_id, p.started, p.lon, p.lat, r.taxi_id AS other,
                  arg_max(struct_pack(lon := r.end_lon, lat := r.end_lat), (r.ended, r.ride_id)) AS place
           FROM pickups p JOIN rides r
             ON r.taxi_id <> p.taxi_id AND r.ended <= p.started AND r.ended >= p.started - INTERVAL 1 HOUR
           GROUP BY ALL),
free AS (SELECT * FROM latest l WHERE place.lon BETWEEN -74.05 AND -73.70 AND place.lat BETWEEN 40.50 AND 41.00
           AND NOT EXISTS (SELECT 1 FROM rides r WHERE r.taxi_id = l.other AND r.started <= l.started AND l.started < r.ended)),
near AS (SELECT ride_id, other, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(place.lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(place.lat)) * pow(sin(radians(place.lon - lon) / 2), 2)))) AS km FROM free)
SELECT p.ride_id, arg_min(n.other, (n.km, n.other)) AS taxi_id, min(n.km) AS km
FROM pickups p LEFT JOIN near n USING (ride_id) GROUP BY p.ride_id
"""


def taxi_stand_sites(spark: SparkSession, root: str) -> DataFrame:
    """The places for taxi stands that lie closest to where rides begin."""
    starts = load(spark, root, "taxi_rides").where(F.col("is_start") & in_box("start_lon", "start_lat", CITY_BOX))
    pickups = starts.dropDuplicates(["ride_id"])
    placed = pickups.select((F.col("start_lon") * KM_PER_DEGREE[0]).alias("x"), (F.col("start_lat") * KM_PER_DEGREE[1]).alias("y"))
    found = sites(placed, STANDS)
    by_size = Window.orderBy(F.desc("points"), "x", "y")  # one row for each site
    return found.select(
        F.row_number().over(by_size).alias("site"),
        (F.col("x") / KM_PER_DEGREE[0]).alias("lon"),
        (F.col("y") / KM_PER_DEGREE[1]).alias("lat"),
        F.col("points").alias("pickups"),
    )
