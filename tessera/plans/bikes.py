"""Bike-share reports over ``bike_trips`` and ``stations``.

Durations arrive as dirty text; every report parses them the same way
(:func:`tessera.functions.parse_duration`: trimmed, read as a decimal,
truncated toward zero, null when malformed).  Each function takes
``(spark, root)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over tables registered under their
names, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_duration
from tessera.operators import relational as rel
from tessera.operators import setops
from tessera.operators.joins import null_safe_semi
from tessera.operators.ordering import range_bucket, range_sorted, with_sequence
from tessera.tables import load

#: Parsed duration in SQL, the same rule as ``parse_duration``.
PARSED_DURATION_SQL = "TRY_CAST(trunc(TRY_CAST(trim(duration) AS DECIMAL(38,18))) AS INTEGER)"

ROUTE = ["start_station_id", "end_station_id"]


def trips_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "bike_trips")


def stations_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "stations")


# --- most ridden bike and what follows from it -----------------------------


def most_ridden(trips: DataFrame) -> DataFrame:
    """The bike with the greatest total of parsed durations.

    Rows with null duration text are left out; a null bike id is a group;
    a group without any parsed duration has a null total and ranks last;
    ties go to the smallest id, null after every id.
    """
    totals = trips.where(F.col("duration").isNotNull()).groupBy("bike_id").agg(
        F.sum(parse_duration()).cast("bigint").alias("duration")
    )
    return rel.top_k(totals, [F.desc_nulls_last("duration"), F.asc_nulls_last("bike_id")], 1)


def most_ridden_bike(spark: SparkSession, root: str) -> DataFrame:
    return most_ridden(trips_table(spark, root))


MOST_RIDDEN_BIKE_SQL = f"""
SELECT bike_id, duration FROM (
  SELECT bike_id, CAST(SUM({PARSED_DURATION_SQL}) AS BIGINT) AS duration
  FROM bike_trips WHERE duration IS NOT NULL GROUP BY bike_id)
ORDER BY duration DESC NULLS LAST, bike_id ASC NULLS LAST LIMIT 1
"""


def longest_trip_bike(spark: SparkSession, root: str) -> DataFrame:
    """The bike that made the single longest trip, and that trip's duration."""
    trips = trips_table(spark, root).select("bike_id", parse_duration().alias("duration"))
    return rel.top_k(
        trips.where(F.col("duration").isNotNull()),
        [F.desc("duration"), F.asc_nulls_last("bike_id")],
        1,
    )


LONGEST_TRIP_BIKE_SQL = f"""
SELECT bike_id, duration FROM (
  SELECT bike_id, {PARSED_DURATION_SQL} AS duration FROM bike_trips)
WHERE duration IS NOT NULL
ORDER BY duration DESC, bike_id ASC NULLS LAST LIMIT 1
"""


def top_bike_longest_trip(spark: SparkSession, root: str) -> DataFrame:
    """The longest trip of the most ridden bike, with its stations.

    The winner (one row) is matched null-safely, since the null group can win.
    """
    trips = trips_table(spark, root)
    winner = most_ridden(trips).select("bike_id")
    own = null_safe_semi(trips, winner, "bike_id").select(
        "trip_id", "bike_id", "start_station_id", "end_station_id", parse_duration().alias("duration")
    )
    return rel.top_k(own, [F.desc_nulls_last("duration"), F.asc("trip_id")], 1)


TOP_BIKE_LONGEST_TRIP_SQL = f"""
WITH winner AS ({MOST_RIDDEN_BIKE_SQL})
SELECT trip_id, t.bike_id, start_station_id, end_station_id,
       {PARSED_DURATION_SQL.replace("duration", "t.duration")} AS duration
FROM bike_trips t JOIN winner w ON t.bike_id IS NOT DISTINCT FROM w.bike_id
ORDER BY duration DESC NULLS LAST, trip_id ASC LIMIT 1
"""


def bike_route(spark: SparkSession, root: str) -> DataFrame:
    """The most ridden bike's trips in time order, numbered from 1.

    Repeated rows count once.  Numbering is distributed (range partition,
    per-task positions, prefix offsets), because one bike may hold a large
    share of all trips.
    """
    trips = trips_table(spark, root)
    winner = most_ridden(trips).select("bike_id")
    own = (
        null_safe_semi(trips, winner, "bike_id")
        .select("trip_id", "start_station_id", "end_station_id", "start_date")
        .dropDuplicates(["trip_id"])
    )
    numbered = with_sequence(own, [F.col("start_date"), F.col("trip_id")], name="step")
    return numbered.select(
        F.col("step").cast("int"), "trip_id", "start_station_id", "end_station_id", "start_date"
    )


BIKE_ROUTE_SQL = f"""
WITH winner AS ({MOST_RIDDEN_BIKE_SQL}),
own AS (SELECT DISTINCT trip_id, start_station_id, end_station_id, start_date
        FROM bike_trips t JOIN winner w ON t.bike_id IS NOT DISTINCT FROM w.bike_id)
SELECT CAST(row_number() OVER (ORDER BY start_date, trip_id) AS INTEGER) AS step,
       trip_id, start_station_id, end_station_id, start_date FROM own
"""


# --- fleet and riders ---------------------------------------------------------


def bike_fleet_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bikes over trips with duration text; a null id counts as one bike."""
    trips = trips_table(spark, root).where(F.col("duration").isNotNull())
    return rel.count_distinct_keys(trips, "bike_id", "bikes")


BIKE_FLEET_SIZE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS bikes FROM (
  SELECT DISTINCT bike_id FROM bike_trips WHERE duration IS NOT NULL)
"""


def approx_bike_fleet_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null bike ids.

    The sketch is merged from per-task partials, so the estimate does not
    depend on row order and the state is a few kilobytes at any scale.
    """
    return trips_table(spark, root).agg(
        F.approx_count_distinct("bike_id", rsd).cast("bigint").alias("bikes")
    )


def heavy_user_zip_codes(spark: SparkSession, root: str, min_seconds: int = 10800) -> DataFrame:
    """Zip codes (exact text, null included) riding at least ``min_seconds`` in total."""
    trips = trips_table(spark, root)
    return rel.having_threshold(
        trips, ["zip_code"], F.sum(parse_duration()).cast("bigint"), "total_duration", min_seconds
    )


HEAVY_USER_ZIP_CODES_SQL = f"""
SELECT zip_code, CAST(SUM({PARSED_DURATION_SQL}) AS BIGINT) AS total_duration
FROM bike_trips GROUP BY zip_code HAVING SUM({PARSED_DURATION_SQL}) >= 10800
"""


def global_max_duration(spark: SparkSession, root: str) -> DataFrame:
    return rel.global_max(trips_table(spark, root), parse_duration(), "max_duration")


GLOBAL_MAX_DURATION_SQL = f"SELECT MAX({PARSED_DURATION_SQL}) AS max_duration FROM bike_trips"


def global_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    return rel.global_mean(trips_table(spark, root), parse_duration(), "mean_duration")


GLOBAL_MEAN_DURATION_SQL = (
    f"SELECT CAST(COALESCE(AVG({PARSED_DURATION_SQL}), 0.0) AS DOUBLE) AS mean_duration FROM bike_trips"
)


def approx_trip_duration_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of parsed duration.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the rows.
    """
    probs = [0.5, 0.9, 0.99]
    trips = trips_table(spark, root)
    q = trips.agg(F.percentile_approx(parse_duration(), probs, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("d")))
    ).select(F.col("col.p").cast("double").alias("p"), F.col("col.d").cast("int").alias("duration"))


# --- grouping by bike and route -------------------------------------------------


def bike_trip_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per bike (null is a group), the ascending trip ids, one per row."""
    return rel.group_values(trips_table(spark, root), "bike_id", "trip_id", "trip_ids")


BIKE_TRIP_LISTS_SQL = """
SELECT bike_id, list_sort(list(trip_id)) AS trip_ids FROM bike_trips GROUP BY bike_id
"""


def route_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    trips = trips_table(spark, root)
    d = parse_duration()
    return trips.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(d).cast("bigint").alias("total_duration"),
        F.max(d).alias("max_duration"),
    )


ROUTE_DURATION_STATS_SQL = f"""
SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(SUM({PARSED_DURATION_SQL}) AS BIGINT) AS total_duration,
       MAX({PARSED_DURATION_SQL}) AS max_duration
FROM bike_trips GROUP BY start_station_id, end_station_id
"""

#: Station ids kept by the value-level projection example.
ROUTE_VALUE_SET = [1, 2, 3, 5, 8, 13, 21]


def route_values_in_set(spark: SparkSession, root: str) -> DataFrame:
    return rel.keep_values_in_set(trips_table(spark, root), ROUTE, ROUTE_VALUE_SET, "ids")


ROUTE_VALUES_IN_SET_SQL = """
SELECT DISTINCT list_filter([start_station_id, end_station_id],
                            lambda x: coalesce(x IN (1, 2, 3, 5, 8, 13, 21), false)) AS ids
FROM bike_trips
"""


def routes_of_year(trips: DataFrame, year: int) -> DataFrame:
    """The bag of routes ridden in one calendar year (UTC).

    The year is a half-open timestamp range, so the filter reaches the
    Parquet scan and skips row groups outside it.
    """
    lo = F.to_timestamp(F.lit(f"{year}-01-01 00:00:00"))
    hi = F.to_timestamp(F.lit(f"{year + 1}-01-01 00:00:00"))
    return trips.where((F.col("start_date") >= lo) & (F.col("start_date") < hi)).select(*ROUTE)


def _years(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    trips = trips_table(spark, root)
    return routes_of_year(trips, 2015), routes_of_year(trips, 2016)


def union_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    r, s = _years(spark, root)
    return setops.union_distinct(r, s, ROUTE)


def intersect_routes(spark: SparkSession, root: str) -> DataFrame:
    r, s = _years(spark, root)
    return setops.intersect_distinct(r, s, ROUTE)


def difference_routes(spark: SparkSession, root: str) -> DataFrame:
    r, s = _years(spark, root)
    return setops.difference_distinct(r, s, ROUTE)


def routes_seen_twice(spark: SparkSession, root: str) -> DataFrame:
    r, s = _years(spark, root)
    return setops.rows_seen_n_times(r.unionByName(s), ROUTE, 2)


def routes_once_only_2015(spark: SparkSession, root: str) -> DataFrame:
    r, s = _years(spark, root)
    return setops.rows_once_only_left(r, s, ROUTE)


_R = "(SELECT start_station_id, end_station_id FROM bike_trips WHERE year(start_date) = 2015)"
_S = "(SELECT start_station_id, end_station_id FROM bike_trips WHERE year(start_date) = 2016)"
UNION_DISTINCT_ROUTES_SQL = f"SELECT * FROM {_R} UNION SELECT * FROM {_S}"
INTERSECT_ROUTES_SQL = f"SELECT * FROM {_R} INTERSECT SELECT * FROM {_S}"
DIFFERENCE_ROUTES_SQL = f"SELECT * FROM {_R} EXCEPT SELECT * FROM {_S}"
ROUTES_SEEN_TWICE_SQL = f"""
SELECT start_station_id, end_station_id FROM (SELECT * FROM {_R} UNION ALL SELECT * FROM {_S})
GROUP BY start_station_id, end_station_id HAVING count(*) = 2
"""
ROUTES_ONCE_ONLY_2015_SQL = f"""
SELECT start_station_id, end_station_id FROM (
  SELECT *, 1 AS l, 0 AS r FROM {_R} UNION ALL SELECT *, 0 AS l, 1 AS r FROM {_S})
GROUP BY start_station_id, end_station_id HAVING SUM(l) = 1 AND SUM(r) = 0
"""


# --- range-partitioned sort -----------------------------------------------------


def trip_duration_range_buckets(
    spark: SparkSession, root: str, lo: float = 0, hi: float = 3600, n: int = 12
) -> DataFrame:
    """Durations in ``n`` equal-width buckets over (lo, hi], globally sorted."""
    trips = trips_table(spark, root).select("trip_id", parse_duration().alias("duration"))
    bucketed = trips.where(F.col("duration").isNotNull()).select(
        range_bucket(F.col("duration"), lo, hi, n).alias("bucket"), "trip_id", "duration"
    )
    return range_sorted(bucketed, ["bucket", "duration", "trip_id"])


TRIP_DURATION_RANGE_BUCKETS_SQL = f"""
SELECT CAST(least(greatest(ceil(d / 300.0) - 1, 0), 11) AS INTEGER) AS bucket, trip_id, d AS duration
FROM (SELECT trip_id, {PARSED_DURATION_SQL} AS d FROM bike_trips) WHERE d IS NOT NULL
ORDER BY bucket, duration, trip_id
"""


# --- stations -------------------------------------------------------------------


def station_departures_top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` stations where most distinct trips start, with name and city."""
    trips = trips_table(spark, root).where(F.col("start_station_id").isNotNull())
    per_station = (
        trips.select(F.col("start_station_id").alias("station_id"), "trip_id")
        .distinct()
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = rel.top_k(per_station, [F.desc("trips"), F.asc("station_id")], n)
    stations = stations_table(spark, root).select("station_id", "name", "city")
    ranked = top.join(stations, "station_id", "left")
    # At most n rows reach this window, so one task ranks them.
    w = Window.orderBy(F.desc("trips"), F.asc("station_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "station_id", "name", "city", "trips"
    )


STATION_DEPARTURES_TOP_N_SQL = """
WITH c AS (SELECT start_station_id AS station_id, count(DISTINCT trip_id) AS trips
           FROM bike_trips WHERE start_station_id IS NOT NULL GROUP BY start_station_id),
top AS (SELECT * FROM c ORDER BY trips DESC, station_id ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, top.station_id ASC) AS INTEGER) AS rank,
       top.station_id, s.name, s.city, CAST(trips AS BIGINT) AS trips
FROM top LEFT JOIN stations s ON s.station_id = top.station_id
"""


def trip_start_station_join(spark: SparkSession, root: str) -> DataFrame:
    """Trips with their start station's record (inner join on the id).

    The station table is small enough for Spark to broadcast, so the trips are
    never shuffled.
    """
    trips = trips_table(spark, root).select("trip_id", F.col("start_station_id").alias("station_id"), "start_date")
    stations = stations_table(spark, root).select("station_id", "name", "city", "lat", "lon")
    return trips.join(stations, "station_id").select(
        "trip_id", "station_id", "start_date", "name", "city", "lat", "lon"
    )


TRIP_START_STATION_JOIN_SQL = """
SELECT t.trip_id, s.station_id, t.start_date, s.name, s.city, s.lat, s.lon
FROM bike_trips t JOIN stations s ON t.start_station_id = s.station_id
"""
