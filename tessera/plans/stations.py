"""Station geography: validated coordinates and ellipsoidal distances.

The station table is fixed-size (a dock list, not an event log), which is
what makes an all-pairs report possible at all: the output has
``n(n-1)/2`` rows by definition.  Pairs are produced by a non-equi join
``a.station_id < b.station_id``; Spark broadcasts the small table, so nothing
else moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import valid_coordinates
from tessera.functions.geo import SPHERE_RATIO_HIGH, SPHERE_RATIO_LOW, ellipsoid_km, geodesic_km, haversine_km
from tessera.operators import relational as rel
from tessera.operators.userfn import map_rows
from tessera.tables import load, stored


def located_stations(spark: SparkSession, root: str) -> DataFrame:
    """``(station_id, lat, lon)`` with coordinates validated (null when invalid)."""
    s = load(spark, root, "stations")
    lat, lon = valid_coordinates("lat", "lon")
    return s.select("station_id", lat.alias("lat"), lon.alias("lon"))


def station_pairs(stations: DataFrame) -> DataFrame:
    """Every unordered pair ``a < b`` of stations, coordinates attached.

    The station file is usually one small split, so one side is spread over all
    cores: each then pairs its share (and runs the geodesic on it).
    """
    a, b = (stations.select(*(F.col(c).alias(f"{c.removesuffix('_id')}_{side}") for c in ("station_id", "lat", "lon"))) for side in "ab")
    spread = stations.sparkSession.sparkContext.defaultParallelism
    return a.repartition(spread, "station_a").join(b, F.col("station_a") < F.col("station_b"))


def station_pair_distances(spark: SparkSession, root: str) -> DataFrame:
    """Geodesic km for every pair; null when either side has invalid coordinates."""
    pairs = station_pairs(located_stations(spark, root))
    return pairs.select(
        "station_a", "station_b", geodesic_km("lat_a", "lon_a", "lat_b", "lon_b").alias("km")
    )


def farthest_station_pair(spark: SparkSession, root: str) -> DataFrame:
    """The pair of valid stations farthest apart on the ellipsoid.

    The spherical distance (built-in, JVM) bounds the ellipsoidal one within
    a known ratio.  The station farthest from any one, and the one farthest from
    that, give a distance that the winners must come near to; only such pairs
    reach the Python geodesic, and all pairs are gone through once.
    Ties (relative difference under 1e-9) go to the smallest ids.
    """
    stations = located_stations(spark, root).where(F.col("lat").isNotNull())
    start = stations.first()
    for _ in range(2 if start else 0):
        away = haversine_km(F.lit(start.lat), F.lit(start.lon), F.col("lat"), F.col("lon"))
        start = stations.withColumn("away", away).orderBy(F.desc("away")).first()
    least = start.away * (SPHERE_RATIO_LOW / SPHERE_RATIO_HIGH) if start else 0.0
    far = station_pairs(stations).where(haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) >= least)
    candidates = stored(far.select("station_a", "station_b", geodesic_km("lat_a", "lon_a", "lat_b", "lon_b").alias("km")), "far-pairs")
    near_best = candidates.where(F.col("km") >= candidates.agg(F.max("km")).scalar() * (1 - 1e-9))
    return rel.top_k(near_best, [F.asc("station_a"), F.asc("station_b")], 1).select("station_a", "station_b", "km")


# --- a caller's scalar function over every row -------------------------------------

#: Reference point of the sample scalar function (lat, lon).
DOWNTOWN = (37.7793, -122.4193)


def km_to_downtown(lat: pd.Series, lon: pd.Series) -> pd.Series:
    """A sample scalar function: geodesic km from each station to a fixed point."""
    lat_arr = lat.to_numpy(dtype=float, na_value=np.nan)
    lon_arr = lon.to_numpy(dtype=float, na_value=np.nan)
    km = ellipsoid_km(lat_arr, lon_arr, np.full(len(lat_arr), DOWNTOWN[0]), np.full(len(lat_arr), DOWNTOWN[1]))
    return pd.Series(km).where(~np.isnan(km), None)


def user_map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Adds ``km_to_downtown`` to every station row through a caller's function."""
    return map_rows(located_stations(spark, root), km_to_downtown, ["lat", "lon"], "double", "km_to_downtown")
