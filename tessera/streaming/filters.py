"""Stateless stream filters over ride events.

They are plain column predicates, so the same function serves a streaming
DataFrame and a batch one, and the filter is pushed into the file scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import in_box

#: The city area as (min_lon, max_lon, min_lat, max_lat), bounds included.
CITY_BOX = (-74.05, -73.70, 40.50, 41.00)


def both_ends_in(box: tuple[float, float, float, float] = CITY_BOX) -> Column:
    """True when a ride's start and end points both lie in ``box``."""
    return in_box("start_lon", "start_lat", box) & in_box("end_lon", "end_lat", box)


def ride_geofence(rides: DataFrame, box: tuple[float, float, float, float] = CITY_BOX) -> DataFrame:
    """Ride events (start and end alike) whose both points lie in ``box``."""
    return rides.where(both_ends_in(box))


def ride_starts(rides: DataFrame, drop_every: int | None = 1000) -> DataFrame:
    """Ride start events, leaving out rides whose id is a multiple of ``drop_every``."""
    keep = F.col("is_start")
    if drop_every:
        keep = keep & (F.pmod(F.col("ride_id"), F.lit(drop_every)) != 0)
    return rides.where(keep)
