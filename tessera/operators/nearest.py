"""For every point, the nearest of the things that stand around at its moment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km
from tessera.tables import stored

#: How far the first search looks, in km; each further search looks this many times as far.
FIRST_REACH_KM, FARTHER = 0.125, 2
#: Length of the time slots in which points and things meet, in seconds.
SLOT_SECONDS = 3600
_KM_PER_DEGREE = 111.0  # a little less than on the sphere, so that a cell is never narrower than it says


def nearest_standing(
    points: DataFrame, stands: DataFrame, box: tuple[float, float, float, float], radius_km: float
) -> DataFrame:
    """(point, owner, km): the nearest stand of another owner that lasts at the point's moment.

    ``points`` has ``point``, ``owner``, ``at``, ``lon``, ``lat``; ``stands`` has
    ``owner``, ``since`` and ``until`` (included), ``before`` (excluded, null: no
    bound), ``lon``, ``lat``.  All lie in ``box`` (least and greatest longitude,
    then latitude).  Ties go to the smallest owner; without any stand both are null.

    Points and stands meet by time slot and cell.  The cells are twice as wide as
    a search looks far, so a point's surroundings lie in four of them, and only
    stands within that distance are compared: the nearest of these is final.
    The other points search again farther away, until one cell holds the whole
    box.  Few points get that far, and only where stands are thin, so the pairs
    stay in proportion to the points.
    """
    ends = F.least(F.col("until") + F.expr("INTERVAL 1 MICROSECOND"), "before").alias("ends")
    standing = stands.select(F.col("owner").alias("s_owner"), "since", ends, F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    standing, left = stored(standing.where("since < ends"), "stands"), stored(points, "points")
    width = (box[1] - box[0]) * _KM_PER_DEGREE
    height = (box[3] - box[2]) * _KM_PER_DEGREE
    squeeze = math.cos(math.radians(max(abs(box[2]), abs(box[3]))))

    def slot(at: str) -> Column:
        return F.floor(F.unix_seconds(F.col(at)) / SLOT_SECONDS)

    def cell(lon: str, lat: str, side: float, shift: float = 0.0) -> tuple[Column, Column]:
        return (
            F.floor(((F.col(lon) - box[0]) * _KM_PER_DEGREE * squeeze - shift) / side),
            F.floor(((F.col(lat) - box[2]) * _KM_PER_DEGREE - shift) / side),
        )

    held = standing.withColumn("slot", F.explode(F.sequence(slot("since"), slot("ends"))))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"), radius_km)
    lasts = F.expr("since <= at AND at < ends AND owner != s_owner")
    looking = left.withColumn("slot", slot("at"))
    reach, found = FIRST_REACH_KM, []
    while 2 * reach <= max(width, height):
        x, y = cell("lon", "lat", 2 * reach, shift=reach)
        around = F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y")) for i in (0, 1) for j in (0, 1)))
        s_x, s_y = cell("s_lon", "s_lat", 2 * reach)
        pairs = looking.select("*", F.inline(around)).join(held.withColumns({"x": s_x, "y": s_y}), ["slot", "x", "y"])
        found.append(stored(_nearest(pairs.where(lasts & (km <= reach)), km), "nearest"))
        left = stored(left.join(found[-1], "point", "left_anti"), "points")
        looking = left.withColumn("slot", slot("at"))
        reach *= FARTHER
    rest = _nearest(looking.join(held, "slot").where(lasts), km)
    out = stored(left.select("point").join(rest, "point", "left"), "nearest")
    for part in found:
        out = out.unionByName(part)
    return out


def _nearest(pairs: DataFrame, km: Column) -> DataFrame:
    """(point, owner, km) of the nearest stand in each point's ``pairs``."""
    best = pairs.groupBy("point").agg(F.min(F.struct(km.alias("km"), F.col("s_owner").alias("owner"))).alias("best"))
    return best.select("point", "best.owner", "best.km")
