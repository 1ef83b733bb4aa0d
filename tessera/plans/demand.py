"""How many bikes riders will take from each station in the coming weeks."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import load, stored

#: Days to forecast, and the latest days whose mean stands for the present level.
AHEAD, RECENT = 28, 56
#: Plain forecasts that are blended.
PARTS = ("by_weekday", "recent", "shaped")


def daily_departures(trips: DataFrame) -> DataFrame:
    """(station_id, day, trips); repeated rows are copies, trips without a start station are left out."""
    once = trips.select("trip_id", "start_station_id", "start_date").dropDuplicates(["trip_id"]).where("start_station_id IS NOT NULL")
    return once.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_date").alias("day")).agg(F.count("*").alias("trips"))


def plain_forecasts(daily: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """Three forecasts for each station and the ``AHEAD`` days from ``until`` on, from the days before.

    ``by_weekday`` is the station's mean on that weekday, ``recent`` its mean
    over the latest days, and ``shaped`` the latter times what the weekday adds or
    takes away at all stations together.  Days without trips count as 0.
    """
    past = daily.where(F.col("day") < F.lit(until)).withColumn("weekday", F.weekday("day"))
    span = (until - first).days
    weekdays = [len(range((d - first.weekday()) % 7, span, 7)) for d in range(7)]
    recent = min(RECENT, span)
    sums = [F.sum(F.when(F.col("weekday") == d, F.col("trips")).otherwise(0)).alias(f"d{d}") for d in range(7)]
    totals = past.agg(*sums).first()
    means = [(total or 0) / max(n, 1) for total, n in zip(totals, weekdays)]
    level = sum(totals) / span if totals[0] is not None else 1
    lately = F.sum(F.when(F.col("day") >= F.lit(until - dt.timedelta(recent)), F.col("trips")).otherwise(0)) / recent
    stations = past.groupBy("station_id").agg(*sums, lately.alias("recent"))
    days = F.explode(F.sequence(F.lit(until), F.lit(until + dt.timedelta(AHEAD - 1)))).alias("day")
    mean = F.array(*((F.col(f"d{d}") / max(n, 1)).alias("m") for d, n in enumerate(weekdays)))
    shape = F.array(*(F.lit(m / level) for m in means))
    return stations.select("station_id", "recent", mean.alias("means"), days).select(
        "station_id", "day", F.get("means", F.weekday("day")).alias("by_weekday"), "recent",
        (F.col("recent") * F.get(shape, F.weekday("day"))).alias("shaped"),
    )


def blend(daily: DataFrame, first: dt.date, until: dt.date) -> tuple[float, ...]:
    """Shares of the plain forecasts that would have been best in the ``AHEAD`` days before ``until``.

    Squared errors of any blend follow from the sums of products of the parts
    and the true numbers, so the days are read once.
    """
    held = until - dt.timedelta(AHEAD)
    if (held - first).days < AHEAD:
        return (1 / len(PARTS),) * len(PARTS)
    tried = plain_forecasts(daily, first, held).join(daily, ["station_id", "day"], "left").fillna(0, ["trips"])
    names = [*PARTS, "trips"]
    sums = tried.agg(*(F.sum(F.col(a) * F.col(b)) for a in names for b in names)).first()
    products = np.array([s or 0 for s in sums], dtype=float).reshape(len(names), len(names))

    def error(shares: tuple[float, ...]) -> float:
        gap = np.array([*shares, -1.0])
        return gap @ products @ gap

    steps = range(11)
    return min(((a / 10, b / 10, (10 - a - b) / 10) for a, b in product(steps, steps) if a + b <= 10), key=error)


def station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected departures of each station on each of the last ``AHEAD`` days on record, from the days before."""
    trips = load(spark, root, "bike_trips")
    first, last = trips.agg(F.to_date(F.min("start_date")), F.to_date(F.max("start_date"))).first()
    if first is None:
        return spark.createDataFrame([], "station_id long, day date, forecast double")
    daily, until = stored(daily_departures(trips), "daily-departures"), last - dt.timedelta(AHEAD - 1)
    if until <= first:
        return spark.createDataFrame([], "station_id long, day date, forecast double")
    shares = blend(daily, first, until)
    mixed = sum(F.col(part) * share for part, share in zip(PARTS, shares))
    return plain_forecasts(daily, first, until).select("station_id", "day", mixed.alias("forecast"))
