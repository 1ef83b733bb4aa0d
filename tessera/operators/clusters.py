"""A given number of sites on a plane, as close as possible to all points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.tables import stored

#: Searches begun from different sites, of which the best is kept.
TRIES = 48
#: Points are first gathered in square cells, with sides of this many km or so much smaller that this many cells are in use.
CELL_KM, LEAST_CELLS = 0.2, 2_000
#: Sites rest when none is farther than this many km from the mean of its points.
REST_KM = 0.005


def _gaps(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each place to each centre."""
    middle = centres.mean(axis=0)  # small numbers lose less to rounding
    places, centres = places - middle, centres - middle
    return np.maximum((places**2).sum(axis=1)[:, None] - 2 * places @ centres.T + (centres**2).sum(axis=1), 0)


def settled(places: np.ndarray, weights: np.ndarray, count: int, seed: int) -> tuple[np.ndarray, float]:
    """Centres for weighted places, and the weighted sum of squared distances to them.

    Each next centre is drawn by its distance to those before, the best of a
    few draws; then centres move to the mean of their places until they rest.
    """
    draw = np.random.default_rng(seed)
    centres = places[[draw.choice(len(places), p=weights / weights.sum())]]
    near = _gaps(places, centres)[:, 0]
    while len(centres) < count and (weights * near).any():
        odds = weights * near
        options = places[draw.choice(len(places), 6, p=odds / odds.sum())]
        left = np.minimum(near[:, None], _gaps(places, options))
        best = (weights[:, None] * left).sum(axis=0).argmin()
        centres, near = np.vstack([centres, options[best]]), left[:, best]
    for _ in range(300):
        owner = _gaps(places, centres).argmin(axis=1)
        held = np.bincount(owner, weights, len(centres))
        sums = np.stack([np.bincount(owner, weights * axis, len(centres)) for axis in places.T], axis=1)
        moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        rest, centres = np.abs(moved - centres).max() < 1e-4, moved
        if rest:
            break
    return centres, float((weights * _gaps(places, centres).min(axis=1)).sum())


def _cells(points: DataFrame) -> DataFrame:
    """(x, y, n): mean position and number of the points in each cell."""
    distinct, side = points.distinct().count(), CELL_KM
    while True:
        by = [F.floor(F.col(c) / side).alias(f"_{c}") for c in ("x", "y")]
        cells = stored(points.groupBy(*by).agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")), "cells")
        if cells.count() >= min(distinct, LEAST_CELLS):
            return cells.select("x", "y", "n")
        side /= 4


def _nearest(centres: np.ndarray) -> Column:
    """Number of the centre nearest to the point (x, y), ties to the first."""
    gaps = [F.struct(((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("gap"), F.lit(i).alias("i")) for i, (x, y) in enumerate(centres.tolist())]
    return F.array_min(F.array(*gaps))["i"]


def sites(points: DataFrame, count: int) -> DataFrame:
    """(x, y, points) of ``count`` sites for ``points`` (x, y in km); fewer if fewer points differ.

    The sum of squared distances from points to their nearest site is near the
    least possible.  The search runs on cells, whose number depends on the area and
    not on the points; its tries are tasks of their own.  The sites found
    then move to the mean of all their points until they rest.
    """
    points = stored(points, "points")
    cells = _cells(points)

    def search(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(["x", "y"])
        centres, cost = settled(held[["x", "y"]].to_numpy(), held["n"].to_numpy(float), count, int(held["try"].iloc[0]))
        return pd.DataFrame({"cost": [cost], "centres": [centres.tolist()]})

    tries = cells.withColumn("try", F.explode(F.sequence(F.lit(1), F.lit(TRIES)))).groupBy("try")
    best = tries.applyInPandas(search, "cost double, centres array<array<double>>").orderBy("cost").first()
    centres = np.array(best.centres if best else []).reshape(-1, 2)
    while len(centres):
        owned = points.groupBy(_nearest(centres).alias("i")).agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n"))
        rows = owned.orderBy("i").collect()  # one row for each site
        at, means = centres[[r.i for r in rows]], np.array([(r.x, r.y) for r in rows])
        if len(rows) == len(centres) and np.abs(at - means).max() < REST_KM:
            break
        centres = means
    found = [(*c, r.n) for c, r in zip(centres.tolist(), rows)] if len(centres) else []
    return points.sparkSession.createDataFrame(found, "x double, y double, points long")
