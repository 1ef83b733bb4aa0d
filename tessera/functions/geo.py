"""Distances on the earth.

``haversine_km`` is a built-in expression on a sphere and is used to prune
candidates cheaply inside the JVM.  ``geodesic_km`` is the length of the
shortest path on the WGS-84 ellipsoid (Vincenty's inverse method, and a search
for the azimuth between nearly antipodal points), computed in NumPy over Arrow
batches because Spark has no ellipsoidal distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
#: Mean earth radius in km used by the spherical estimate.
MEAN_RADIUS_KM = 6371.0088
#: Bounds of (ellipsoidal / spherical) length for any pair of points; the
#: spherical estimate with the mean radius is never off by more than this.
SPHERE_RATIO_LOW = 0.9940
SPHERE_RATIO_HIGH = 1.0070

#: Vincenty's method takes a few steps, or does not converge: then the azimuth is searched for.
_MAX_ITERATIONS = 20
_TOLERANCE = 1e-12
_BISECTIONS = 60


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = MEAN_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, by default of the mean earth radius, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _longitude_lag(sin_alpha, sigma, cos_2sm) -> np.ndarray:
    """How far the longitude on the ellipsoid falls behind that on the auxiliary sphere."""
    csa = 1 - sin_alpha**2
    c = WGS84_F / 16 * csa * (4 + WGS84_F * (4 - 3 * csa))
    return (1 - c) * WGS84_F * sin_alpha * (sigma + c * np.sin(sigma) * (cos_2sm + c * np.cos(sigma) * (-1 + 2 * cos_2sm**2)))


def _arc_by_azimuth(u1, u2, big_l) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sigma, cos^2 alpha, cos 2 sigma_m) of the shortest path, by bisection of its first azimuth.

    With the first point the farther one from the equator, on the southern side,
    the longitude reached grows with the azimuth from 0 to pi, so the search
    always ends at the one path that meets ``big_l`` (0 to pi).
    """
    swap = np.abs(u1) < np.abs(u2)
    u1, u2 = np.where(swap, u2, u1), np.where(swap, u1, u2)
    u2 = np.where(u1 > 0, -u2, u2)
    u1 = np.minimum(-np.abs(u1), -1e-200)  # a start on the equator counts as south of it
    low, high = np.zeros_like(big_l), np.full_like(big_l, np.pi)
    for _ in range(_BISECTIONS):
        azimuth = (low + high) / 2
        sin_alpha = np.sin(azimuth) * np.cos(u1)
        north1 = np.cos(azimuth) * np.cos(u1)
        north2 = np.sqrt(np.maximum(north1**2 + (np.sin(u1) - np.sin(u2)) * (np.sin(u1) + np.sin(u2)), 0))
        sigma1, sigma2 = np.arctan2(np.sin(u1), north1), np.arctan2(np.sin(u2), north2)
        turned = np.arctan2(sin_alpha * np.sin(u2), north2) - np.arctan2(sin_alpha * np.sin(u1), north1)
        sigma, cos_2sm = sigma2 - sigma1, np.cos(sigma1 + sigma2)
        short = turned - _longitude_lag(sin_alpha, sigma, cos_2sm) < big_l
        low, high = np.where(short, azimuth, low), np.where(short, high, azimuth)
    return sigma, 1 - sin_alpha**2, cos_2sm


def ellipsoid_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Vectorised inverse geodesic on WGS-84, in km.  Rows with a NaN input give NaN."""
    phi1, phi2 = np.radians(np.asarray(lat1, float)), np.radians(np.asarray(lat2, float))
    turn = np.asarray(lon2, float) - np.asarray(lon1, float)
    big_l = np.radians(np.abs((turn + 180) % 360 - 180))
    u1 = np.arctan((1 - WGS84_F) * np.tan(phi1))
    u2 = np.arctan((1 - WGS84_F) * np.tan(phi2))
    sin_u1, cos_u1, sin_u2, cos_u2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    n = big_l.shape[0]
    lam = big_l.copy()
    sin_sigma = np.zeros(n)
    cos_sigma = np.ones(n)
    sigma = np.zeros(n)
    cos_sq_alpha = np.ones(n)
    cos_2sm = np.zeros(n)
    active = ~np.isnan(lam) & ~np.isnan(sin_u1) & ~np.isnan(sin_u2)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(_MAX_ITERATIONS):
            if not active.any():
                break
            idx = np.nonzero(active)[0]
            sl, cl = np.sin(lam[idx]), np.cos(lam[idx])
            ss = np.sqrt(
                (cos_u2[idx] * sl) ** 2
                + (cos_u1[idx] * sin_u2[idx] - sin_u1[idx] * cos_u2[idx] * cl) ** 2
            )
            cs = sin_u1[idx] * sin_u2[idx] + cos_u1[idx] * cos_u2[idx] * cl
            sg = np.arctan2(ss, cs)
            coincident = (ss == 0) & (cs > 0)
            sin_alpha = np.where(ss == 0, 0.0, cos_u1[idx] * cos_u2[idx] * sl / np.where(ss == 0, 1.0, ss))
            csa = 1 - sin_alpha**2
            c2 = np.where(csa == 0, 0.0, cs - 2 * sin_u1[idx] * sin_u2[idx] / np.where(csa == 0, 1.0, csa))
            new_lam = big_l[idx] + _longitude_lag(sin_alpha, sg, c2)
            sin_sigma[idx], cos_sigma[idx], sigma[idx] = ss, cs, sg
            cos_sq_alpha[idx], cos_2sm[idx] = csa, c2
            done = ((np.abs(new_lam - lam[idx]) < _TOLERANCE) & (new_lam < np.pi)) | coincident
            lam[idx] = new_lam
            active[idx[done]] = False

        if active.any():
            found = _arc_by_azimuth(np.arctan2(sin_u1, cos_u1)[active], np.arctan2(sin_u2, cos_u2)[active], big_l[active])
            sigma[active], cos_sq_alpha[active], cos_2sm[active] = found
            sin_sigma[active], cos_sigma[active] = np.sin(found[0]), np.cos(found[0])

        u_sq = cos_sq_alpha * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_sigma * (
            cos_2sm
            + big_b / 4 * (
                cos_sigma * (-1 + 2 * cos_2sm**2)
                - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)
            )
        )
        km = WGS84_B * big_a * (sigma - d_sigma) / 1000.0
    return np.where(np.isnan(phi1) | np.isnan(phi2) | np.isnan(big_l), np.nan, km)


@pandas_udf(T.DoubleType())
def geodesic_km(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """WGS-84 geodesic distance in km; null when any coordinate is null."""
    km = ellipsoid_km(lat1.to_numpy(float), lon1.to_numpy(float), lat2.to_numpy(float), lon2.to_numpy(float))
    out = pd.Series(km)
    return out.where(~np.isnan(km), None)
