"""Station distances against a pair-by-pair computation."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from tessera.functions.geo import ellipsoid_km
from tessera.plans import stations


def _valid(text):
    try:
        return float(str(text).strip()) if text is not None else None
    except ValueError:
        return None


def brute_pairs(path: str) -> dict[tuple[int, int], float | None]:
    s = pd.read_parquet(path)
    pts = {}
    for r in s.itertuples():
        lat, lon = _valid(r.lat), _valid(r.lon)
        ok = lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
        pts[int(r.station_id)] = (lat, lon) if ok else None
    ids = sorted(pts)
    out = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if pts[a] is None or pts[b] is None:
                out[(a, b)] = None
            else:
                km = ellipsoid_km(np.array([pts[a][0]]), np.array([pts[a][1]]), np.array([pts[b][0]]), np.array([pts[b][1]]))
                out[(a, b)] = float(km[0])
    return out


def test_pair_distances_match_pair_by_pair(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        want = brute_pairs(os.path.join(root, "stations.parquet"))
        got = {(r.station_a, r.station_b): r.km for r in stations.station_pair_distances(spark, root).collect()}
        assert set(got) == set(want)
        for k, v in want.items():
            if v is None:
                assert got[k] is None
            else:
                assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_farthest_pair_is_the_maximum(spark, sf001):
    want = brute_pairs(os.path.join(sf001, "stations.parquet"))
    best = max(v for v in want.values() if v is not None)
    top = min(k for k, v in want.items() if v is not None and v >= best * (1 - 1e-9))
    got = stations.farthest_station_pair(spark, sf001).collect()
    assert len(got) == 1 and (got[0].station_a, got[0].station_b) == top
    assert math.isclose(got[0].km, best, rel_tol=1e-9)
