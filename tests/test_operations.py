"""Shifts, free taxis, stand sites, question routing and demand against brute force on invented rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tessera.operators.clusters import settled, sites
from tessera.operators.nearest import nearest_standing
from tessera.operators.timelines import running_max
from tessera.plans import demand
from tessera.plans.routing import best_for_tags, within_reach
from tessera.session import checkpoint_root

DAY = dt.datetime(2020, 3, 1)


def test_running_max_over_spans(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2]), DAY + dt.timedelta(hours=rng.randrange(200)), i, rng.choice([None, rng.randrange(99)])) for i in range(600)]
    df = spark.createDataFrame(rows, "key long, at timestamp, tie long, v long")
    for own in (False, True):
        for backwards in (False, True):
            want = {}
            for key in (1, 2):
                line = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3], reverse=backwards)
                for i, row in enumerate(line):
                    want[row[2]] = max((r[3] for r in line[: i + own] if r[3] is not None), default=None)
            got = running_max(df, "key", "at", "tie", "v", "most", own=own, backwards=backwards)
            assert {r.tie: r.most for r in got.collect()} == want


def _km(a, b):
    """Great-circle distance of two (lon, lat) on a sphere of 6371 km."""
    x, y, u, v = map(math.radians, (*a, *b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_standing_with_thick_and_thin_places(spark):
    rng = random.Random(5)
    box = (10.0, 10.5, 50.0, 50.4)

    def place():  # most lie close together
        return (10.2 + rng.random() / 500, 50.2 + rng.random() / 500) if rng.random() < 0.7 else (10 + rng.random() / 2, 50 + rng.random() * 0.4)

    points, stands = [], []
    for i in range(300):
        points.append((i, rng.randrange(40), DAY + dt.timedelta(seconds=rng.randrange(20_000)), *place()))
        since = DAY + dt.timedelta(seconds=rng.randrange(15_000))
        before = rng.choice([None, since, since + dt.timedelta(seconds=rng.randrange(3000))])
        stands.append((rng.randrange(40), since, since + dt.timedelta(seconds=1800), before, *place()))
    stands.append((77, *stands[0][1:]))  # a tie
    want = {}
    for point, owner, at, *here in points:
        near = [(round(_km(here, s[4:]), 9), s[0]) for s in stands if s[0] != owner and s[1] <= at <= s[2] and (s[3] is None or at < s[3])]
        want[point] = min(near, default=(None, None))
    got = nearest_standing(
        spark.createDataFrame(points, "point long, owner long, at timestamp, lon double, lat double"),
        spark.createDataFrame(stands, "owner long, since timestamp, until timestamp, before timestamp, lon double, lat double"),
        box,
        6371.0,
    )
    found = {r.point: (None if r.km is None else round(r.km, 9), r.owner) for r in got.collect()}
    assert found == {p: (pytest.approx(km, abs=1e-8) if km is not None else None, owner) for p, (km, owner) in want.items()}


def test_nearest_standing_stores_every_stand_once(spark):
    hour = dt.timedelta(hours=1)
    stands = [(i, DAY, DAY + hour, None, 10.2, 50.2 + i / 1000) for i in range(40)]
    points = [(1, 0, DAY + hour, 10.2, 50.2), (2, 0, DAY + hour + dt.timedelta(microseconds=1), 10.2, 50.2)]
    before = set(glob.glob(f"{checkpoint_root(spark)}/stands-*"))
    got = nearest_standing(
        spark.createDataFrame(points, "point long, owner long, at timestamp, lon double, lat double"),
        spark.createDataFrame(stands, "owner long, since timestamp, until timestamp, before timestamp, lon double, lat double"),
        (10.0, 10.5, 50.0, 50.4),
        6371.0,
    )
    assert {r.point: r.owner for r in got.collect()} == {1: 1, 2: None}
    (kept,) = set(glob.glob(f"{checkpoint_root(spark)}/stands-*")) - before
    assert spark.read.parquet(kept).count() == 40


def test_sites_lie_in_the_middle_of_their_points(spark):
    rng = np.random.default_rng(6)
    towns = rng.random((8, 2)) * 50 + [-6000, 4000]
    points = towns[rng.integers(0, 8, 3000)] + rng.normal(0, 0.5, (3000, 2))
    found = sites(spark.createDataFrame(points.tolist(), "x double, y double"), 8).collect()
    at = np.array([(r.x, r.y) for r in found])
    gaps = ((points[:, None] - at) ** 2).sum(axis=2)
    owner = gaps.argmin(axis=1)
    assert [r.points for r in found] == np.bincount(owner).tolist()
    assert all(np.linalg.norm(points[owner == i].mean(axis=0) - at[i]) < 0.01 for i in range(8))
    assert gaps.min(axis=1).sum() <= 1.02 * min(settled(points, np.ones(3000), 8, 500 + i)[1] for i in range(20))


def test_few_different_points_are_their_own_sites(spark):
    rows = [(1.0, 1.0)] * 5 + [(1.00001, 1.0)] * 2 + [(9.0, 9.0)]
    found = sites(spark.createDataFrame(rows, "x double, y double"), 20).collect()
    assert sorted((round(r.x, 6), round(r.y, 6), r.points) for r in found) == [(1.0, 1.0, 5), (1.00001, 1.0, 2), (9.0, 9.0, 1)]
    assert sites(spark.createDataFrame([], "x double, y double"), 20).count() == 0


def test_best_for_tags_keeps_the_levels_of_all_tag_sets_off_the_driver(spark):
    skills = spark.createDataFrame([("a", 1, 3), ("a", 2, 9), ("b", 1, 8)], "tag string, user_id long, skill long")
    best = best_for_tags(spark.createDataFrame([(["a", "b"],), (["b"],)], "tags array<string>"), skills, 1)
    assert {tuple(r.tags): [tuple(u) for u in r.best] for r in best.collect()} == {("a", "b"): [(1, 1, 11)], ("b",): [(1, 1, 8)]}
    assert not re.search(r"BroadcastHashJoin \[tag#\d+, level#", best._jdf.queryExecution().toString())


def test_best_for_tags_finds_users_who_lead_no_tag(spark):
    rng = random.Random(7)
    skills = {(tag, user): int(rng.paretovariate(0.8)) for tag in "abcde" for user in range(200) if rng.random() < 0.5}
    skills |= {(tag, 999): 9 for tag in "abcde"}  # adds up over the tags
    skills |= {("rare", 3): 1, ("rare", 4): 1}
    wanted = [["a"], ["a", "b", "c", "d", "e"], ["b", "rare"], ["rare"], ["unknown"]]
    want = {}
    for tags in wanted:
        sums = defaultdict(int)
        for (tag, user), skill in skills.items():
            if tag in tags:
                sums[user] += skill
        if sums:
            want[tuple(tags)] = sorted(((user, score) for user, score in sums.items()), key=lambda u: (-u[1], u[0]))[:6]
    table = spark.createDataFrame([(*k, v) for k, v in skills.items()], "tag string, user_id long, skill long")
    got = best_for_tags(spark.createDataFrame([(w,) for w in wanted], "tags array<string>"), table, 6)
    assert {tuple(r.tags): [(b.user_id, b.score) for b in r.best] for r in got.collect()} == want


def test_only_users_who_may_reach_the_floor_are_added_up(spark):
    skills = [("a", 1, 20), ("a", 2, 9), ("a", 3, 8), ("b", 2, 3), ("b", 4, 3), ("c", 5, 9), ("c", 6, 8), ("c", 3, 8)]
    most = [("a", 20, (20, 1)), ("b", 3, (3, 2)), ("c", 9, (9, 5))]  # each tag has one leader
    asked = [(0, 2, "a"), (0, 2, "b"), (1, 2, "a"), (1, 2, "c"), (2, 2, "b"), (2, 2, "unknown")]
    got = within_reach(
        spark.createDataFrame(asked, "set long, n int, tag string"),
        spark.createDataFrame(skills, "tag string, user_id long, skill long"),
        spark.createDataFrame(most, "tag string, most long, last struct<skill: long, user_id: long>"),
        spark.createDataFrame([(0, 12), (1, 16)], "set long, floor long"),
    )
    # In set 0, tag b gives 3 at most, so 8 in tag a is too little.  In set 1, 8 in a single tag is.
    # Leaders are known already; user 2 comes up again in set 0, where tag b is not looked at.
    assert sorted(tuple(r) for r in got.collect()) == [(0, 2), (1, 2), (1, 3), (2, 4)]


def test_best_for_tags_equals_all_sums_with_ties_and_repeated_tags(spark):
    rng = random.Random(11)
    skills = {(tag, user): rng.choice([1, 1, 1, 2, 3, limit]) for tag, limit in zip("abcdef", (1, 2, 4, 9, 40, 300), strict=True) for user in range(60) if rng.random() < 0.6}
    wanted = [rng.sample("abcdefg", rng.randrange(1, 6)) for _ in range(40)] + [["a", "a", "e"], []]
    want = {}
    for tags in wanted:
        sums = defaultdict(int)
        for tag in tags:
            for user in range(60):
                sums[user] += skills.get((tag, user), 0)
        want[tuple(tags)] = sorted(((user, score) for user, score in sums.items() if score), key=lambda u: (-u[1], u[0]))[:6]
    table = spark.createDataFrame([(*k, v) for k, v in skills.items()], "tag string, user_id long, skill long")
    got = best_for_tags(spark.createDataFrame([(list(w),) for w in want], "tags array<string>"), table, 6)
    assert {tuple(r.tags): [(b.user_id, b.score) for b in r.best] for r in got.collect()} == {k: v for k, v in want.items() if v}


def test_plain_forecasts_and_their_blend(spark):
    rng = np.random.default_rng(8)
    first, days = dt.date(2021, 1, 6), 200
    until = first + dt.timedelta(days)
    counts = {}
    for station, level in ((1, 3.0), (2, 20.0)):
        for i in range(days + demand.AHEAD):
            day = first + dt.timedelta(i)
            grown = level * (3 if i > 100 else 1)  # so the latest weeks tell more than the whole past
            counts[station, day] = int(rng.poisson(grown * (0.3 if day.weekday() > 4 else 1.2)))
    rows = [(s, d, n) for (s, d), n in counts.items() if n]
    daily = spark.createDataFrame(rows, "station_id long, day date, trips long")
    got = {(r.station_id, r.day): r for r in demand.plain_forecasts(daily, first, until).collect()}
    assert len(got) == 2 * demand.AHEAD
    past = [first + dt.timedelta(i) for i in range(days)]
    for (station, day), row in got.items():
        same = [counts[station, d] for d in past if d.weekday() == day.weekday()]
        assert row.by_weekday == pytest.approx(np.mean(same))
        assert row.recent == pytest.approx(np.mean([counts[station, d] for d in past[-demand.RECENT :]]))
    shares = demand.blend(daily, first, until)
    assert sum(shares) == pytest.approx(1) and shares[demand.PARTS.index("shaped")] >= 0.5


def test_forecast_is_no_worse_than_the_plain_ones(spark, tmp_path):
    start, rows = dt.datetime(2021, 1, 1), []
    rng = random.Random(9)
    for i in range(6000):
        at = start + dt.timedelta(days=rng.randrange(220), seconds=rng.randrange(86_400))
        rows.append((i, rng.choice([1, 1, 2, None]), at))
    rows += rows[:50]
    columns = "trip_id long, start_station_id long, start_date timestamp"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "bike_trips.parquet"))
    got = {(r.station_id, r.day): r.forecast for r in demand.station_demand_forecast(spark, str(tmp_path)).collect()}
    last = max(r[2] for r in rows).date()
    until = last - dt.timedelta(demand.AHEAD - 1)
    true = defaultdict(int)
    for _, station, at in set(rows):
        true[station, at.date()] += 1
    days = [until + dt.timedelta(i) for i in range(demand.AHEAD)]
    assert sorted(got) == [(s, d) for s in (1, 2) for d in days]
    means = {s: sum(true[s, until - dt.timedelta(i + 1)] for i in range(56)) / 56 for s in (1, 2)}
    error = lambda forecast: sum((forecast(s, d) - true[s, d]) ** 2 for s in (1, 2) for d in days)
    assert error(lambda s, d: got[s, d]) <= 1.05 * error(lambda s, d: means[s])
    empty = spark.createDataFrame([], columns)
    empty.write.parquet(str(tmp_path / "none" / "bike_trips.parquet"))
    assert demand.station_demand_forecast(spark, str(tmp_path / "none")).count() == 0
