"""Time lines, medians, link ranks and column types against brute force, with one key holding much of the rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.links import link_ranks
from tessera.operators.quantiles import exact_medians
from tessera.operators.timelines import neighbours, running_extremes
from tessera.plans.taxis import trip_parts
from tessera.sources.inference import column_types, typed
from tessera.tables import stored

DAY = dt.datetime(2020, 3, 1)


def test_running_extremes(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), DAY + dt.timedelta(seconds=rng.randrange(0, 200_000, 7)), rng.choice([-1, 1])) for _ in range(3000)]
    lines = defaultdict(lambda: defaultdict(int))
    for key, at, change in rows:
        lines[key, at.date()][at] += change
    want = {}
    for line, changes in lines.items():
        sums = np.cumsum([changes[at] for at in sorted(changes)])
        want[line] = (sums.min(), sums.max())
    changes = spark.createDataFrame(rows, "key long, at timestamp, change int")
    got = running_extremes(changes, "key", "at", "change", F.to_date("at"))
    assert {(r.key, r.period): (r.low, r.high) for r in got.collect()} == want


def test_neighbours_across_spans(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, None]), DAY + dt.timedelta(minutes=rng.randrange(0, 4000, 5)), i, rng.choice([None, 7, 8]), rng.choice([None, 7, 9])) for i in range(900)]
    rows.append((5, DAY, 9999, 1, 2))
    want = []
    for key in {r[0] for r in rows}:
        line = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3])
        want += [(a[3], b[4]) for a, b in zip(line, line[1:])]
    df = spark.createDataFrame(rows, "key long, at timestamp, tie long, l long, r long")
    got = [tuple(r) for r in neighbours(df, "key", "at", "tie", "l", "r").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_exact_medians_of_a_group_that_spans_tasks(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 5, rng.randrange(-50, 1000)])) for _ in range(2001)]
    rows += [("even", 1), ("even", 4), ("none", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    got = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", partitions=7)
    assert {r.k: r.median for r in got.collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_link_rank_steps_broadcast_no_table(spark, monkeypatch):
    plans = []

    def recorded(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return stored(df, label)

    monkeypatch.setattr("tessera.operators.links.stored", recorded)
    ranks = link_ranks(spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long"))
    assert {r.node: round(r["rank"], 3) for r in ranks.collect()} == {1: 0.5, 2: 0.5}
    steps = [plan for label, plan in plans if label == "node-values"][1:]
    assert steps and not any("Broadcast" in plan for plan in steps)


def test_link_ranks_solve_the_rank_equations(spark):
    rng = random.Random(6)
    links = [(rng.choice([0, 0, rng.randrange(40)]), rng.randrange(60)) for _ in range(600)]  # node 0 has most links
    nodes = sorted({n for link in links for n in link})
    at, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for src, dst in links:
        moves[at[dst], at[src]] += 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r.node: r["rank"] for r in link_ranks(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert sorted(got) == nodes
    assert sum(got.values()) == pytest.approx(1)
    assert [got[node] for node in nodes] == pytest.approx(list(want), rel=1e-3)


def test_no_links_have_no_ranks(spark):
    assert link_ranks(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_column_types(spark):
    rows = [
        (" 12 ", "1", "2020-01-02T03:04:05.678Z", "7", None, "99999999999999999999"),
        ("-3", "2.5", None, "2020-01-02T03:04:05Z", "  ", "1"),
        (None, "1e3", "2020-01-02T03:04Z", "x", None, "2"),
    ]
    raw = spark.createDataFrame(rows, "whole string, dec string, time string, mixed string, empty string, big string")
    types = column_types(raw)
    assert [tuple(r) for r in types.orderBy("position").collect()] == [
        (0, "whole", "bigint", 2),
        (1, "dec", "double", 3),
        (2, "time", "timestamp", 2),
        (3, "mixed", "string", 3),
        (4, "empty", "string", 0),
        (5, "big", "double", 3),
    ]
    loaded = typed(raw, types)
    assert [t for _, t in loaded.dtypes] == ["bigint", "double", "timestamp", "string", "string", "double"]
    assert sorted(r.whole for r in loaded.collect() if r.whole is not None) == [-3, 12]


def test_trip_parts(spark):
    rides = [(1, True, DAY), (1, True, DAY), (1, False, DAY), (2, False, DAY)]
    fares = [(1, 5, "CARD", None, None), (3, None, None, None, None)]
    got = trip_parts(
        spark.createDataFrame(rides, "ride_id long, is_start boolean, event_time timestamp"),
        spark.createDataFrame(fares, "ride_id long, driver_id long, payment_type string, tip decimal(10,2), total_fare decimal(10,2)"),
    )
    assert {r.ride_id: r.missing for r in got.collect()} == {1: [], 2: ["start", "fare"], 3: ["start", "end"]}
