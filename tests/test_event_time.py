"""Event-time stream jobs: the same rows for any cut into micro-batches, and small state."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.streaming import alerts, hours, slots

NOON = dt.datetime(2013, 1, 5, 12)
HOUR_MS = 3_600_000


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def cut(rows: list, pieces: int) -> list[list]:
    size = -(-len(rows) // pieces)
    return [rows[i : i + size] for i in range(0, len(rows), size)]


def deliver(spark, writer, rows, schema, pieces):
    for batch_id, piece in enumerate(cut(rows, pieces)):
        writer(spark.createDataFrame(piece, schema), batch_id)


# --- hourly tips ------------------------------------------------------------

FARES = "file string, row long, driver_id long, start_time timestamp, tip decimal(10,2)"


def made_up_fares(n: int = 400) -> list[tuple]:
    """Fares mostly in time order, some hours late, one hour-long gap; made up for the test."""
    rng, rows, clock = random.Random(5), [], 0.0
    for i in range(n):
        clock += rng.choice([0, 0.2, 0.5, 1, 1.5]) + (150 if i == n // 2 else 0)
        behind = rng.choice([0] * 8 + [0.5, 1, 2, 70, 200])
        tip = rng.choice([None, Decimal("0.50"), Decimal("2.25"), Decimal("-1.00")])
        rows.append((f"part-{i // 100}", i % 100, rng.choice([1, 2, 3, None]), at(clock - behind), tip))
    return rows


def brute_totals(rows, delay=dt.timedelta(seconds=60)):
    totals, newest = {}, None
    for _, _, driver, time, tip in rows:
        end = time.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        late = newest is not None and end <= newest - delay
        fares, tips = totals.get((end, driver, late), (0, None))
        totals[end, driver, late] = fares + 1, tips if tip is None else (tips or 0) + tip
        newest = time if newest is None else max(newest, time)
    return totals


def millis(time: dt.datetime) -> int:
    return int(time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("pieces", [1, 3])
def test_hourly_tips_do_not_depend_on_the_cut(spark, tmp_path, pieces):
    rows = made_up_fares()
    deliver(spark, hours.hourly_tips_writer(str(tmp_path), ["file", "row"]), rows, FARES, pieces)
    got = {(r.window_end, r.driver_id, r.late): (r.fares, r.tips) for r in hours.hourly_tips(spark, str(tmp_path)).collect()}
    want = {(millis(end), driver, late): v for (end, driver, late), v in brute_totals(rows).items()}
    assert got == want
    assert any(late for _, _, late in got)
    newest = max(r[3] for r in rows) - dt.timedelta(seconds=60)
    assert all(r.window_end > millis(newest) for r in hours.open_hours(spark, str(tmp_path)).collect())


def test_an_hour_is_closed_by_the_row_that_reaches_its_end(spark, tmp_path):
    rows = [
        ("a", 0, 1, at(59), Decimal(1)),
        ("a", 1, 1, at(61), Decimal(1)),  # closes the hour of minute 59 for the rows behind it
        ("a", 2, 1, at(59), Decimal(1)),
        ("a", 3, 1, at(60), Decimal(1)),  # behind the newest row, but in an open hour
    ]
    deliver(spark, hours.hourly_tips_writer(str(tmp_path), ["file", "row"]), rows, FARES, 1)
    got = {(r.window_end, r.late): r.fares for r in hours.hourly_tips(spark, str(tmp_path)).collect()}
    assert got == {(millis(at(60)), False): 1, (millis(at(60)), True): 1, (millis(at(120)), False): 2}


@pytest.mark.parametrize("pieces", [1, 3])
def test_leaders_are_announced_once(spark, tmp_path, pieces):
    rows, announced = made_up_fares(), []
    write = hours.hourly_leader_writer(str(tmp_path), ["file", "row"])
    for batch_id, piece in enumerate(cut(rows, pieces)):
        write(spark.createDataFrame(piece, FARES), batch_id)
        announced.append({tuple(r) for r in hours.announced_leaders(spark, str(tmp_path)).collect()})
    best = {}
    for (end, driver, late), (_, tips) in brute_totals(rows).items():
        if not late and tips is not None:
            rank = (tips, -driver if driver is not None else -(10**9))
            best[end] = max(best.get(end, rank), rank)
    want = {(millis(end), None if d == -(10**9) else -d, tips) for end, (tips, d) in best.items()}
    assert {tuple(r) for r in hours.final_leaders(spark, str(tmp_path)).collect()} == want
    assert all(a <= b for a, b in zip(announced, announced[1:])) and announced[-1] <= want
    if pieces > 1:
        assert announced[1]  # an hour's leader is known while rows are still to come


def test_a_repeated_micro_batch_counts_once(spark, tmp_path):
    rows = made_up_fares(60)
    write = hours.hourly_tips_writer(str(tmp_path), ["file", "row"])
    first, second = (spark.createDataFrame(piece, FARES) for piece in cut(rows, 2))
    write(first, 0)
    write(second, 1)
    write(second, 1)
    assert hours.hourly_tips(spark, str(tmp_path)).agg(F.sum("fares")).first()[0] == 60


# --- consume-once pairing ---------------------------------------------------

EVENTS = (
    "ride_id long, at timestamp, side int, driver_id long, tip decimal(10,2), total_fare decimal(10,2), "
    "place string, row long"
)


def made_up_events(rides: int = 60) -> list[tuple]:
    rng, rows = random.Random(9), []
    for ride in range(rides):
        for _ in range(rng.randint(1, 9)):
            side, time = rng.randint(0, 1), at(rng.randint(0, 6))
            fare = (rng.randint(1, 3), Decimal(1), Decimal(9)) if side else (None, None, None)
            rows += [(ride, time, side, *fare, None, None)] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def brute_pairs(rows):
    waiting, pairs = {}, []
    for ride, time, side, *fare in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3] or 0)):
        other = waiting.get(ride)
        if other and other[1] != side:
            (ride_time, _, _), (fare_time, _, found) = ((time, side, fare), other) if side == 0 else (other, (time, side, fare))
            pairs.append((ride, ride_time, fare_time, *found[:3]))
            del waiting[ride]
        else:
            waiting[ride] = (time, side, fare)
    return sorted(pairs)


@pytest.mark.parametrize("pieces", [1, 3])
def test_pairs_follow_event_time(spark, tmp_path, pieces):
    rows = made_up_events()
    deliver(spark, slots.consume_once_writer(str(tmp_path)), rows, EVENTS, pieces)
    assert sorted(tuple(r) for r in slots.consume_once_pairs(spark, str(tmp_path)).collect()) == brute_pairs(rows)


def test_pairs_within_the_lateness_bound_are_settled_early(spark, tmp_path):
    rng = random.Random(2)
    rows = sorted(made_up_events(), key=lambda r: r[1] + dt.timedelta(minutes=rng.random() * 2))
    write = slots.consume_once_writer(str(tmp_path), lateness_seconds=120)
    for batch_id, piece in enumerate(cut(rows, 6)):
        write(spark.createDataFrame(piece, EVENTS), batch_id)
    assert sorted(tuple(r) for r in slots.consume_once_pairs(spark, str(tmp_path)).collect()) == brute_pairs(rows)
    early = spark.read.parquet(f"{tmp_path}/settled").where("paired AND batch_id < 5").count()
    assert early > 20


# --- long rides --------------------------------------------------------------

RIDES = "ride_id long, is_start boolean, event_time timestamp, driver_id long"


def made_up_rides() -> tuple[list[tuple], set]:
    rng, arriving, late = random.Random(4), [], set()
    for ride in range(200):
        begin = rng.random() * 2000
        start = (ride, True, at(begin), ride % 7)
        lasts = rng.choice([None, -3, 5, 30, 120, 120.01, 300])
        if rng.random() < 0.95:
            delay = rng.choice([0] * 9 + [400])
            arriving += [(begin + delay, start)] * rng.choice([1, 1, 2])
            if rng.random() < 0.2:
                arriving.append((begin + 700, start))  # a copy that comes long after the ride is settled
            if lasts is None or lasts > 120:
                late.add((ride, ride % 7, at(begin)))
        if lasts is not None:
            arriving.append((begin + lasts + rng.choice([0] * 9 + [500]), (ride, False, at(begin + lasts), ride % 7)))
    return [row for _, row in sorted(arriving, key=lambda a: a[0])], late


@pytest.mark.parametrize("pieces", [1, 3])
def test_long_rides_whatever_the_order_of_arrival(spark, tmp_path, pieces):
    rows, want = made_up_rides()
    deliver(spark, alerts.long_ride_writer(str(tmp_path)), rows, RIDES, pieces)
    assert {tuple(r) for r in alerts.standing_alerts(spark, str(tmp_path)).collect()} == want
    if pieces > 1:
        assert alerts.raised_alerts(spark, str(tmp_path)).count() > 20


def test_settled_rides_leave_no_state(spark, tmp_path):
    rows = [(1, True, at(0), 5), (1, False, at(20), 5), (2, True, at(1), 6), (3, True, at(900), 7)]
    deliver(spark, alerts.long_ride_writer(str(tmp_path)), rows, RIDES, 2)
    assert [r.ride_id for r in alerts.open_rides(spark, str(tmp_path)).collect()] == [3]
    assert [r.ride_id for r in alerts.raised_alerts(spark, str(tmp_path)).collect()] == [2]
