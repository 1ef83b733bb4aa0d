"""Stream jobs: brute-force checks, restarts, expiry and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tessera.plans import streams
from tessera.sources.streams import file_stream
from tessera.streaming import audit, pairing, slots, tips
from tessera.streaming.runner import run_available
from tessera.tables import FARES_SCHEMA, RIDES_SCHEMA


def brute_consume_once(rides: pd.DataFrame, fares: pd.DataFrame) -> list[tuple]:
    ev = [(r.event_time, 0, i, r.ride_id, None) for i, r in enumerate(rides.itertuples()) if r.is_start]
    ev += [(f.start_time, 1, i, f.ride_id, f) for i, f in enumerate(fares.itertuples())]
    ev.sort(key=lambda e: (e[0], e[1], e[2]))
    slots, out = {}, []
    for t, side, _, rid, fare in ev:
        slot = slots.get(rid)
        if slot is not None and slot[0] != side:
            ride_t, f = (slot[1], fare) if side == 1 else (t, slot[2])
            out.append((rid, ride_t, f.start_time, f.driver_id, f.tip, f.total_fare))
            del slots[rid]
        else:
            slots[rid] = (side, t, fare)
    return sorted(out, key=repr)


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, Decimal):
                v = float(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_consume_once_matches_brute_force(spark, sf001):
    got = streams.ride_fare_pairs_consume_once(spark, sf001).collect()
    rides = pd.read_parquet(os.path.join(sf001, "taxi_rides.parquet"))
    fares = pd.read_parquet(os.path.join(sf001, "taxi_fares.parquet"))
    assert _norm(tuple(r) for r in got) == _norm(brute_consume_once(rides, fares))


def _consume_once_run(spark, folder) -> list:
    """Run the pairing over what has arrived in ``folder``; a later call resumes from its checkpoint."""
    r = slots.ride_events(file_stream(spark, str(folder / "rides"), RIDES_SCHEMA))
    f = slots.fare_events(file_stream(spark, str(folder / "fares"), FARES_SCHEMA))
    writer = slots.consume_once_writer(str(folder / "slots"))
    run_available(r.unionByName(f), str(folder / "ck"), foreach_batch=writer)
    return slots.consume_once_pairs(spark, str(folder / "slots")).collect()


def test_consume_once_slot_rules(spark, tmp_path):
    t0 = dt.datetime(2013, 1, 1, 0, 0)
    rides = pd.DataFrame(
        {"ride_id": [1, 1], "is_start": [True, True], "event_time": [t0, t0 + dt.timedelta(minutes=1)]}
    )
    fares = pd.DataFrame(
        {
            "ride_id": [1, 1],
            "driver_id": [7, 8],
            "start_time": [t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=3)],
            "tip": [Decimal("1.00"), Decimal("2.00")],
            "total_fare": [Decimal("10.00"), Decimal("20.00")],
        }
    )
    for name, frame, schema in (("rides", rides, RIDES_SCHEMA), ("fares", fares, FARES_SCHEMA)):
        df = spark.createDataFrame(frame)
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        df.coalesce(1).write.parquet(str(tmp_path / name))
    got = _consume_once_run(spark, tmp_path)
    # The second ride replaces the first; the first fare pairs with it; the second fare waits.
    assert [(x.ride_time, x.driver_id) for x in got] == [(t0 + dt.timedelta(minutes=1), 7)]


def test_consume_once_keeps_waiting_slots_across_restarts(spark, tmp_path):
    t0 = dt.datetime(2013, 1, 1, 0, 0)

    def write(frame, schema, folder):
        df = spark.createDataFrame(frame)
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / folder))

    write(pd.DataFrame({"ride_id": [1, 2], "is_start": [True, True], "event_time": [t0, t0]}), RIDES_SCHEMA, "rides")
    write(
        pd.DataFrame(
            {"ride_id": [3], "driver_id": [9], "start_time": [t0], "tip": [Decimal("0.50")], "total_fare": [Decimal("5.00")]}
        ),
        FARES_SCHEMA,
        "fares",
    )
    assert _consume_once_run(spark, tmp_path) == []
    # The fare of ride 1 arrives after the restart; the ride waited in state.
    write(
        pd.DataFrame(
            {"ride_id": [1], "driver_id": [7], "start_time": [t0], "tip": [Decimal("1.00")], "total_fare": [Decimal("9.00")]}
        ),
        FARES_SCHEMA,
        "fares",
    )
    assert [(x.ride_id, x.driver_id) for x in _consume_once_run(spark, tmp_path)] == [(1, 7)]


def test_late_audit_matches_brute_force(spark, sf001):
    got = sorted(tuple(r) for r in streams.late_fare_audit(spark, sf001).select("ride_id", "behind_ms").collect())
    fares = pd.read_parquet(os.path.join(sf001, "taxi_fares.parquet"))
    want, best = [], None
    for f in fares.itertuples():
        if best is not None and f.start_time < best - pd.Timedelta(seconds=60):
            want.append((f.ride_id, int((best - f.start_time) / pd.Timedelta(milliseconds=1))))
        best = f.start_time if best is None else max(best, f.start_time)
    assert got == sorted(want)
    assert all(b > 60_000 for _, b in got)


def test_late_rows_across_tasks(spark):
    # Made-up times: a running maximum that rises, then rows far behind it.
    times = [0, 10, 200, 5, 300, 100, 400, 339, 338]
    df = spark.createDataFrame([(i, dt.datetime(2020, 1, 1) + dt.timedelta(seconds=s)) for i, s in enumerate(times)], "pos long, ts timestamp")
    got = sorted((r.pos, r.behind_ms) for r in audit.late_rows(df, ["pos"], "ts", 60_000, partitions=3).collect())
    assert got == [(3, 195_000), (5, 200_000), (7, 61_000), (8, 62_000)]


def _write_parts(spark, frames, folder, schema):
    for i, rows in enumerate(frames):
        part = tempfile.mkdtemp(prefix="part-", dir=os.path.dirname(folder))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.replace(os.path.join(part, name), os.path.join(folder, f"{i:04d}-{name}"))
        time.sleep(0.05)


def test_pairing_resumes_from_checkpoint(spark, tmp_path):
    t0 = dt.datetime(2013, 1, 1, 1, 0)
    rides_dir, fares_dir = tmp_path / "rides", tmp_path / "fares"
    rides_dir.mkdir()
    fares_dir.mkdir()
    ride = (1, True, t0, t0, None, -73.9, 40.7, -73.9, 40.7, 1, 10, 20)
    fare = (1, 10, 20, t0, "CARD", Decimal("1.50"), Decimal("0.00"), Decimal("9.00"))
    _write_parts(spark, [[ride]], str(rides_dir), RIDES_SCHEMA)
    table, ck = str(tmp_path / "pairs"), str(tmp_path / "ck")

    def run():
        r = file_stream(spark, str(rides_dir), RIDES_SCHEMA)
        f = file_stream(spark, str(fares_dir), FARES_SCHEMA)
        run_available(pairing.join_pairs(r, f), ck, sink=table)

    run()
    assert spark.read.parquet(table).count() == 0
    _write_parts(spark, [[fare]], str(fares_dir), FARES_SCHEMA)
    run()  # restart on the same checkpoint: the waiting ride is still there
    run()
    got = spark.read.parquet(table).collect()
    assert [(r.ride_id, r.driver_id) for r in got] == [(1, 20)]


def test_expiring_pairs_statuses(spark, tmp_path):
    t0 = dt.datetime(2013, 1, 1, 1, 0)
    far = dt.datetime(2999, 1, 1)
    rides_dir, fares_dir = tmp_path / "rides", tmp_path / "fares"
    rides_dir.mkdir()
    fares_dir.mkdir()
    rides = [(i, True, t, t, None, 0.0, 0.0, 0.0, 0.0, 1, 1, 1) for i, t in ((1, t0), (2, t0), (-1, far))]
    fares = [(i, 1, 1, t, "CARD", Decimal("1.00"), Decimal("0"), Decimal("5")) for i, t in ((1, t0), (1000, t0), (-1, far))]
    _write_parts(spark, [rides], str(rides_dir), RIDES_SCHEMA)
    _write_parts(spark, [fares], str(fares_dir), FARES_SCHEMA)
    r = file_stream(spark, str(rides_dir), RIDES_SCHEMA)
    f = file_stream(spark, str(fares_dir), FARES_SCHEMA)
    out = str(tmp_path / "out")
    run_available(pairing.expiring_pairs(r, f, lateness="60 seconds"), str(tmp_path / "ck"), sink=out, partition_by=["status"])
    got = sorted((x.status, x.ride_id) for x in spark.read.parquet(out).where("ride_id <> -1").collect())
    assert got == [("matched", 1), ("unmatched_fare", 1000), ("unmatched_ride", 2)]


def test_windowed_tips_close_and_drop_late_rows(spark, tmp_path):
    d = dt.datetime(2013, 1, 1)
    folder = tmp_path / "fares"
    folder.mkdir()

    def fare(driver, minutes, tip):
        return (int(minutes * 100), 0, driver, d + dt.timedelta(minutes=minutes), "CARD", Decimal(tip), Decimal("0"), Decimal("1"))

    batches = [
        [fare(1, 0, "1"), fare(1, 15, "5"), fare(2, 59.99, "6")],
        [fare(1, 60, "10"), fare(2, 90, "20")],
        [fare(1, 100, "1")],
        [fare(3, 30, "99")],
        [fare(9, 600, "0")],
    ]
    _write_parts(spark, batches, str(folder), FARES_SCHEMA)
    stream = file_stream(spark, str(folder), FARES_SCHEMA, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    q = run_available(tips.windowed_tips(stream), str(tmp_path / "ck"), sink=out)
    totals = spark.read.parquet(out)
    winners = {r.window_end: (r.driver_id, float(r.tips)) for r in tips.top_driver_per_window(totals).collect()}
    hour = lambda h: int((d + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert winners[hour(1)] == (1, 6.0)
    assert winners[hour(2)] == (2, 20.0)
    dropped = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in q.recentProgress if p["stateOperators"])
    assert dropped == 1


def test_expiring_pairs_keep_records_that_arrive_90_minutes_late(spark, tmp_path):
    noon = dt.datetime(2013, 1, 5, 12)

    def at(minutes):
        return noon + dt.timedelta(minutes=minutes)

    def ride(i, minutes):
        return (i, True, at(minutes), at(minutes), None, 0.0, 0.0, 0.0, 0.0, 1, 1, 1)

    def fare(i, minutes):
        return (i, 1, 1, at(minutes), "CARD", Decimal(1), Decimal(0), Decimal(5))

    # Event times in arrival order, a file for each micro-batch; ride 1's fare comes 90 minutes late.
    arriving = [([ride(1, 0)], [fare(3, 1)]), ([ride(2, 89)], [fare(2, 89)]), ([], [fare(1, 0)]), ([ride(9, 900)], [fare(9, 900)]), ([ride(8, 999)], [fare(8, 999)])]
    for i, (rides, fares) in enumerate(arriving):
        spark.createDataFrame(rides, RIDES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/rides/{i}")
        spark.createDataFrame(fares, FARES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/fares/{i}")
    r = file_stream(spark, f"{tmp_path}/rides/*", RIDES_SCHEMA, max_files_per_trigger=1)
    f = file_stream(spark, f"{tmp_path}/fares/*", FARES_SCHEMA, max_files_per_trigger=1)
    out = f"{tmp_path}/out"
    run_available(pairing.expiring_pairs(r, f, lateness="95 minutes"), f"{tmp_path}/ck", sink=out)
    found = {(x.ride_id, x.status) for x in spark.read.parquet(out).collect()}
    assert found >= {(1, "matched"), (2, "matched"), (3, "unmatched_fare")} and (1, "unmatched_ride") not in found
