"""Promised row orders, and error bounds of the approximate reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.columns import parse_duration
from tessera.plans import bikes, posts
from tessera.tables import load


def test_language_report_order(spark, sf001):
    got = [(-r.Year, -r.Count, r.Language) for r in posts.top_languages_by_year_from_tables(spark, sf001).collect()]
    assert got and got == sorted(got)


def test_range_bucket_report_order(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        got = [tuple(r) for r in bikes.trip_duration_range_buckets(spark, root).select("bucket", "duration", "trip_id").collect()]
        known = [r for r in got if r[2] is not None]
        assert known and known == sorted(known)


def test_approximate_fleet_size_is_within_five_percent(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        exact = load(spark, root, "bike_trips").select(F.countDistinct("bike_id")).first()[0]
        assert abs(bikes.approx_bike_fleet_size(spark, root).first().bikes - exact) <= 0.05 * exact


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, sf001):
    sample = [r[0] for r in load(spark, sf001, "bike_trips").select(parse_duration()).collect() if r[0] is not None]
    got = bikes.approx_trip_duration_quantiles(spark, sf001).collect()
    assert [r.p for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        below, through = sum(x < r.duration for x in sample), sum(x <= r.duration for x in sample)
        assert below < through
        assert below <= (r.p + 0.01) * len(sample) and through >= (r.p - 0.01) * len(sample)
