"""Readers on files written by hand, and tables stored in several parts."""

from __future__ import annotations

from tessera.plans import streams
from tessera.sources.files import read_csv_text
from tessera.tables import load


def test_csv_with_quotes_commas_and_backslashes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,note\n"a ""q"" b, c",x\\y\n"\\",""""\n')
    rows = read_csv_text(spark, str(tmp_path), ["name", "note"]).collect()
    assert [tuple(r) for r in rows] == [('a "q" b, c', "x\\y"), ("\\", '"')]


def test_streams_read_tables_in_several_parts(spark, sf0001, tmp_path):
    for name in ("taxi_rides", "taxi_fares"):
        load(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (streams.ride_starts, streams.hourly_driver_tips, streams.ride_fare_pairs):
        whole, parts = (sorted(map(str, query(spark, root).collect())) for root in (sf0001, str(tmp_path)))
        assert whole and whole == parts
