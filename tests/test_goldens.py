"""Hand-built edge cases for each operator's stated semantics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import lenient_int, parse_duration, us_date, valid_coordinates
from tessera.functions.geo import ellipsoid_km
from tessera.functions.text import tag_list
from tessera.operators import linalg, relational as rel, setops, text as tx
from tessera.operators.joins import cogroup, first_dictionary_match, natural_join
from tessera.operators.ordering import range_bucket, with_sequence
from tessera.plans import bikes


def rows(df, *cols):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_range_bucket_boundaries_and_outliers(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 0.5, 0.51, 1.0, 7.0]], "x double")
    got = rows(df.select(range_bucket(F.col("x"), 0, 1, 2).alias("b"), "x"))
    assert got == [(0, -1.0), (0, 0.0), (0, 0.5), (0, 0.5), (1, 0.51), (1, 1.0), (1, 7.0)]


def test_range_bucket_hour_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 300, 301, 3300, 3301, 3600, 99999, -5]], "x int")
    got = [r[0] for r in df.select(range_bucket(F.col("x"), 0, 3600, 12)).collect()]
    assert got == [0, 0, 0, 1, 10, 11, 11, 11, 0]


def test_selection_keeps_duplicates(spark):
    df = spark.createDataFrame([(2, 1, 1), (2, 1, 1), (3, 1, 1)], "a int, b int, c int")
    assert rows(rel.select_where(df, F.col("a") % 2 == 0)) == [(2, 1, 1), (2, 1, 1)]


def test_value_projection_keeps_order_and_empty_tuple(spark):
    df = spark.createDataFrame([(11, 4, 38), (11, 38, 5), (38, 11, 6), (4, 5, 6)], "a int, b int, c int")
    got = sorted(tuple(r.ids) for r in rel.keep_values_in_set(df, ["a", "b", "c"], [38, 11]).collect())
    assert got == [(), (11, 38), (38, 11)]


def test_value_projection_drops_nulls(spark):
    df = spark.createDataFrame([(None, 2), (2, None), (None, None)], "a bigint, b bigint")
    got = sorted(tuple(r.ids) for r in rel.keep_values_in_set(df, ["a", "b"], [2]).collect())
    assert got == [(), (2,)]


def test_set_operations(spark):
    r = spark.createDataFrame([(v,) for v in [1, 1, 2, 3, 4, 4]], "v int")
    s = spark.createDataFrame([(v,) for v in [3, 4, 5]], "v int")
    assert rows(setops.union_distinct(r, s, ["v"])) == [(1,), (2,), (3,), (4,), (5,)]
    assert rows(setops.intersect_distinct(r, s, ["v"])) == [(3,), (4,)]
    assert rows(setops.difference_distinct(r, s, ["v"])) == [(1,), (2,)]
    assert rows(setops.rows_seen_n_times(r.unionByName(s), ["v"], 2)) == [(1,), (3,)]
    assert rows(setops.rows_once_only_left(r, s, ["v"])) == [(2,)]


def test_set_operations_treat_null_as_value(spark):
    r = spark.createDataFrame([(None, 1), (None, 1), (2, None)], "a bigint, b bigint")
    s = spark.createDataFrame([(None, 1)], "a bigint, b bigint")
    assert rows(setops.intersect_distinct(r, s, ["a", "b"])) == [(None, 1)]
    assert rows(setops.difference_distinct(r, s, ["a", "b"])) == [(2, None)]
    assert rows(setops.rows_seen_n_times(r.unionByName(s), ["a", "b"], 3)) == [(None, 1)]


def test_natural_join_and_cogroup(spark):
    r = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "a int, b int")
    s = spark.createDataFrame([(7, 5), (9, 6)], "b int, c int")
    assert rows(natural_join(r, s, ["b"]), "a", "b", "c") == [(1, 7, 5), (2, 7, 5)]
    rr = r.select(F.col("b").alias("k"), F.col("a").alias("t"))
    ss = s.select(F.col("b").alias("k"), F.col("c").alias("t"))
    got = {row.k: (row.n_rs, row.n_ss) for row in cogroup({"r": rr, "s": ss}, "k", {"r": "t", "s": "t"}).collect()}
    assert got == {7: (2, 1), 8: (1, 0), 9: (0, 1)}


def test_mean_by_parity_and_empty_aggregates(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, -1]], "n bigint")
    assert rows(rel.mean_by_parity(df, "n")) == [(0, 3.0), (1, 1.0)]
    empty = spark.createDataFrame([], "n bigint")
    assert rel.global_max(empty, F.col("n"), "m").collect()[0].m is None
    assert rel.global_mean(empty, F.col("n"), "m").collect()[0].m == 0.0


def test_inverted_index_sorts_in_id_type(spark):
    docs = spark.createDataFrame([("2", "x"), ("10", "x")], "doc_id string, text string")
    assert [tuple(r.doc_ids) for r in tx.inverted_index(docs).collect()] == [("10", "2")]


def test_word_count_fixture(spark):
    docs = spark.createDataFrame([(5, "red  kite\nred"), (6, ""), (7, "kite\n"), (8, None)], "doc_id long, text string")
    got = dict(tuple(r) for r in tx.word_count(docs).collect())
    assert got == {"": 3, "red": 2, "kite": 2}
    assert sum(got.values()) == tx.tokens(docs).count()


def test_document_lines_round_trip(spark):
    texts = ["a\n\nb\n", "\r\nx", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = tx.document_lines(docs).collect()
    for i, t in enumerate(texts):
        mine = sorted((r.line_no, r.line) for r in lines if r.doc_id == i)
        if t is None:
            assert mine == []
        else:
            assert "\n".join(line for _, line in mine) == t


def test_sharded_product_and_dense_rows(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)], "i long, j long, v double")
    b = spark.createDataFrame([(0, 0, 4.0), (1, 1, 5.0)], "j long, k long, v double")
    shards = linalg.union_shards(a.where("i = 0"), a.where("i = 1"))
    c = linalg.matmul(shards, b)
    assert rows(c) == [(0, 0, 4.0), (0, 1, 10.0), (1, 1, 15.0)]
    width = b.agg((F.max("k") + 1).alias("K"))
    assert sorted((r.i, tuple(r.values)) for r in linalg.coo_to_rows(c, width).collect()) == [
        (0, (4.0, 10.0)),
        (1, (0.0, 15.0)),
    ]


def test_matvec_against_numpy(spark):
    rng = np.random.default_rng(7)
    dense = rng.integers(-5, 6, size=(6, 5)).astype(float)
    x = rng.integers(-5, 6, size=5).astype(float)
    entries = [(i, j, float(dense[i, j])) for i in range(6) for j in range(5) if dense[i, j] != 0]
    entries += [(0, 0, 0.0)]  # a stored zero
    a = spark.createDataFrame(entries, "i long, j long, v double")
    xv = spark.createDataFrame([(j, float(x[j])) for j in range(5) if j != 2], "j long, v double")
    x[2] = 0.0
    got = dict(tuple(r) for r in linalg.matvec(a, xv).collect())
    want = dense @ x
    for i, v in got.items():
        assert v == want[i]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("12",), (" 12 ",), ("12.7",), ("-3.9",), ("x",), ("",), ("NA",), (None,)], "t string")
    assert [r[0] for r in df.select(lenient_int("t")).collect()] == [12, 12, 12, -3, None, None, None, None]


def test_coordinates_and_dates(spark):
    df = spark.createDataFrame(
        [(" 37.5 ", "-122.1", "7/1/2015"), ("91.25", "0", "13/45/2015"), ("n/a", "1", "x"), ("", None, None), ("10", "-190", "1/2/2014")],
        "lat string, lon string, d string",
    )
    lat, lon = valid_coordinates("lat", "lon")
    got = df.select(lat, lon, us_date("d")).collect()
    assert tuple(got[0]) == (37.5, -122.1, dt.date(2015, 7, 1))
    assert all(r[0] is None and r[1] is None for r in got[1:])
    assert got[1][2] is None and got[4][2] == dt.date(2014, 1, 2)


def test_tag_parsing(spark):
    df = spark.createDataFrame([("<A><b><a>",), ("<>x<c",), (None,), ("",)], "tags string")
    got = [tuple(r[0]) if r[0] is not None else None for r in df.select(tag_list("tags")).collect()]
    assert got == [("a", "b", "a"), (), None, ()]


def test_first_dictionary_match(spark):
    langs = spark.createDataFrame([(0, "C"), (1, "Java"), (2, "Python")], "ord int, name string")
    posts = spark.createDataFrame(
        [(1, "<python><java>"), (2, "<javascript>"), (3, "<c++>"), (4, "<C>"), (5, None)], "post_id long, tags string"
    )
    got = rows(first_dictionary_match(posts, "post_id", "tags", langs))
    assert got == [(1, "Java"), (4, "C")]


def test_top_n_per_group_breaks_ties_by_name(spark):
    names = [f"L{c}" for c in "ABCDEFGHIJK"]
    df = spark.createDataFrame([(2015, n, 1) for n in names], "Year long, Language string, Count long")
    top = rel.top_n_per_group(df, ["Year"], [F.desc("Count"), F.asc("Language")], 10)
    assert sorted(r.Language for r in top.collect()) == names[:10]


def test_bike_questions_on_a_small_trip_table(spark, tmp_path):
    # Five made-up trips with a null duration and a null bike id.
    trips = spark.createDataFrame(
        [
            (1, "6000", 10, 1, 2, "111", dt.datetime(2015, 1, 1, 8)),
            (2, "4800", 10, 2, 3, "111", dt.datetime(2015, 1, 2, 8)),
            (3, "10799", 20, 3, 1, "222", dt.datetime(2015, 1, 3, 8)),
            (4, None, 30, 1, 1, "222", dt.datetime(2015, 1, 4, 8)),
            (5, "5", None, 2, 2, None, dt.datetime(2015, 1, 5, 8)),
        ],
        "trip_id long, duration string, bike_id long, start_station_id long, end_station_id long, zip_code string, start_date timestamp",
    )
    trips.write.parquet(str(tmp_path / "bike_trips.parquet"))
    root = str(tmp_path)
    assert tuple(bikes.most_ridden_bike(spark, root).collect()[0]) == (10, 10800)
    assert tuple(bikes.longest_trip_bike(spark, root).collect()[0]) == (20, 10799)
    assert bikes.top_bike_longest_trip(spark, root).collect()[0].trip_id == 1
    route = [(r.step, r.start_station_id, r.end_station_id) for r in bikes.bike_route(spark, root).orderBy("step").collect()]
    assert route == [(1, 1, 2), (2, 2, 3)]
    assert bikes.bike_fleet_size(spark, root).collect()[0].bikes == 3
    assert rows(bikes.heavy_user_zip_codes(spark, root)) == [("111", 10800)]


def test_with_sequence_is_consecutive_across_tasks(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    got = with_sequence(df, ["k"], name="n", start=0, partitions=7).collect()
    assert sorted((r.n, r.k) for r in got) == [(i, i) for i in range(5000)]


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((0, 0), (0, 1), 111.319491),
        ((0, 0), (1, 0), 110.574389),
        ((0, 0), (90, 0), 10001.965729),
        ((37.3, -121.9), (37.8, -122.4), 70.934486),
        ((10, 10), (10, 10), 0.0),
        ((0, 0), (0.5, 179.5), 19936.288579),  # nearly antipodal, from here on
        ((0.5, 179.7), (0, 0), 19944.127421),
        ((0, 0), (0, 180), 20003.931459),
        ((90, 0), (-90, 0), 20003.931459),
    ],
)
def test_geodesic_distances(a, b, km):
    got = ellipsoid_km(np.array([a[0]]), np.array([a[1]]), np.array([b[0]]), np.array([b[1]]))
    assert abs(got[0] - km) < 1e-6


def test_parse_duration_matches_rule(spark):
    df = spark.createDataFrame([(" 612 ",), ("612.2",), ("-5",), ("NA",)], "duration string")
    assert [r[0] for r in df.select(parse_duration()).collect()] == [612, 612, -5, None]
