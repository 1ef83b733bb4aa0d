"""Physical plans: pushdown, pruning, broadcasts and no Python where none is needed."""

from __future__ import annotations

import pytest

from tessera.plans import bikes, matrices, posts, stations, taxis, text, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "most_ridden_bike": bikes.most_ridden_bike,
    "heavy_user_zip_codes": bikes.heavy_user_zip_codes,
    "route_duration_stats": bikes.route_duration_stats,
    "intersect_routes": bikes.intersect_routes,
    "trip_start_station_join": bikes.trip_start_station_join,
    "trip_duration_range_buckets": bikes.trip_duration_range_buckets,
    "female_contacts_by_age": users.female_contacts_by_age,
    "post_first_language": posts.post_first_language,
    "tag_frequency": posts.tag_frequency,
    "describe_posts": posts.describe_posts,
    "natural_join_rides_fares": taxis.natural_join_rides_fares,
    "word_count": text.word_count,
    "inverted_index": text.inverted_index,
    "matrix_product": matrices.matrix_product,
    "matrix_vector_product": matrices.matrix_vector_product,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_and_no_cartesian(spark, sf001, name):
    p = plan(JVM_ONLY[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in p, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = users.female_contacts_by_age(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,female)]" in formatted
    assert "ReadSchema: struct<age:int,social_contacts:bigint,gender:string>" in formatted


def test_small_sides_are_broadcast(spark, sf001):
    for df in (
        bikes.trip_start_station_join(spark, sf001),
        posts.post_first_language(spark, sf001),
        matrices.matrix_product(spark, sf001),
    ):
        assert "BroadcastHashJoin" in plan(df)


def test_top_k_is_not_a_global_sort(spark, sf001):
    p = plan(bikes.longest_trip_bike(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_station_pairs_use_broadcast_nested_loop(spark, sf001):
    p = plan(stations.station_pair_distances(spark, sf001))
    assert "BroadcastNestedLoopJoin" in p and "CartesianProduct" not in p


def test_the_size_in_bytes_decides_the_join(spark, sf001):
    """Planning a product reads no rows, and without room for a broadcast both sides are shuffled."""
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "a matrix product is only planned")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        small = plan(matrices.matrix_product(spark, sf001))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        large = plan(matrices.matrix_product(spark, sf001))
        planned = len(tracker.getJobIdsForGroup("planning"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert "BroadcastHashJoin" in small and "SortMergeJoin" in large
    assert planned <= 4  # the schemas of two files, twice


def test_null_safe_semi_matches_null_keys(spark):
    from tessera.operators.joins import null_safe_semi

    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d")], "k int, v string")
    keys = spark.createDataFrame([(None,)], "k int")
    assert sorted(r.v for r in null_safe_semi(df, keys, "k").collect()) == ["b", "d"]
