"""Every library query against its reference SQL, on the test tables and on
the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, same_rows, spark_rows
from tessera.plans import answers, bikes, dispatch, fleet, matrices, posts, routing, streams, taxis, text, users

CASES = {
    "most_ridden_bike": (bikes.most_ridden_bike, bikes.MOST_RIDDEN_BIKE_SQL),
    "longest_trip_bike": (bikes.longest_trip_bike, bikes.LONGEST_TRIP_BIKE_SQL),
    "top_bike_longest_trip": (bikes.top_bike_longest_trip, bikes.TOP_BIKE_LONGEST_TRIP_SQL),
    "bike_route": (bikes.bike_route, bikes.BIKE_ROUTE_SQL),
    "bike_fleet_size": (bikes.bike_fleet_size, bikes.BIKE_FLEET_SIZE_SQL),
    "heavy_user_zip_codes": (bikes.heavy_user_zip_codes, bikes.HEAVY_USER_ZIP_CODES_SQL),
    "global_max_duration": (bikes.global_max_duration, bikes.GLOBAL_MAX_DURATION_SQL),
    "global_mean_duration": (bikes.global_mean_duration, bikes.GLOBAL_MEAN_DURATION_SQL),
    "bike_trip_lists": (bikes.bike_trip_lists, bikes.BIKE_TRIP_LISTS_SQL),
    "route_duration_stats": (bikes.route_duration_stats, bikes.ROUTE_DURATION_STATS_SQL),
    "route_values_in_set": (bikes.route_values_in_set, bikes.ROUTE_VALUES_IN_SET_SQL),
    "union_distinct_routes": (bikes.union_distinct_routes, bikes.UNION_DISTINCT_ROUTES_SQL),
    "intersect_routes": (bikes.intersect_routes, bikes.INTERSECT_ROUTES_SQL),
    "difference_routes": (bikes.difference_routes, bikes.DIFFERENCE_ROUTES_SQL),
    "routes_seen_twice": (bikes.routes_seen_twice, bikes.ROUTES_SEEN_TWICE_SQL),
    "routes_once_only_2015": (bikes.routes_once_only_2015, bikes.ROUTES_ONCE_ONLY_2015_SQL),
    "trip_duration_range_buckets": (bikes.trip_duration_range_buckets, bikes.TRIP_DURATION_RANGE_BUCKETS_SQL),
    "station_departures_top_n": (bikes.station_departures_top_n, bikes.STATION_DEPARTURES_TOP_N_SQL),
    "trip_start_station_join": (bikes.trip_start_station_join, bikes.TRIP_START_STATION_JOIN_SQL),
    "female_contacts_by_age": (users.female_contacts_by_age, users.FEMALE_CONTACTS_BY_AGE_SQL),
    "select_even_users": (users.select_even_users, users.SELECT_EVEN_USERS_SQL),
    "distinct_age_gender": (users.distinct_age_gender, users.DISTINCT_AGE_GENDER_SQL),
    "mean_contacts_by_parity": (users.mean_contacts_by_parity, users.MEAN_CONTACTS_BY_PARITY_SQL),
    "user_flat_map_rows": (users.user_flat_map_rows, users.USER_FLAT_MAP_ROWS_SQL),
    "post_first_language": (posts.post_first_language, posts.POST_FIRST_LANGUAGE_SQL),
    "language_mentions_by_year": (posts.language_mentions_by_year, posts.LANGUAGE_MENTIONS_BY_YEAR_SQL),
    "top_languages_from_tables": (posts.top_languages_by_year_from_tables, posts.TOP_LANGUAGES_BY_YEAR_SQL),
    "posts_in_date_range": (posts.posts_in_date_range, posts.POSTS_IN_DATE_RANGE_SQL),
    "describe_posts": (posts.describe_posts, posts.DESCRIBE_POSTS_SQL),
    "tag_frequency": (posts.tag_frequency, posts.TAG_FREQUENCY_SQL),
    "user_fold_by_key": (posts.user_fold_by_key, posts.USER_FOLD_BY_KEY_SQL),
    "natural_join_rides_fares": (taxis.natural_join_rides_fares, taxis.NATURAL_JOIN_RIDES_FARES_SQL),
    "cogroup_rides_fares": (taxis.cogroup_rides_fares, taxis.COGROUP_RIDES_FARES_SQL),
    "distinct_fare_rows": (taxis.distinct_fare_rows, taxis.DISTINCT_FARE_ROWS_SQL),
    "user_reduce_groups": (taxis.user_reduce_groups, taxis.USER_REDUCE_GROUPS_SQL),
    "taxi_trip_table": (taxis.taxi_trip_table, taxis.TAXI_TRIP_TABLE_SQL),
    "station_daily_stock": (fleet.station_daily_stock, fleet.STATION_DAILY_STOCK_SQL),
    "bike_relocations": (fleet.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    "language_answer_times": (answers.language_answer_times, answers.LANGUAGE_ANSWER_TIMES_SQL),
    "language_migration": (posts.language_migration, posts.LANGUAGE_MIGRATION_SQL),
    "question_routing": (routing.question_routing, routing.QUESTION_ROUTING_SQL),
    "driver_shifts": (dispatch.driver_shifts, dispatch.DRIVER_SHIFTS_SQL),
    "nearest_free_taxi": (dispatch.nearest_free_taxi, dispatch.NEAREST_FREE_TAXI_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "distinct_words": (text.distinct_words, text.DISTINCT_WORDS_SQL),
    "inverted_index": (text.inverted_index, text.INVERTED_INDEX_SQL),
    "word_postings": (text.word_postings, text.WORD_POSTINGS_SQL),
    "document_lines": (text.document_lines, text.DOCUMENT_LINES_SQL),
    "map_reduce_word_count": (text.map_reduce_word_count, text.MAP_REDUCE_WORD_COUNT_SQL),
    "matrix_vector_product": (matrices.matrix_vector_product, matrices.MATRIX_VECTOR_PRODUCT_SQL),
    "matrix_product": (matrices.matrix_product, matrices.MATRIX_PRODUCT_SQL),
    "matrix_product_rows": (matrices.matrix_product_rows, matrices.MATRIX_PRODUCT_ROWS_SQL),
    "embedding_to_coo": (matrices.embedding_to_coo, matrices.EMBEDDING_TO_COO_SQL),
    "ride_geofence": (streams.ride_geofence, streams.RIDE_GEOFENCE_SQL),
    "ride_starts": (streams.ride_starts, streams.RIDE_STARTS_SQL),
    "hourly_driver_tips": (streams.hourly_driver_tips, streams.HOURLY_DRIVER_TIPS_SQL),
    "hourly_top_driver": (streams.hourly_top_driver, streams.HOURLY_TOP_DRIVER_SQL),
    "geofenced_hourly_tips": (streams.geofenced_hourly_tips, streams.GEOFENCED_HOURLY_TIPS_SQL),
    "ride_fare_pairs": (streams.ride_fare_pairs, streams.RIDE_FARE_PAIRS_SQL),
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck_sf001, name):
    fn, sql = CASES[name]
    got, want = spark_rows(fn(spark, sf001)), duck_rows(duck_sf001, sql)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, name):
    fn, sql = CASES[name]
    got, want = spark_rows(fn(spark, odd_root)), duck_rows(duck_odd, sql)
    assert same_rows(got, want), diff(got, want)
