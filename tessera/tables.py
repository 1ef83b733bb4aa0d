"""Loading the stored tables and their declared schemas.

Tables are Parquet files named ``<root>/<name>.parquet``.  Readers take the
root folder as an argument; nothing here names a particular data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import fresh_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("dock_count", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("installed", T.DateType()),
    ]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("post_type", T.IntegerType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("view_count", T.IntegerType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("comment_count", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RIDES_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("passenger_cnt", T.IntegerType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
    ]
)

FARES_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("tip", T.DecimalType(10, 2)),
        T.StructField("tolls", T.DecimalType(10, 2)),
        T.StructField("total_fare", T.DecimalType(10, 2)),
    ]
)


#: Makes Spark delete a query's shuffle files as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared working folder and read back.

    Cuts lineage as a reliable checkpoint does, and lets Spark see the table's
    size, so that it broadcasts it in later joins only if it is small.
    """
    spark = df.sparkSession
    path, before = fresh_path(spark, label), spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
