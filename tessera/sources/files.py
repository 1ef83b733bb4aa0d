"""Batch readers for CSV exports and XML dumps, and the Parquet sink.

The readers of known exports declare their schema; for unknown ones
:mod:`tessera.sources.inference` finds the types.  CSV fields are read
as text and cast once after the scan with lenient casts, so a malformed
value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import blank_to_null, lenient_int, lenient_long, us_date, valid_coordinates
from tessera.operators.ordering import with_sequence


def text_schema(names: list[str]) -> T.StructType:
    """A schema reading every named CSV column as text."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv_text(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """CSV with a header line, every field as text; the header names the columns unless ``names`` does.

    Leading and trailing spaces are kept; an empty field reads as null.  Inside
    a quoted field, two double quotes stand for one and a backslash for itself.
    A record is one line: fields with line breaks are not supported, so that
    large files can be split over tasks.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("escape", '"')
    if names:
        reader = reader.schema(text_schema(names))
    return reader.csv(path)


TRIP_CSV_COLUMNS = [
    "trip_id",
    "duration",
    "start_date",
    "start_station_name",
    "start_station_id",
    "end_date",
    "end_station_name",
    "end_station_id",
    "bike_id",
    "subscription_type",
    "zip_code",
]


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Trip exports to the typed trips table (ids bigint, duration int seconds)."""
    raw = read_csv_text(spark, path, TRIP_CSV_COLUMNS)
    return raw.select(
        lenient_long("trip_id").alias("trip_id"),
        lenient_int("duration").alias("duration"),
        F.col("start_date").try_cast("timestamp").alias("start_date"),
        blank_to_null("start_station_name").alias("start_station_name"),
        lenient_long("start_station_id").alias("start_station_id"),
        F.col("end_date").try_cast("timestamp").alias("end_date"),
        blank_to_null("end_station_name").alias("end_station_name"),
        lenient_long("end_station_id").alias("end_station_id"),
        lenient_long("bike_id").alias("bike_id"),
        blank_to_null("subscription_type").alias("subscription_type"),
        blank_to_null("zip_code").alias("zip_code"),
    )


STATION_CSV_COLUMNS = ["station_id", "name", "lat", "lon", "dock_count", "city", "installed"]


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station export to the typed station table with validated coordinates."""
    raw = read_csv_text(spark, path, STATION_CSV_COLUMNS)
    lat, lon = valid_coordinates("lat", "lon")
    return raw.select(
        lenient_long("station_id").alias("station_id"),
        blank_to_null("name").alias("name"),
        lat.alias("lat"),
        lon.alias("lon"),
        lenient_int("dock_count").alias("dock_count"),
        blank_to_null("city").alias("city"),
        us_date("installed").alias("installed"),
    )


def with_file_order(df: DataFrame, name: str = "ord", start: int = 0) -> DataFrame:
    """Number rows by their position in the files read, from ``start``.

    The position is (file path, split offset, row within the task), which
    follows the files' line order; numbering is distributed.
    """
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = with_sequence(located, ["_path", "_block", "_pos"], name=name, start=start)
    return numbered.drop("_path", "_block", "_pos")


def read_languages_csv(spark: SparkSession, path: str) -> DataFrame:
    """The language dictionary in file order; rows with an empty field dropped.

    ``ord`` is the 0-based position among all data lines, assigned before
    incomplete lines are dropped, so the others keep their numbers.
    """
    raw = read_csv_text(spark, path, ["name", "info_url"])
    numbered = with_file_order(raw, "ord").select(F.col("ord").cast("int"), "name", "info_url")
    return numbered.dropna(how="any")


POST_XML_FIELDS = [
    ("Id", "post_id", T.LongType()),
    ("PostTypeId", "post_type", T.IntegerType()),
    ("ParentId", "parent_id", T.LongType()),
    ("CreationDate", "creation_date", T.TimestampType()),
    ("Score", "score", T.IntegerType()),
    ("ViewCount", "view_count", T.IntegerType()),
    ("OwnerUserId", "owner_user_id", T.LongType()),
    ("Title", "title", T.StringType()),
    ("Tags", "tags", T.StringType()),
    ("CommentCount", "comment_count", T.IntegerType()),
    ("Body", "body", T.StringType()),
]

#: Timestamp text of the dump's CreationDate attribute (UTC, no zone suffix).
POST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def read_posts_xml(spark: SparkSession, path: str, row_tag: str = "row") -> DataFrame:
    """A Q&A dump of ``<row .../>`` elements to the typed posts table.

    Attributes become ``_``-prefixed fields; every field is declared as text
    and cast after the scan, so a malformed number or date becomes null.
    Entity references are decoded by the parser; surrounding spaces are kept.
    """
    schema = T.StructType([T.StructField(f"_{a}", T.StringType()) for a, _, _ in POST_XML_FIELDS])
    raw = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .load(path)
    )
    cols = []
    for attr, name, dtype in POST_XML_FIELDS:
        c = F.col(f"_{attr}")
        if isinstance(dtype, T.TimestampType):
            cols.append(F.try_to_timestamp(c, F.lit(POST_TIME_FORMAT)).alias(name))
        elif isinstance(dtype, T.StringType):
            cols.append(c.alias(name))
        else:
            cols.append(F.trim(c).try_cast(dtype).alias(name))
    return raw.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; by default an existing target is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
