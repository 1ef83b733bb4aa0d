"""Streaming file sources with declared schemas.

A file stream needs its schema up front (inference would need a pass over
data that has not arrived yet).  Each source can also expose the record's
position in its file, so jobs whose meaning depends on arrival order can
order rows inside a micro-batch: files are taken in arrival order, and
``row_index`` is the row's position inside its Parquet file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    with_position: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the files that appear in ``folder``.

    ``glob`` restricts the files read (for instance one table's file in a
    folder holding several); ``max_files_per_trigger`` bounds each
    micro-batch.  With ``with_position`` the stream gains ``_file`` (path),
    ``_file_time`` (modification time) and ``_row`` (row position in its
    Parquet file).
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(folder)
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("_file_time"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df


def table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    with_position: bool = False,
) -> DataFrame:
    """Stream a stored table, one file or a folder of part files, with its declared schema."""
    return file_stream(
        spark,
        f"{root.rstrip('/')}/{name}.parque[t]",  # as a pattern, a stream may read a single file too
        schema,
        max_files_per_trigger=max_files_per_trigger,
        with_position=with_position,
    )
