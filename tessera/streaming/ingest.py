"""Continuous ingestion of files from a watched folder into a Parquet table.

The source lists the folder on every trigger and reads only files it has
not committed yet; the checkpoint records which files were read and the
Parquet sink's log records which batches were written, so stopping at any
point and restarting with the same checkpoint neither loses nor repeats a
row.  Compressed files (``.gz``, ``.snappy`` Parquet pages) are read as is.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.streams import file_stream
from tessera.streaming.runner import start


def ingest_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending every new file of ``folder`` to the Parquet ``table``.

    Without ``processing_time`` the query ingests what is there and stops
    (a catch-up run); with it, the query keeps watching the folder.
    """
    stream = file_stream(spark, folder, schema, fmt=fmt, max_files_per_trigger=max_files_per_trigger, options=options)
    return start(stream, checkpoint, sink=table, processing_time=processing_time)
