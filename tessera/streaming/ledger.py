"""Tables that carry a stream job's state from one micro-batch to the next.

Spark's own watermark moves only between micro-batches, so what it drops or
closes depends on how the input was cut.  Jobs whose result must not depend
on that keep their state in a :class:`Ledger`: each micro-batch reads what
the one before it left open and writes its own part of every table.

A part has a folder of its own, named for the micro-batch.  After a failure
Spark runs the last micro-batch again with the same rows and number; it then
replaces only its own parts, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Ledger:
    """Numbered parts of named tables under one shared folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def write(self, rows: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        """Write one micro-batch's part of ``table``."""
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.base}/{table}/batch_id={batch_id}")

    def part(self, table: str, batch_id: int, schema: str) -> DataFrame:
        """The part that one micro-batch wrote; no rows before the first one."""
        if batch_id < 0:
            columns = (F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(schema))
            return self.spark.range(0).select(*columns)
        return self.spark.read.schema(schema).parquet(f"{self.base}/{table}/batch_id={batch_id}")

    def parts(self, table: str, schema: str) -> DataFrame:
        """All parts written so far, with their ``batch_id``."""
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{self.base}/{table}")
