"""Starting streaming queries with durable checkpoints.

Every query writes its progress (offsets, commits, state) under a
checkpoint folder; restarting with the same folder resumes exactly where
the last committed micro-batch ended.  Sinks are Parquet tables, whose
file-sink log makes appends exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

#: Settings for queries whose state grows with the stream (pairings that
#: never expire a waiting record): state lives in RocksDB on local disk, not
#: on the executor heap, and each micro-batch commits a change log.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    processing_time: str | None = None,
    query_name: str | None = None,
    fmt: str = "parquet",
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a ``sink`` table or a ``foreach_batch`` writer.

    ``fmt`` is the sink format: ``parquet`` for tables; ``console`` prints
    each batch and ``memory`` keeps it in a session table named
    ``query_name`` (both for inspection, not for production data).

    Without ``processing_time`` the query processes what is available and
    stops (``availableNow``), which is how bounded replays and scheduled
    catch-up runs are driven; with it, the query runs continuously and
    checkpoints at that interval.

    ``conf`` holds session settings for this query only (such as
    :data:`STATE_ON_DISK`): they are set while the query starts, which is
    when it takes its copy of the session's settings, and restored after.
    The checkpoint records the state store, so a restart keeps it.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt != "parquet":
        writer = writer.format(fmt)
    else:
        writer = writer.format("parquet").option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    if not conf:
        return writer.start()
    session_conf = stream.sparkSession.conf
    before = {k: session_conf.get(k, None) for k in conf}
    for k, v in conf.items():
        session_conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                session_conf.unset(k)
            else:
                session_conf.set(k, v)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; re-raise a failure."""
    q = start(stream, checkpoint, sink, foreach_batch, output_mode, partition_by, conf=conf)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
