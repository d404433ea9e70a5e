"""Start streaming queries and await their termination.

Every job takes a ``trigger``: ``None`` runs micro-batches back to back, ``DRAIN`` processes all available data and
stops, and an interval such as ``"100 seconds"`` sets a processing-time trigger. Each query needs its own checkpoint
directory to resume from.
"""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brookmill.storage import Location

DRAIN = "drain"
_POLL_SECONDS = 0.2


class StreamFailed(RuntimeError):
    """Raised when a streaming query fails. Any queries awaited with it have been stopped."""

    def __init__(self, stream_name: str, cause: Exception):
        super().__init__(f"stream {stream_name} failed: {cause}")
        self.stream_name = stream_name


def configure_writer(
    writer: DataStreamWriter, name: str, checkpoint: str, trigger: str | None
) -> DataStreamWriter:
    """Set the writer's trigger, checkpoint location and a query name unique to that checkpoint."""
    writer = writer.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}")
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        return writer
    return (
        writer.trigger(availableNow=True)
        if trigger == DRAIN
        else writer.trigger(processingTime=trigger)
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    name: str,
    checkpoint: str,
    trigger: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_name)`` for each micro-batch.

    After a failure, the last batch is replayed with the same name. Batch names are unique, even across
    checkpoints, so they can be used as idempotency keys for writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Location(batch_df.sparkSession, f"{checkpoint}/metadata").read_bytes()
        )["id"]
        handler(batch_df, f"{query_id}-{batch_id:010d}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return configure_writer(writer, name, checkpoint, trigger).start()


def await_all(
    *queries: StreamingQuery,
    timeout: float | None = None,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Wait until all queries terminate or ``timeout`` seconds elapse, then stop any that are still active.

    If a query fails, stop the others and raise :class:`StreamFailed` with its name. The ``meanwhile`` callback
    runs after each polling cycle.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    active_queries = list(queries)
    try:
        while active_queries and (deadline is None or time.monotonic() < deadline):
            active_queries = [
                query for query in active_queries if not _has_terminated(query)
            ]
            meanwhile()
    finally:
        for query in active_queries:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    try:
        return query.awaitTermination(_POLL_SECONDS)
    except StreamingQueryException as error:
        raise StreamFailed(query.name, error) from error
