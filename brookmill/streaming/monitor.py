"""Record backlog and throughput metrics for a streaming query that reads a topic."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent

from brookmill.functions.names import to_data_type
from brookmill.sinks.files import isolated_writer
from brookmill.sources.topics import Topic
from brookmill.storage import Location
from brookmill.streaming.control import await_all

BATCH_LOG_SCHEMA = """
    batch_id bigint, started_at timestamp, input_rows bigint, duration_ms bigint, rows_per_second double,
    backlog_rows bigint, interval_ms bigint, keeps_up boolean"""


def observe_message_count(messages: DataFrame) -> DataFrame:
    """Add an observed metric for each batch's message count, excluding other topics' rows in the same files."""
    return messages.observe("input", F.count("*").alias("messages"))


class BacklogMonitor:
    """Appends one row per completed micro-batch to the Parquet log at ``log_path``, continuing across restarts.

    ``backlog_rows`` is the number of messages beyond the batch's committed offset, and ``keeps_up`` indicates
    whether the batch finished within the trigger ``interval``. A steadily growing backlog means that the query
    needs more executors. Batches that ran unmonitored, or just before a crash, are backfilled from the retained
    checkpoint metadata; their ``input_rows`` is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        log_path: str,
        interval: str,
    ):
        self._spark = spark
        self._backlog = topic.backlog_meter(spark, checkpoint)
        self._checkpoint = Location(spark, checkpoint)
        self._log = log_path
        interval_ms_sql = (
            "SELECT unix_millis(timestamp_millis(0) + CAST(? AS INTERVAL))"
        )
        self._interval_ms = spark.sql(interval_ms_sql, [interval]).first()[0]
        self._last_batch = (
            self.read().selectExpr("coalesce(max(batch_id), -1)").first()[0]
        )

    def read(self) -> DataFrame:
        paths = [self._log] if Location(self._spark, self._log).exists() else []
        return self._spark.read.schema(BATCH_LOG_SCHEMA).parquet(*paths)

    def watch(
        self, start_query: Callable[[], StreamingQuery], timeout: float | None = None
    ) -> None:
        """Start the query, wait for it with ``await_all`` and record each batch's progress report."""
        self._record(self._unwatched_batches())
        listener = _ProgressBuffer()
        with ExitStack() as stack:
            self._spark.streams.addListener(listener)
            stack.callback(self._spark.streams.removeListener, listener)
            query = start_query()
            # The last listener events may still be in flight at termination, so also read recentProgress.
            stack.callback(
                lambda: self._record(
                    [*listener.take(query), *(p.json for p in query.recentProgress)]
                )
            )
            await_all(
                query,
                timeout=timeout,
                meanwhile=lambda: self._record(listener.take(query)),
            )

    def _unwatched_batches(self) -> Iterator[str]:
        committed_ids = (
            int(name)
            for name in (self._checkpoint / "commits").child_names()
            if name.isdigit()
        )
        for batch_id in sorted(
            batch_id for batch_id in committed_ids if batch_id > self._last_batch
        ):
            _, metadata, end_offset = (
                (self._checkpoint / f"offsets/{batch_id}").read_bytes().splitlines()
            )
            start_ms = json.loads(metadata)["batchTimestampMs"]
            duration_ms = (
                self._checkpoint / f"commits/{batch_id}"
            ).modified_millis() - start_ms
            report = {
                "batchId": batch_id,
                "timestamp": datetime.fromtimestamp(start_ms / 1000, UTC).isoformat(),
                "durationMs": {"addBatch": None, "triggerExecution": duration_ms},
                "sources": [{"endOffset": json.loads(end_offset)}],
            }
            yield json.dumps(report)

    def _record(self, reports: Iterable[str]) -> None:
        entries = []
        for progress in map(json.loads, reports):
            # Idle queries also report progress, using the id of a batch that has not run yet.
            if (
                progress["batchId"] > self._last_batch
                and "addBatch" in progress["durationMs"]
            ):
                self._last_batch = progress["batchId"]
                entries.append(self._entry(progress))
        if entries:
            table = pa.Table.from_pylist(
                entries, to_arrow_schema(to_data_type(BATCH_LOG_SCHEMA))
            )
            isolated_writer(self._spark.createDataFrame(table).coalesce(1)).parquet(
                self._log, mode="append"
            )

    def _entry(self, progress: Mapping) -> dict[str, object]:
        input_rows = (
            progress.get("observedMetrics", {})
            .get("input", {})
            .get("messages", progress.get("numInputRows"))
        )
        duration_ms = progress["durationMs"]["triggerExecution"]
        return {
            "batch_id": progress["batchId"],
            "started_at": datetime.fromisoformat(progress["timestamp"]),
            "input_rows": input_rows,
            "duration_ms": duration_ms,
            "rows_per_second": input_rows and input_rows * 1000 / max(duration_ms, 1),
            "backlog_rows": self._backlog(progress["sources"][0]),
            "interval_ms": self._interval_ms,
            "keeps_up": duration_ms <= self._interval_ms,
        }


class _ProgressBuffer(StreamingQueryListener):
    """Buffers progress reports until they are consumed, because a query only retains its last 100."""

    def __init__(self) -> None:
        self._waiting: deque[tuple[str, str]] = deque()

    def take(self, query: StreamingQuery) -> list[str]:
        drained = [self._waiting.popleft() for _ in range(len(self._waiting))]
        return [report for run_id, report in drained if run_id == query.runId]

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._waiting.append((str(event.progress.runId), event.progress.json))

    def onQueryStarted(self, event: object) -> None:
        """No-op: there is no progress to record yet."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: the monitor detects termination by awaiting the query."""
