"""Topic sources and sinks. Kafka topics and Parquet directories expose the same six envelope columns."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from brookmill.operators.ordered import OrderedGroups
from brookmill.plans.sizes import has_too_few_files
from brookmill.sinks.files import MIB, isolated_writer
from brookmill.sources.waiting_files import FileBacklogTracker
from brookmill.storage import Location

ENVELOPE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, msg_key binary, msg_value binary"
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
KAFKA_FORMAT = "kafka"

# Default rate limits, so that a backlog is processed in micro-batches small enough for the executors to cache.
BATCH_BYTES_PER_CORE = 256 * MIB
BATCH_MESSAGES_PER_CORE = 2_000_000

# Messages published without a partition and offset are treated as partition -1, ordered by timestamp.
_PARTITION_EXPR = "coalesce(msg_partition, -1)"
_POSITION_EXPR = "coalesce(msg_offset, unix_micros(msg_timestamp))"

Offsets = Mapping[int, int]
StartPosition = Literal["earliest", "latest"]
# Takes a batch's source progress and returns the number of messages beyond its ``endOffset``.
BacklogMeter = Callable[[Mapping], int]


class Topic(ABC):
    """A topic to read from or publish to. Published DataFrames have binary ``msg_key`` and ``msg_value``."""

    name: str | None

    @abstractmethod
    def read(
        self,
        spark: SparkSession,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        """Batch-read messages, optionally from ``start`` (inclusive) to ``end`` (exclusive) in each partition."""

    @abstractmethod
    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Read messages as a stream. ``start`` only applies to the first run with a given checkpoint."""

    @abstractmethod
    def stream_unordered(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Read the same batches as :meth:`stream`, unordered within each batch so that parsing can use all cores."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages with no ordering guarantee."""

    @abstractmethod
    def publish_in_order(
        self, messages: DataFrame, sequence_column: str, partitions: int
    ) -> None:
        """Publish a batch of messages, partitioned by key and ordered by the unique ``sequence_column``."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""

    @abstractmethod
    def backlog_meter(self, spark: SparkSession, checkpoint: str) -> BacklogMeter:
        """Return a function that measures the backlog of the query using ``checkpoint``. Call it in batch order."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, such as a capture, an archive or intermediate data between two jobs.

    A directory may contain several topics; without ``name``, all its messages are read. Only :meth:`publish_in_order`
    assigns a partition and an offset to new messages. ``max_files`` limits the number of files per micro-batch.
    """

    path: str
    name: str | None = None
    max_files: int | None = None

    def read(
        self,
        spark: SparkSession,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        messages = self._own(spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path))
        if start:
            messages = _filter_by_offset(messages, start, "msg_offset >= bound")
        if end:
            messages = _filter_by_offset(messages, end, "msg_offset < bound")
        return messages

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        # The file source only accepts a directory or a glob, so a single file is passed as a glob.
        parent_dir, _, file_name = self.path.rpartition("/")
        pattern = (
            f"{parent_dir or '.'}/{{{file_name}}}"
            if Location(spark, self.path).is_file()
            else self.path
        )
        cores = spark.sparkContext.defaultParallelism
        byte_limit = {"maxBytesPerTrigger": cores * BATCH_BYTES_PER_CORE}
        limits = (
            {"maxFilesPerTrigger": self.max_files} if self.max_files else byte_limit
        )
        messages = self._own(
            spark.readStream.schema(ENVELOPE_SCHEMA).options(**limits).parquet(pattern)
        )
        if start == "earliest":
            return messages
        if start != "latest" or checkpoint is None:
            raise ValueError(
                "start is 'earliest', or 'latest' together with the stream's checkpoint"
            )
        return _filter_by_offset(
            messages,
            self._ends_at_first_start(spark, checkpoint),
            f"{_POSITION_EXPR} >= bound",
        )

    def stream_unordered(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        messages = self.stream(spark, start, checkpoint)
        if Location(spark, self.path).exists() and has_too_few_files(self.read(spark)):
            return messages.repartition(spark.sparkContext.defaultParallelism)
        return messages

    def publish(self, messages: DataFrame) -> None:
        self._append(self._enveloped(messages))

    def publish_in_order(
        self, messages: DataFrame, sequence_column: str, partitions: int
    ) -> None:
        spark = messages.sparkSession
        end_offsets = self._ends(spark) if Location(spark, self.path).exists() else {}
        assigned = messages.withColumn(
            "msg_partition", _partition_by_key(sequence_column, partitions)
        )
        numbered = OrderedGroups(
            assigned, ["msg_partition"], [sequence_column]
        ).numbered("place")
        self._append(
            self._enveloped(
                _with_offset_bound(numbered, end_offsets),
                "msg_partition",
                "coalesce(bound, 0) + place - 1",
            )
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._enveloped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def backlog_meter(self, spark: SparkSession, checkpoint: str) -> BacklogMeter:
        return FileBacklogTracker(lambda: self.read(spark), Location(spark, checkpoint))

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(F.col("topic") == self.name)
        )

    def _enveloped(
        self,
        messages: DataFrame,
        partition_expr: str = "NULL",
        offset_expr: str = "NULL",
    ) -> DataFrame:
        if self.name is None:
            raise ValueError(f"publishing to {self.path} needs a topic name")
        return messages.select(
            F.lit(self.name).alias("topic"),
            F.expr(partition_expr).cast("int").alias("msg_partition"),
            F.expr(offset_expr).cast("long").alias("msg_offset"),
            F.current_timestamp().alias("msg_timestamp"),
            "msg_key",
            "msg_value",
        )

    def _append(self, envelopes: DataFrame) -> None:
        if Location(envelopes.sparkSession, self.path).is_stream_output():
            raise ValueError(
                f"{self.path} is written by a stream and cannot take batch writes"
            )
        isolated_writer(envelopes).parquet(self.path, mode="append")

    def _ends(self, spark: SparkSession) -> dict[int, int]:
        return dict(
            self.read(spark)
            .groupBy(F.expr(_PARTITION_EXPR))
            .agg(F.expr(f"max({_POSITION_EXPR}) + 1"))
            .collect()
        )

    def _ends_at_first_start(
        self, spark: SparkSession, checkpoint: str
    ) -> dict[int, int]:
        offsets_file = Location(spark, checkpoint) / "start-offsets.json"
        if not offsets_file.exists():
            offsets_file.write_json(self._ends(spark))
        return {
            int(partition): end for partition, end in offsets_file.read_json().items()
        }


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic accessed through Spark's Kafka connector, which must be on the classpath.

    ``options`` are passed to the connector unchanged, for example ``kafka.security.protocol`` or
    ``maxOffsetsPerTrigger``. They may contain secrets and are never printed. Explicit start and end offsets must
    cover every partition of the topic.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        options = self.source_options(start or "earliest", end or "latest")
        return _from_kafka(spark.read.format(KAFKA_FORMAT).options(**options).load())

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        limit = spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        options = {"maxOffsetsPerTrigger": limit, **self.source_options(start)}
        return _from_kafka(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def stream_unordered(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        # When partitions are few or skewed, the connector splits them into offset ranges without a shuffle.
        options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }
        return replace(self, options=options).stream(spark, start, checkpoint)

    def publish(self, messages: DataFrame) -> None:
        _to_kafka(messages).write.format(KAFKA_FORMAT).options(
            **self.sink_options()
        ).save(mode="append")

    def publish_in_order(
        self, messages: DataFrame, sequence_column: str, partitions: int
    ) -> None:
        # Brokers assign offsets in arrival order, so ordering requires exactly one producer per partition.
        assigned = messages.withColumn(
            "partition", _partition_by_key(sequence_column, partitions)
        )
        ordered = assigned.repartitionById(
            partitions, "partition"
        ).sortWithinPartitions(sequence_column)
        _to_kafka(ordered, "partition").write.format(KAFKA_FORMAT).options(
            **self.sink_options()
        ).save(mode="append")

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _to_kafka(messages)
            .writeStream.format(KAFKA_FORMAT)
            .options(**self.sink_options())
        )

    def backlog_meter(self, spark: SparkSession, checkpoint: str) -> BacklogMeter:
        def compute_backlog(source_progress: Mapping) -> int:
            end_offsets = source_progress["endOffset"][self.name]
            latest_offsets = (
                source_progress.get("latestOffset") or source_progress["endOffset"]
            )[self.name]
            return sum(
                latest - end_offsets.get(partition, 0)
                for partition, latest in latest_offsets.items()
            )

        return compute_backlog

    def source_options(
        self, start: Offsets | StartPosition, end: Offsets | StartPosition | None = None
    ) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        for option, position in (("startingOffsets", start), ("endingOffsets", end)):
            if position is not None:
                options[option] = (
                    position
                    if isinstance(position, str)
                    else json.dumps({self.name: position})
                )
        return {**options, **self.options}

    def sink_options(self) -> dict[str, str]:
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **producer_options,
            **self.options,
        }


def open_topic(address: str) -> Topic:
    """Create a topic from ``kafka://host:port/name?option=value`` or ``<directory>?name=...&max_files=...``."""
    base_uri, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if base_uri.startswith("kafka://"):
        parts = urlsplit(base_uri)
        return KafkaTopic(parts.netloc, parts.path.strip("/"), options)
    name = options.pop("name", None)
    max_files = options.pop("max_files", None)
    if options:
        raise ValueError(f"unknown options for a folder topic: {sorted(options)}")
    return FolderTopic(base_uri, name, int(max_files) if max_files else None)


def _with_offset_bound(messages: DataFrame, offsets: Offsets) -> DataFrame:
    """Add a ``bound`` column with the offset given for each message's partition, or null if there is none."""
    columns = {"_lane": list(offsets), "bound": list(offsets.values())}
    bounds = messages.sparkSession.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    return messages.join(bounds, F.expr(f"{_PARTITION_EXPR} = _lane"), "left").drop(
        "_lane"
    )


def _filter_by_offset(
    messages: DataFrame, offsets: Offsets, condition: str
) -> DataFrame:
    return (
        _with_offset_bound(messages, offsets)
        .filter(f"bound IS NULL OR {condition}")
        .drop("bound")
    )


def _partition_by_key(sequence_column: str, partitions: int) -> Column:
    """Compute a partition id by hashing the message key. Messages with a null key are distributed evenly."""
    hash_value = F.when(F.isnull("msg_key"), F.xxhash64(sequence_column)).otherwise(
        F.xxhash64("msg_key")
    )
    return F.pmod(hash_value, partitions).cast("int")


def _from_kafka(records: DataFrame) -> DataFrame:
    renamed = (
        f"`{name}` AS msg_{name}"
        for name in ("partition", "offset", "timestamp", "key", "value")
    )
    return records.selectExpr("topic", *renamed)


def _to_kafka(messages: DataFrame, *extra_columns: str) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), *extra_columns
    )
