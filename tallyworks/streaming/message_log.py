"""Streaming sources for partitioned message logs. Every source returns rows that match `MESSAGE_SCHEMA`."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyworks.operators.lookup import LookupTable
from tallyworks.streaming.arrivals import create_file_stream_reader, deduplicate_stream
from tallyworks.streaming.seen_offsets import deduplicate_by_offset

MESSAGE_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("part_no", IntegerType())
    .add("msg_offset", LongType())
    .add("sent_at", TimestampNTZType())
    .add("msg_key", StringType())
    .add("msg_value", StringType())
)
PARTITION_COLUMNS = ["topic", "part_no"]
MESSAGE_ID_COLUMNS = [*PARTITION_COLUMNS, "msg_offset"]

# Default rate limit: 10 messages per second per partition, with a 5-second batch interval.
MESSAGES_PER_SECOND = 10
MESSAGES_PER_BATCH = 50

KAFKA_EARLIEST = -2


def filter_from_start_offsets(
    messages: DataFrame, start_offsets: DataFrame | None
) -> DataFrame:
    """Keep messages at or after their partition's `start_offset`. Partitions without one are kept in full."""
    if start_offsets is None:
        return messages
    offset = col("msg_offset")
    joined_df = LookupTable(start_offsets, PARTITION_COLUMNS).attach(messages)
    return joined_df.filter(offset >= coalesce("start_offset", offset)).select(
        *messages.columns
    )


class MessageLog(Protocol):
    """A message source. `redelivers` is true if it can deliver the same message to a stream more than once."""

    redelivers: ClassVar[bool]

    def subscribe(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from each partition's `start_offset`, or from its earliest offset if none is given."""


def deduplicate_messages(
    messages: DataFrame,
    log: MessageLog,
    retention: str | None = None,
    then_aggregated: bool = False,
) -> DataFrame:
    """Deduplicate the messages streamed from `log`. State is only kept if the log can redeliver messages."""
    if not log.redelivers:
        return messages
    return (
        deduplicate_stream(messages, MESSAGE_ID_COLUMNS, retention)
        if retention
        else deduplicate_by_offset(messages, then_aggregated)
    )


@dataclass(frozen=True)
class FileLog:
    """A message log backed by a directory of Parquet files, read oldest file first."""

    redelivers: ClassVar[bool] = True

    path: str
    topics: Sequence[str] = ()
    files_per_batch: int | None = None

    def subscribe(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from `topics`, or from all topics if none are specified."""
        messages = create_file_stream_reader(
            spark, MESSAGE_SCHEMA, self.files_per_batch
        ).parquet(self.path)
        if self.topics:
            messages = messages.filter(col("topic").isin(*self.topics))
        return filter_from_start_offsets(messages, start_offsets)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka source with `read_committed` isolation. Requires the `spark-sql-kafka-0-10` package on the classpath.

    Attributes:
        partitions: maps each topic to its partition count, or to None to subscribe by name only. When resuming,
            Spark requires a starting offset for every partition, so None infers the count from the saved offsets.
        messages_per_partition: the batch limit divided by the number of known partitions, or None for no limit.
        further_options: extra reader options, for example `kafka.security.protocol`.
    """

    redelivers: ClassVar[bool] = False

    servers: str
    partitions: Mapping[str, int | None]
    messages_per_partition: int | None = MESSAGES_PER_BATCH
    further_options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from Kafka. Spark only uses `start_offsets` when the checkpoint is new."""
        return self.as_messages(
            spark.readStream.format("kafka")
            .options(**self.options(start_offsets))
            .load()
        )

    def limited_to(self, max_messages: int) -> KafkaLog:
        """Return a copy limited to `max_messages` per batch, overriding `messages_per_partition`."""
        return replace(
            self,
            further_options={
                **self.further_options,
                "maxOffsetsPerTrigger": str(max_messages),
            },
        )

    def options(self, start_offsets: DataFrame | None = None) -> dict[str, str]:
        """Build the Kafka reader options. Spark splits the batch limit in proportion to each partition's lag."""
        saved_offsets = {topic: {} for topic in self.partitions}
        for row in (
            []
            if start_offsets is None
            else start_offsets.filter(
                col("topic").isin(*saved_offsets)
            ).toLocalIterator()
        ):
            saved_offsets[row.topic][row.part_no] = row.start_offset
        partition_counts = {
            topic: count or max(saved_offsets[topic], default=-1) + 1
            for topic, count in self.partitions.items()
        }
        offsets = {
            topic: {
                n: saved_offsets[topic].get(n, KAFKA_EARLIEST)
                for n in range(partition_counts[topic])
            }
            for topic in saved_offsets
        }
        is_resuming = any(saved_offsets.values())
        if is_resuming and not all(partition_counts.values()):
            raise ValueError(
                "to resume beside a topic without saved offsets, give that topic as NAME=PARTITIONS"
            )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": ",".join(saved_offsets),
            "startingOffsets": json.dumps(offsets) if is_resuming else "earliest",
        }
        if self.messages_per_partition:
            num_partitions = sum(max(count, 1) for count in partition_counts.values())
            options["maxOffsetsPerTrigger"] = str(
                self.messages_per_partition * num_partitions
            )
        return options | dict(self.further_options)

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
        kafka_columns = ("topic", "partition", "offset", "timestamp", "key", "value")
        column_mapping = zip(kafka_columns, MESSAGE_SCHEMA, strict=True)
        return records.select(
            *(
                col(source).cast(target.dataType).alias(target.name)
                for source, target in column_mapping
            )
        )
