"""Monitor message volume and parse failures in the vote stream."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tallyworks.functions.json import is_malformed
from tallyworks.functions.text import is_blank
from tallyworks.sinks.keyed_table import BUCKET_COUNT_THRESHOLD, KeyedTable
from tallyworks.streaming.message_log import (
    MESSAGE_ID_COLUMNS,
    MessageLog,
    deduplicate_messages,
)
from tallyworks.streaming.runner import RunningStream, StreamOptions

WINDOW_COUNT_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("window_start", TimestampNTZType())
    .add("messages", LongType())
    .add("unparsable", LongType())
)


class TrafficCounts(KeyedTable):
    """Persisted counts of distinct messages per topic and event-time window.

    Producer clocks can lag by hours, so windows never close: a late message updates its original window.
    """

    def __init__(self, spark: SparkSession, path: str, window: str = "5 seconds"):
        super().__init__(
            spark,
            path,
            WINDOW_COUNT_SCHEMA,
            ["topic", "window_start"],
            buckets=BUCKET_COUNT_THRESHOLD,
        )
        self.window = window

    def follow(self, log: MessageLog, options: StreamOptions) -> RunningStream:
        """Start a streaming query that upserts windowed message counts from `log`."""
        value = col("msg_value")
        flagged_messages = log.subscribe(self.spark).select(
            *MESSAGE_ID_COLUMNS,
            F.window("sent_at", self.window)["start"].alias("window_start"),
            (is_blank(value) | is_malformed(value)).alias("is_unparsable"),
        )
        counts = (
            deduplicate_messages(
                flagged_messages, log, options.remember, then_aggregated=True
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("messages"),
                count_if("is_unparsable").alias("unparsable"),
            )
        )
        return RunningStream(counts, lambda batch: self.upsert(batch.rows), options)
