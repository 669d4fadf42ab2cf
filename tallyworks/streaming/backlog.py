"""A persisted message backlog that can be streamed in variable-size batches.

Structured Streaming only supports a total batch limit that is fixed at startup. To support per-partition limits and
runtime changes, each message gets a sequence number (`turn`), and each micro-batch reads one range of those numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import LongType, StructField, StructType

from tallyworks.operators.numbering import numbered
from tallyworks.sources.folder import Folder
from tallyworks.streaming.message_log import MESSAGE_SCHEMA, PARTITION_COLUMNS
from tallyworks.streaming.offset_bitmap import with_preceding_message_count
from tallyworks.streaming.runner import Batch, RunningStream, StreamOptions

# Storage is partitioned by `turn >> SECTION_BITS`, so partition pruning limits a batch to the files near its range.
SECTION_BITS = 20
# Small enough that several tasks can read a large batch in parallel.
MESSAGES_PER_FILE = 2**17
# Fewer messages than this do not justify the overhead of a separate task.
MESSAGES_PER_TASK = 2_000
BACKLOG_SCHEMA = StructType(
    [
        *MESSAGE_SCHEMA,
        StructField("turn", LongType()),
        StructField("section", LongType()),
    ]
)


class Backlog:
    """The deduplicated messages of a log, sorted by a sequence number that follows offset order in each partition.

    The messages and each started batch's sequence range are written once under `path` and reused after a restart.

    Args:
        per_partition: whether to number each partition independently. Otherwise sequence numbers are globally unique.
    """

    def __init__(self, messages: DataFrame, path: str, per_partition: bool = False):
        def write_backlog(staging_path: str) -> None:
            log_df = messages.select(*MESSAGE_SCHEMA.names)
            if per_partition:
                sequenced_df = with_preceding_message_count(log_df).withColumnRenamed(
                    "ahead", "turn"
                )
            else:
                sequenced_df = numbered(
                    log_df.distinct(), ["msg_offset", *PARTITION_COLUMNS]
                ).withColumn("turn", col("place") - 1)
            backlog_df = sequenced_df.withColumn(
                "section", shiftright("turn", SECTION_BITS)
            ).select(*BACKLOG_SCHEMA.names)
            writer = backlog_df.sortWithinPartitions(
                "section", "turn"
            ).write.partitionBy("section")
            writer.option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(staging_path)

        self._spark = messages.sparkSession
        self._per_partition = per_partition
        messages_dir, self._ranges = (
            Folder(self._spark, path) / name for name in ("messages", "ranges")
        )
        messages_dir.write_once(write_backlog)
        self._rows = self._spark.read.schema(BACKLOG_SCHEMA).parquet(messages_dir.path)
        self.turns = self._rows.agg(F.max("turn") + 1).first()[0] or 0

    def drain(
        self,
        get_batch_limit: Callable[[], int],
        batch_handler: Callable[[Batch], None],
        options: StreamOptions,
        transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
        summarize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Stream the backlog through `transform` to `batch_handler`, `get_batch_limit()` sequence numbers per batch."""

        def fetch_batch(batch_id: int) -> DataFrame:
            if not (self._ranges / str(batch_id)).exists():
                self._begin(batch_id, get_batch_limit())
            batch_range = self.range_of(batch_id)
            partition_filter = col("section").between(
                batch_range.start >> SECTION_BITS, batch_range[-1] >> SECTION_BITS
            )
            messages = self._rows.filter(
                partition_filter
                & col("turn").between(batch_range.start, batch_range[-1])
            )
            return transform(
                self._dealt_out(messages, len(batch_range)).select(
                    *MESSAGE_SCHEMA.names
                )
            )

        def handle_until_drained(batch: Batch) -> None:
            batch_range = self.range_of(batch.number)
            if batch_range.start < self.turns:
                for callback in filter(None, (batch_handler, options.after_batch)):
                    callback(batch)
            if batch_range.stop >= self.turns:
                batch.make_last()

        trigger_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        stream_options = replace(options, after_batch=None, only_available=False)
        RunningStream(
            trigger_stream, handle_until_drained, stream_options, fetch_batch, summarize
        ).drain()

    def range_of(self, batch_id: int) -> range:
        """Return the sequence range assigned to a started batch. The last range may extend past the backlog."""
        return range(*map(int, (self._ranges / str(batch_id)).read_text().split()))

    def _dealt_out(self, messages: DataFrame, range_size: int) -> DataFrame:
        """Repartition a globally numbered batch, which spans few files and would otherwise run on only a few tasks."""
        if self._per_partition:
            return messages
        num_partitions = min(
            math.ceil(range_size / MESSAGES_PER_TASK),
            self._spark.sparkContext.defaultParallelism,
        )
        return messages.repartition(num_partitions, "turn")

    def _begin(self, batch_id: int, range_size: int) -> None:
        if range_size < 1:
            raise ValueError("a batch must be allowed at least one message")
        start = self.range_of(batch_id - 1).stop if batch_id else 0
        (self._ranges / str(batch_id)).write_text(f"{start} {start + range_size}")
