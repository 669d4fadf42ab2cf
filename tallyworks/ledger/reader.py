"""Ledger integration for streams: resolve start offsets and record the offset ranges of each batch."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit
from pyspark.sql.types import StructType

from tallyworks.ledger.batches import get_delivered_ranges, aggregate_offset_ranges
from tallyworks.ledger.offsets import to_ledger_rows, format_offsets
from tallyworks.ledger.store import LOADER_GROUP, Ledger
from tallyworks.plans.lineage import cached
from tallyworks.sinks.batch_table import BatchTable
from tallyworks.sources.folder import Folder
from tallyworks.streaming.message_log import (
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
    MessageLog,
    deduplicate_messages,
)
from tallyworks.streaming.runner import (
    Batch,
    RunningStream,
    StreamOptions,
    get_stream_id,
)

logger = logging.getLogger(__name__)

RANGE_LOG_SCHEMA = "batch_no long, topic string, part_no int, from_offset long, until_offset long, messages long, offsets string"


class GroupReader:
    """Offset tracker for one consumer group.

    Without a `ledger`, it starts at the earliest offsets and only logs its ranges.
    """

    def __init__(
        self, spark: SparkSession, ledger: str | None = None, group: str = LOADER_GROUP
    ):
        self.spark = spark
        self.ledger = Ledger(spark, ledger) if ledger else None
        self.group = group

    def start_offsets(
        self, options: StreamOptions, output_dir: Folder, reorders: bool
    ) -> DataFrame | None:
        """Return the stream's start offsets: a snapshot of the ledger taken when its checkpoint was created.

        If `reorders` is set, the log may deliver messages out of order, below a saved offset. A stream that has
        lost its checkpoint therefore rewinds to the start offsets of the first stream that wrote to the same
        `output_dir`, and must skip duplicates.
        """
        if not self.ledger:
            return None
        saved_offsets = self.ledger.start_offsets(self.group)

        def read_offsets(folder: Folder) -> DataFrame:
            return self.spark.read.schema(saved_offsets.schema).parquet(folder.path)

        snapshot_dir = Folder(self.spark, options.checkpoint) / "start-offsets"
        initial_snapshot_dir = output_dir / "_first-start/offsets"
        if reorders and initial_snapshot_dir.exists():
            earliest_offset = least("start_offset", "first_offset").alias(
                "start_offset"
            )
            saved_offsets = saved_offsets.join(
                read_offsets(initial_snapshot_dir).toDF(
                    *PARTITION_COLUMNS, "first_offset"
                ),
                PARTITION_COLUMNS,
            ).select(*PARTITION_COLUMNS, earliest_offset)
        snapshot_dir.write_once(saved_offsets.write.parquet)
        if reorders:
            initial_snapshot_dir.write_once(snapshot_dir.copy_to)
        return read_offsets(snapshot_dir)

    def announcer(self, start_offsets: DataFrame | None) -> Callable[[Batch], None]:
        """Return a callback that logs and saves a batch's offset ranges. It must run before the batch is processed."""

        def record_ranges(batch: Batch) -> None:
            log_ranges(aggregate_offset_ranges(batch.rows), self.group, batch.number)
            if self.ledger:
                positions = (
                    self.ledger.next_offsets(self.group)
                    if batch.number
                    else start_offsets
                )
                self.ledger.save(
                    self.group, get_delivered_ranges(batch.rows, positions)
                )

        return record_ranges


class RangeLog(BatchTable):
    """Table of the offset ranges delivered by each micro-batch of a subscription, excluding redeliveries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, StructType.fromDDL(RANGE_LOG_SCHEMA))

    def follow(
        self, message_log: MessageLog, options: StreamOptions, group: str = LOADER_GROUP
    ) -> RunningStream:
        """Start recording the batches of `message_log`. `batch_no` counts only batches with new messages."""
        logged_batches = self.batches(get_stream_id(self.spark, options.checkpoint))
        batch_no_by_id = {
            batch_id: batch_no for batch_no, batch_id in enumerate(logged_batches)
        }

        def record_batch(batch: Batch) -> None:
            if not batch.size:
                return
            batch_no = batch_no_by_id.setdefault(batch.number, len(batch_no_by_id))
            with cached(
                aggregate_offset_ranges(batch.rows, count("*").alias("messages"))
            ) as ranges:
                log_ranges(ranges, group, batch_no)
                enriched_df = ranges.join(
                    _group_ranges_by_topic(ranges, group), "topic"
                )
                self.append(
                    enriched_df.withColumn("batch_no", lit(batch_no).cast("long")),
                    batch.stream,
                    batch.number,
                )

        return RunningStream(
            deduplicate_messages(
                message_log.subscribe(self.spark).select(*MESSAGE_ID_COLUMNS),
                message_log,
            ),
            record_batch,
            options,
        )


def log_ranges(ranges: DataFrame, group: str, batch_no: int) -> None:
    """Log one line of offset ranges per topic if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        for topic, entries, formatted_offsets in _group_ranges_by_topic(
            ranges, group
        ).toLocalIterator():
            formatted_ranges = ", ".join(
                f"partition {partition} from {start} until {end}"
                for partition, start, end in entries
            )
            logger.info(
                "group %s, batch %d, topic %s: offsets %s (%s)",
                group,
                batch_no,
                topic,
                formatted_offsets,
                formatted_ranges,
            )


def _group_ranges_by_topic(ranges: DataFrame, group: str) -> DataFrame:
    formatted_offsets = format_offsets(col("tpic_offs")).alias("offsets")
    return to_ledger_rows(ranges, group).select(
        col("nom_tpic").alias("topic"), "tpic_offs", formatted_offsets
    )
