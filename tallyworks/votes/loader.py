"""Streaming job that validates vote messages, adds party names and appends them to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from tallyworks.ledger.reader import GroupReader
from tallyworks.ledger.store import LOADER_GROUP
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.sets import union_all
from tallyworks.sinks.batch_table import BatchTable
from tallyworks.sinks.cassandra import CassandraTable
from tallyworks.sources.folder import Folder
from tallyworks.sources.tables import is_cassandra, create_dataframe, read_table
from tallyworks.streaming.backlog import Backlog
from tallyworks.streaming.message_log import (
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
    MessageLog,
    filter_from_start_offsets,
    deduplicate_messages,
)
from tallyworks.streaming.offset_bitmap import PersistedBitmap, build_offset_bitmap
from tallyworks.streaming.pacing import Backpressure
from tallyworks.streaming.runner import (
    Batch,
    RunningStream,
    StreamOptions,
    get_state_partition_count,
    get_stream_id,
)
from tallyworks.votes.messages import (
    filter_accepted,
    check_messages,
    raise_on_verdicts,
    filter_rejected,
)
from tallyworks.votes.parties import build_party_lookup
from tallyworks.votes.schema import (
    REJECTED_MESSAGE_SCHEMA,
    STREAMED_VOTE_SCHEMA,
    VOTER_SCHEMA,
)

BATCH_METRICS_SCHEMA = "batch_no long, allowance long, messages long, seconds double"

# Placeholder stream ID for the votes that `reload_rejects` appends to the target.
RELOADS = "reloaded"


class VoteLoader:
    """Loads a message log into `target` and routes invalid messages to the dead-letter table `rejects`.

    Args:
        parties: Location of the party table. Read once per start and not refreshed while the stream runs.
        target: Parquet directory for votes and their message IDs, or a Cassandra voter table.
        rejects: Parquet directory for complete rejected messages and their verdicts.
        ledger: Location where each batch's offset ranges are saved before processing. A stream resumes from
            its checkpoint; with a new checkpoint it resumes from the ledger and skips already stored messages.
        group: Consumer group name in the ledger.
        fail_on: Verdicts that fail the batch instead of being dead-lettered, such as `Verdict.REJECTIONS`.
            No rows from a failed batch are written, and it is retried on the next start.
    """

    def __init__(
        self,
        spark: SparkSession,
        parties: str,
        target: str,
        rejects: str,
        ledger: str | None = None,
        group: str = LOADER_GROUP,
        fail_on: Sequence[str] = (),
    ):
        self.spark = spark
        self.parties = parties
        if is_cassandra(target):
            self.votes = CassandraTable(spark, target, VOTER_SCHEMA)
        else:
            self.votes = BatchTable(spark, target, STREAMED_VOTE_SCHEMA)
        self.rejects = BatchTable(spark, rejects, REJECTED_MESSAGE_SCHEMA)
        self.reader = GroupReader(spark, ledger, group)
        self.fail_on = tuple(fail_on)

    def start(self, log: MessageLog, options: StreamOptions) -> RunningStream:
        """Start loading `log` in the background."""
        start_offsets = self.reader.start_offsets(
            options, self.rejects.folder, log.redelivers
        )
        # Validate first to drop the payloads of accepted messages before the shuffle.
        validated = check_messages(
            log.subscribe(self.spark, start_offsets), self._read_parties()
        ).drop("is_object", "flaw")
        deduplicated = deduplicate_messages(validated, log, options.remember)
        with ExitStack() as exit_stack:
            stream = RunningStream(
                deduplicated,
                self._loading(start_offsets, options, exit_stack),
                options,
                summarize=self._summary,
            )
            stream.when_ended(exit_stack.pop_all().close)
        return stream

    def catch_up(
        self, backlog: Backlog, backpressure: Backpressure, options: StreamOptions
    ) -> DataFrame:
        """Drain `backlog` in batches sized by `backpressure` and return this run's batch metrics.

        Each row has a batch's size limit (`allowance`), actual size (`messages`) and duration (`seconds`).
        """
        start_offsets = self.reader.start_offsets(
            options, self.rejects.folder, reorders=False
        )
        parties = self._read_parties()
        batch_metrics = []

        def validate(messages: DataFrame) -> DataFrame:
            return check_messages(
                filter_from_start_offsets(messages, start_offsets), parties
            )

        def record_batch_metrics(batch: Batch) -> None:
            batch_limit = len(backlog.range_of(batch.number))
            seconds = batch.seconds()
            batch_metrics.append((batch.number, batch_limit, batch.size, seconds))
            backpressure.observe(batch_limit, seconds)

        with ExitStack() as exit_stack:
            load_batch = self._loading(start_offsets, options, exit_stack)
            backlog.drain(
                lambda: backpressure.allowance,
                load_batch,
                options.also_after_batch(record_batch_metrics),
                validate,
                self._summary,
            )
        return create_dataframe(self.spark, batch_metrics, BATCH_METRICS_SCHEMA)

    def reload_rejects(self) -> DataFrame:
        """Load rejected messages that are valid against the current party table and return the added votes.

        The dead-letter table retains them for auditing. This is idempotent: each message is added only once.
        """
        if not isinstance(self.votes, BatchTable):
            raise ValueError(
                "rejects can only be reloaded into a Parquet target, which keeps the messages' ids"
            )
        accepted = filter_accepted(
            check_messages(self.rejects.read().drop("verdict"), self._read_parties())
        )
        batch_number = len(self.votes.batches(RELOADS))
        self.votes.append(
            accepted.join(self.votes.read(RELOADS), MESSAGE_ID_COLUMNS, "left_anti"),
            RELOADS,
            batch_number,
        )
        return self.votes.read(RELOADS, batch_number)

    def _read_parties(self) -> LookupTable:
        return build_party_lookup(read_table(self.spark, self.parties))

    def _summary(self, validated: DataFrame) -> DataFrame:
        """Return the per-partition statistics needed before a write: size, offset range and `fail_on` count."""
        return validated.groupBy(*PARTITION_COLUMNS).agg(
            count("*").alias("size"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("verdict").isin(*self.fail_on)).alias("refusable"),
        )

    def _loading(
        self,
        start_offsets: DataFrame | None,
        options: StreamOptions,
        exit_stack: ExitStack,
    ) -> Callable[[Batch], None]:
        record_offsets, processed_offsets = self.reader.announcer(start_offsets), None
        if (
            bitmap := self._handled_by_earlier_streams(start_offsets, options)
        ) is not None:
            num_partitions = options.state_partitions or get_state_partition_count(
                self.spark
            )
            processed_offsets = exit_stack.enter_context(
                closing(PersistedBitmap(bitmap, num_partitions))
            )

        def load_batch(batch: Batch) -> None:
            # The first and last offsets of each partition are enough to derive the batch's offset ranges.
            boundary_offsets = explode(array("first_offset", "last_offset")).alias(
                "msg_offset"
            )
            record_offsets(
                replace(
                    batch,
                    rows=batch.summary.select(
                        *PARTITION_COLUMNS, boundary_offsets
                    ).coalesce(1),
                )
            )
            # Every task below reports on each state partition, and a checkpoint may pin far more partitions than cores.
            num_cores = self.spark.sparkContext.defaultParallelism
            coalesced = (
                batch.rows.coalesce(num_cores)
                if batch.rows.rdd.getNumPartitions() > num_cores
                else batch.rows
            )
            unprocessed = (
                coalesced
                if processed_offsets is None
                else processed_offsets.not_held(coalesced, batch.summary)
            )
            if any(partition.refusable for partition in batch.summary.collect()):
                raise_on_verdicts(unprocessed, self.fail_on)
            self.rejects.append(
                filter_rejected(unprocessed), batch.stream, batch.number
            )
            self.votes.append(filter_accepted(unprocessed), batch.stream, batch.number)

        return load_batch

    def _handled_by_earlier_streams(
        self, start_offsets: DataFrame | None, options: StreamOptions
    ) -> DataFrame | None:
        """Return an offset bitmap of already stored messages that are replayed due to a new checkpoint, if any."""
        bitmap_dir = Folder(self.spark, options.checkpoint) / "handled-earlier"
        stream_ids = self.rejects.streams()
        if (
            stream_ids
            and get_stream_id(self.spark, options.checkpoint) not in stream_ids
        ):
            tables = [
                table
                for table in (self.votes, self.rejects)
                if isinstance(table, BatchTable)
            ]
            stored_ids = union_all(
                *(table.read().select(*MESSAGE_ID_COLUMNS) for table in tables)
            )
            bitmap_dir.write_once(
                build_offset_bitmap(
                    filter_from_start_offsets(stored_ids, start_offsets)
                ).write.parquet
            )
        return self.spark.read.parquet(bitmap_dir.path) if bitmap_dir.exists() else None
