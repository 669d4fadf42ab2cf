"""Micro-batch rate limiting, using either a fixed per-partition cap or adaptive backpressure."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tallyworks.sinks.batch_table import BatchTable
from tallyworks.streaming.backlog import Backlog
from tallyworks.streaming.message_log import (
    MESSAGE_SCHEMA,
    MESSAGES_PER_BATCH,
    MESSAGES_PER_SECOND,
    MessageLog,
)
from tallyworks.streaming.offset_bitmap import count_messages_per_partition
from tallyworks.streaming.runner import (
    BATCH_SECONDS,
    Batch,
    RunningStream,
    StreamOptions,
)

logger = logging.getLogger(__name__)

DELIVERY_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("batch_no", LongType())])


def compute_batch_cap(messages: DataFrame, num_batches: int) -> int:
    """Return the cap that drains the largest partition in `num_batches`, or the default cap if that is higher."""
    max_partition_size = (
        count_messages_per_partition(messages).agg(F.max("messages")).first()[0] or 0
    )
    return max(MESSAGES_PER_BATCH, math.ceil(max_partition_size / num_batches))


def drain_capped(
    messages: DataFrame,
    target: str,
    options: StreamOptions,
    cap: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Stream the distinct `messages` into `target` in offset order, at most `cap` per partition per batch.

    Stops once all messages are written and returns the target table: the messages with their `batch_no`.
    """
    spark = messages.sparkSession
    backlog = Backlog(messages, f"{options.checkpoint}/backlog", per_partition=True)
    target_table = BatchTable(spark, target, DELIVERY_SCHEMA)

    def write_batch(batch: Batch) -> None:
        batch_df = batch.rows.withColumn("batch_no", lit(batch.number).cast("long"))
        target_table.append(batch_df, batch.stream, batch.number)

    backlog.drain(lambda: cap, write_batch, options)
    return target_table.read()


class Backpressure:
    """Sizes each batch from the previous batch's throughput, so that processing fills most of the trigger interval.

    `allowance` is the message limit for the next batch. It starts at the equivalent of `min_rate` messages
    per second and never falls below that.
    """

    FILL = 0.8
    MAX_GROWTH = 8

    def __init__(
        self, interval: float = BATCH_SECONDS, min_rate: float = MESSAGES_PER_SECOND
    ):
        if interval <= 0:
            raise ValueError(
                "backpressure needs an interval above 0 to fit batches into"
            )
        self.interval = interval
        self.floor = math.ceil(min_rate * interval)
        self.allowance = self.floor

    def observe(self, batch_size: int, duration: float) -> None:
        """Update the limit after a batch processed `batch_size` messages in `duration` seconds."""
        target_duration = self.FILL * self.interval
        self.allowance = max(
            self.floor,
            int(
                batch_size
                * target_duration
                / max(duration, target_duration / self.MAX_GROWTH)
            ),
        )


class RateLimitedLog(MessageLog, Protocol):
    """A live message log with a configurable batch size limit, such as `KafkaLog`."""

    def limited_to(self, max_messages: int) -> MessageLog:
        """Return a copy of the log limited to `max_messages` per batch."""


class AdaptiveStream:
    """A job on a live log, rate limited by `backpressure`. It is run and stopped like a `RunningStream`.

    A query's batch limit is fixed, so changing it requires a graceful restart. Restarts take time, so they
    only happen if a batch overran the trigger interval, or was full and finished in less than half of it.
    A run's first batch never triggers one: it includes startup overhead and may have been planned under the old limit.

    Args:
        start_stream: starts the job on a log, for example `VoteLoader.start`.
    """

    # Spark rounds each partition's share of the limit down, so a full batch is slightly below the limit.
    FULL = 0.75

    def __init__(
        self,
        start_stream: Callable[[MessageLog, StreamOptions], RunningStream],
        log: RateLimitedLog,
        backpressure: Backpressure,
        options: StreamOptions,
    ):
        self._start = start_stream
        self._log = log
        self._pressure = backpressure
        self._options = replace(
            options.also_after_batch(self._adjust), max_batches=None
        )
        self._batches_left = options.max_batches or math.inf
        self._limit = 0
        self._is_settled = False
        self._running: RunningStream | None = None
        self._wants_start = True

    def drain(self) -> None:
        """Run until all available messages are processed."""
        self._run(RunningStream.drain)

    def run_until_stopped(self) -> None:
        """Block until a stop is requested or `max_batches` is reached."""
        self._run(RunningStream.run_until_stopped)

    def request_stop(self) -> None:
        """Prevent new batches from starting and return immediately."""
        self._batches_left = 0
        if self._running:
            self._running.request_stop()

    def _run(self, await_completion: Callable[[RunningStream], None]) -> None:
        while self._wants_start and self._batches_left > 0:
            self._limit = self._pressure.allowance
            self._wants_start = self._is_settled = False
            logger.info("taking up to %d messages per batch", self._limit)
            self._running = self._start(
                self._log.limited_to(self._limit), self._options
            )
            if self._batches_left <= 0:
                self._running.request_stop()
            await_completion(self._running)

    def _adjust(self, batch: Batch) -> None:
        duration = batch.seconds()
        backpressure = self._pressure
        backpressure.observe(batch.size, duration)
        limit_too_low = (
            batch.size >= self.FULL * self._limit
            and duration < backpressure.interval / 2
        )
        limit_too_high = (
            duration > backpressure.interval and backpressure.allowance < self._limit
        )
        self._wants_start = self._is_settled and (limit_too_low or limit_too_high)
        self._is_settled = True
        self._batches_left -= 1
        if self._wants_start or self._batches_left <= 0:
            batch.make_last()
