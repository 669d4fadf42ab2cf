"""Start, drain and gracefully stop micro-batch jobs."""

from __future__ import annotations

import logging
import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.lineage import cached
from tallyworks.session import default_settings, get_unset_settings, session_settings
from tallyworks.sources.files import listing_settings
from tallyworks.sources.folder import Folder

logger = logging.getLogger(__name__)

BATCH_SECONDS = 5.0
POLL_SECONDS = 0.05
WAKE_SECONDS = 1

# Streaming defaults. Values already set on the session take precedence.
STREAM_SETTINGS = {
    # State grows with the number of keys seen, so keep it on disk and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards against a watermark dropping rows between stateful operators. These jobs don't use event time.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # Batches are only cached for seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. After a failure, it is replayed with the same `stream`, `number` and rows.

    Calling `make_last` stops the stream gracefully once this batch is committed.
    """

    rows: DataFrame
    stream: str
    number: int
    size: int
    started: float
    make_last: Callable[[], None]
    summary: DataFrame | None = None

    def seconds(self) -> float:
        """Return the seconds elapsed since the batch started."""
        return time.monotonic() - self.started


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    Attributes:
        checkpoint: shared directory for progress and state; a restarted job resumes from it.
        interval: trigger interval in seconds; 0 runs batches back to back.
        state_partitions: state partition count, fixed on the first run; defaults to `get_state_partition_count`.
        after_batch: callback invoked after a batch is written and before it is committed.
        remember: how long IDs are retained for deduplication, such as '2 days'; indefinitely by default.
        max_batches: stop gracefully after this many batches; the next run resumes from there.
        only_available: process only the input available at startup, in back-to-back batches, then stop.
    """

    checkpoint: str
    interval: float = BATCH_SECONDS
    state_partitions: int | None = None
    after_batch: Callable[[Batch], None] | None = None
    remember: str | None = None
    max_batches: int | None = None
    only_available: bool = False

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        if self.only_available:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.interval * 1000)} milliseconds"}

    def also_after_batch(self, callback: Callable[[Batch], None]) -> StreamOptions:
        """Return a copy of the options with `callback` chained after any existing `after_batch` callback."""

        def run_callbacks(batch: Batch) -> None:
            if self.after_batch:
                self.after_batch(batch)
            callback(batch)

        return replace(self, after_batch=run_callbacks)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions to use: the shuffle partition count, capped at the number of cores.

    Every task that processes a batch reports a metric for each state partition, so the total task result size grows
    quadratically with this number. With dynamic allocation, the cap is the cluster's maximum core count.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    limit_keys = (
        "spark.dynamicAllocation.maxExecutors",
        "spark.executor.cores",
        "spark.cores.max",
    )
    max_executors, executor_cores, max_cores = (
        int(spark.conf.get(key, None) or shuffle_partitions) for key in limit_keys
    )
    return min(shuffle_partitions, max_executors * executor_cores, max_cores)


def get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create a stream ID that is stable for the lifetime of the checkpoint."""
    identity_dir = Folder(spark, checkpoint) / "identity"
    if not identity_dir.names():
        (identity_dir / str(uuid.uuid4())).create()
    return identity_dir.names()[0]


class RunningStream:
    """A running streaming query that passes each micro-batch of `rows` to `batch_handler`.

    Each batch is cached and counted first, so upstream state is updated exactly once, whether the handler
    reads the batch many times or not at all. Aggregations emit only updated rows.

    If `fetch_batch` is set, the stream only triggers batches, and `fetch_batch(batch_id)` supplies their rows.

    If `summarize` is set, a batch's `summary` and count are computed in one pass. `summarize(rows)` must aggregate all
    rows into a few, each with its input row count in `size`. The result is collected, so using it causes no rescan.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_handler: Callable[[Batch], None],
        options: StreamOptions,
        fetch_batch: Callable[[int], DataFrame] | None = None,
        summarize: Callable[[DataFrame], DataFrame] | None = None,
    ):
        spark = rows.sparkSession
        self._fetch = fetch_batch
        self._summarize = summarize
        self._started = threading.Event()
        self.id = get_stream_id(spark, options.checkpoint)
        self._steps = [
            callback for callback in (batch_handler, options.after_batch) if callback
        ]
        self._admission = threading.RLock()
        self._stopping = False
        self._batches_left = options.max_batches or math.inf
        self._last_begun: int | None = None
        self._failure: Exception | None = None

        settings = get_unset_settings(spark, STREAM_SETTINGS)
        settings["spark.sql.shuffle.partitions"] = str(
            options.state_partitions or get_state_partition_count(spark)
        )
        with session_settings(spark, settings), ExitStack() as exit_stack:
            # File sources list each batch's files using this session, not the query's cloned session.
            exit_stack.enter_context(default_settings(spark, listing_settings(spark)))
            self.query = (
                rows.writeStream.outputMode("update")
                .foreachBatch(self._run_batch)
                .option("checkpointLocation", options.checkpoint)
                .trigger(**options.trigger())
                .start()
            )
            self._while_running = exit_stack.pop_all()
        self._started.set()

    def drain(self) -> None:
        """Process all available input, then stop. Re-raises the original exception if a batch fails.

        If the source receives data continuously, this only terminates with `StreamOptions.only_available`.
        """
        with self._own_errors():
            try:
                self.query.processAllAvailable()
            finally:
                self.stop()

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Wait for the stream to terminate and return whether it has. Re-raises a failed batch's exception."""
        with self._own_errors():
            try:
                self.query.awaitTermination(timeout_seconds)
            finally:
                if is_terminated := not self.query.isActive:
                    self._while_running.close()
        return is_terminated

    def run_until_stopped(self) -> None:
        """Block until a stop is requested or `max_batches` is reached. Re-raises a failed batch's exception."""
        while not self.wait(WAKE_SECONDS):
            if self._stopping:
                self.stop()

    def request_stop(self) -> None:
        """Prevent new batches from starting. Returns immediately, so it can be called from a signal handler."""
        with self._admission:
            self._stopping = True

    def stop(self) -> None:
        """Stop the query gracefully, letting the in-flight batch commit without starting another."""
        self.request_stop()
        while self.query.isActive and not self._is_recorded(self._last_begun):
            time.sleep(POLL_SECONDS)
        self.query.stop()
        self._while_running.close()

    def when_ended(self, callback: Callable[[], object]) -> None:
        """Register `callback` to release resources shared across batches once `stop` or `wait` detects termination."""
        self._while_running.callback(callback)

    def _is_recorded(self, batch_id: int | None) -> bool:
        if batch_id is None:
            return True
        progress = self.query.lastProgress
        if progress is None:
            return False
        # An idle query reports the ID of its next batch, but without an `addBatch` duration.
        return progress.batchId > batch_id or (
            progress.batchId == batch_id and "addBatch" in progress.durationMs
        )

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        with self._admission:
            if should_run := not self._stopping:
                self._last_begun = batch_id
                self._batches_left -= 1
                self._stopping = self._batches_left == 0
        if not should_run:
            self._turn_away(rows.sparkSession)
        start_time = time.monotonic()
        try:
            with cached(self._fetch(batch_id) if self._fetch else rows) as rows:
                row_count, summary = self._size_and_summary(rows)
                batch = Batch(
                    rows,
                    self.id,
                    batch_id,
                    row_count,
                    start_time,
                    self.request_stop,
                    summary,
                )
                for callback in self._steps:
                    callback(batch)
            logger.info(
                "stream %s, batch %d: %d rows in %.1f s",
                self.id,
                batch_id,
                batch.size,
                batch.seconds(),
            )
        except Exception as error:
            self._failure = error
            raise

    def _size_and_summary(self, rows: DataFrame) -> tuple[int, DataFrame | None]:
        if not self._summarize:
            return rows.count(), None
        summary = self._summarize(rows)
        arrow_table = summary.toArrow()
        return sum(arrow_table["size"].to_pylist()), rows.sparkSession.createDataFrame(
            arrow_table, summary.schema
        )

    def _turn_away(self, spark: SparkSession) -> NoReturn:
        """Defer the batch to the next run. Returning would commit it, and raising would be logged as a failure.

        Instead, stop the query from another thread while this one sleeps in the JVM until Spark interrupts it.
        """
        self._started.wait()
        threading.Thread(target=self.query.stop, daemon=True).start()
        try:
            while True:
                spark._jvm.java.lang.Thread.sleep(1000 * WAKE_SECONDS)
        except Py4JJavaError as interrupt_error:
            # Clear the trace: Spark detects interrupts with a regex that causes a stack overflow on long traces.
            empty_stack_trace = spark.sparkContext._gateway.new_array(
                spark._jvm.java.lang.StackTraceElement, 0
            )
            interrupt_error.java_exception.setStackTrace(empty_stack_trace)
            raise

    @contextmanager
    def _own_errors(self) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException:
            if self._failure is not None:
                raise self._failure from None
            raise
