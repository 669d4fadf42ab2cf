import json
import os
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming import arrivals, backlog
from tallyworks.streaming.message_log import MESSAGE_SCHEMA, FileLog, KafkaLog
from tallyworks.streaming.pacing import AdaptiveStream, Backpressure, drain_capped
from tallyworks.streaming.runner import (
    STREAM_SETTINGS,
    Batch,
    RunningStream,
    StreamOptions,
)
from tests.support import (
    NOON,
    SimulatedCrash,
    Inbox,
    assert_rows_equal,
    crashing_stream_options,
    message,
    fast_stream_options,
)


def test_drain_capped_preserves_cap_and_order_after_crash(spark, at):
    offsets = {0: [3, 4, 900, 2**33, 2**33 + 1], 1: [7]}
    messages = [
        message(offset, None, part=partition)
        for partition in offsets
        for offset in reversed(offsets[partition])
    ]
    messages_df = create_dataframe(spark, messages + messages[:2], MESSAGE_SCHEMA)
    with pytest.raises(SimulatedCrash):
        drain_capped(
            messages_df,
            at("out"),
            crashing_stream_options(at("checkpoint"), after=0),
            cap=2,
        )
    delivered_df = drain_capped(
        messages_df, at("out"), fast_stream_options(at("checkpoint")), cap=2
    )

    expected = [
        (partition, offset, n // 2)
        for partition in offsets
        for n, offset in enumerate(offsets[partition])
    ]
    assert_rows_equal(
        delivered_df.select("part_no", "msg_offset", "batch_no"), expected
    )


def test_drain_capped_defaults_to_fifty_and_handles_empty_backlog(spark, at):
    messages_df = create_dataframe(
        spark, [message(offset, None) for offset in range(51)], MESSAGE_SCHEMA
    )
    delivered_df = drain_capped(
        messages_df, at("out"), fast_stream_options(at("checkpoint"))
    )
    assert_rows_equal(delivered_df.groupBy("batch_no").count(), [(0, 50), (1, 1)])
    assert drain_capped(
        messages_df.limit(0), at("none"), fast_stream_options(at("unused"))
    ).isEmpty()


def test_backlog_delivers_requested_batch_sizes_in_offset_order(spark, at, monkeypatch):
    monkeypatch.setattr(backlog, "SECTION_BITS", 10)
    hot_partition_rows = [
        message(n * n * 10**6, None, topic="hot") for n in range(1000)
    ]
    small_partition_rows = [
        message(offset, None, part=partition)
        for partition in range(1000)
        for offset in (5, 2**40)
    ]
    stored_backlog = backlog.Backlog(
        create_dataframe(
            spark,
            hot_partition_rows + small_partition_rows + hot_partition_rows[:1] * 500,
            MESSAGE_SCHEMA,
        ),
        at("backlog"),
    )
    batch_sizes = iter([1, 1500, 7, 5000, 1])
    batches = []
    for _ in range(2):
        stored_backlog.drain(
            batch_sizes.__next__,
            lambda batch: batches.append(batch.rows.collect()),
            fast_stream_options(at("checkpoint")),
        )

    assert list(map(len, batches)) == [1, 1500, 7, 1492]
    assert_rows_equal(sum(batches, []), hot_partition_rows + small_partition_rows)
    rows = sorted(
        (*row[:3], batch_id)
        for batch_id, batch_rows in enumerate(batches)
        for row in batch_rows
    )
    assert all(a[3] <= b[3] for a, b in zip(rows, rows[1:]) if a[:2] == b[:2])


def test_large_batch_transform_is_balanced_across_all_cores(spark, at):
    num_cores = spark.sparkContext.defaultParallelism
    batch_size = 2_000 * num_cores
    task_row_counts = []
    stored_backlog = backlog.Backlog(
        create_dataframe(
            spark, [message(n, None) for n in range(2 * batch_size)], MESSAGE_SCHEMA
        ),
        at("backlog"),
    )
    stored_backlog.drain(
        lambda: batch_size,
        lambda batch: task_row_counts.append(
            [row_count for _, row_count in batch.rows.groupBy("task").count().collect()]
        ),
        fast_stream_options(at("checkpoint")),
        lambda messages_df: messages_df.withColumn("task", spark_partition_id()),
    )
    assert [(len(counts), sum(counts)) for counts in task_row_counts] == [
        (num_cores, batch_size)
    ] * 2
    assert max(map(max, task_row_counts)) < 2_500


def test_file_source_limits_batch_size_by_default(spark, at, monkeypatch):
    monkeypatch.setattr(arrivals, "BATCH_BYTES_PER_CORE", 1)
    Inbox(at("log")).add_messages(*([message(n, None)] for n in range(3)))
    batch_sizes = []
    options = replace(fast_stream_options(at("checkpoint")), only_available=True)
    RunningStream(
        FileLog(at("log")).subscribe(spark),
        lambda batch: batch_sizes.append(batch.size),
        options,
    ).drain()
    assert batch_sizes == [1, 1, 1]


@dataclass(frozen=True)
class FakeUnboundedLog:
    """Fake broker that produces an unbounded message stream with offsets starting at 0."""

    limit: int = 1

    def limited_to(self, max_messages):
        return FakeUnboundedLog(max_messages)

    def subscribe(self, spark):
        rate_df = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", self.limit)
            .load()
        )
        return rate_df.select(col("value").alias("msg_offset"))


def test_adaptive_stream_adjusts_rate_limit_without_losing_messages(
    spark, at, monkeypatch
):
    runs = [
        (50, [30.0, 1.0]),
        (200, [30.0, 4.0, 3.0, 8.0]),
        (100, [0.1, 400.0]),
        (50, [30.0, 9.0, 9.0]),
    ]
    durations = [seconds for _, run_durations in runs for seconds in run_durations]
    batches = []
    stream_starts = []
    monkeypatch.setattr(Batch, "seconds", lambda batch: durations[batch.number])

    def start_stream(log, options):
        stream_starts.append((log.limit, len(batches)))
        return RunningStream(
            log.subscribe(spark),
            lambda batch: batches.append(batch.rows.collect()),
            options,
        )

    options = replace(fast_stream_options(at("checkpoint")), max_batches=len(durations))
    AdaptiveStream(
        start_stream, FakeUnboundedLog(), Backpressure(), options
    ).run_until_stopped()
    assert stream_starts == [(50, 0), (200, 2), (100, 6), (50, 8)] and len(
        batches
    ) == len(durations)
    assert all(
        len(batches[first_batch_id + 1]) == limit
        for limit, first_batch_id in stream_starts
    )
    assert_rows_equal(sum(batches, []), zip(range(sum(map(len, batches)))))


def test_backpressure_converges_below_trigger_interval_and_respects_minimum():
    backpressure = Backpressure()
    assert backpressure.allowance == 50

    def simulate_batches(rows_per_second):
        for _ in range(20):
            seconds = 1 + backpressure.allowance / rows_per_second
            backpressure.observe(backpressure.allowance, seconds)
        return seconds

    assert 3 < simulate_batches(rows_per_second=100_000) < 5
    assert 3 < simulate_batches(rows_per_second=200) < 5
    simulate_batches(rows_per_second=1)
    assert backpressure.allowance == 50


def test_stream_respects_trigger_interval_and_restores_session_config(spark, at):
    log = Inbox(at("log")).add_messages(*([message(n, None)] for n in range(4)))
    start_times = []
    assert StreamOptions(at("checkpoint")).interval == 5
    options = StreamOptions(at("checkpoint"), interval=1.5, state_partitions=3)
    RunningStream(
        log.subscribe(spark), lambda batch: start_times.append(batch.started), options
    ).drain()
    assert len(start_times) == 4 and start_times[-1] - start_times[0] > 2.5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)


def test_stream_stops_at_max_batches_and_resumes_from_checkpoint(spark, at):
    log = Inbox(at("log")).add_messages(*([message(n, None)] for n in range(3)))
    batch_ids = []
    options = replace(fast_stream_options(at("checkpoint")), max_batches=2)
    for expected_ids in ([0, 1], [0, 1, 2]):
        stream = RunningStream(
            log.subscribe(spark), lambda batch: batch_ids.append(batch.number), options
        )
        stream.drain()
        assert batch_ids == expected_ids and stream.query.exception() is None


def test_new_file_with_old_modification_time_is_read(spark, at):
    inbox, batch_sizes = Inbox(at("log")), []
    log = inbox.add_messages([message(1, None)])
    RunningStream(
        log.subscribe(spark),
        lambda batch: batch_sizes.append(batch.size),
        fast_stream_options(at("checkpoint")),
    ).drain()
    inbox.add_messages([message(2, None), message(3, None)])
    os.utime(at("log/arrival-2"), (NOON.timestamp(),) * 2)
    RunningStream(
        log.subscribe(spark),
        lambda batch: batch_sizes.append(batch.size),
        fast_stream_options(at("checkpoint")),
    ).drain()
    assert batch_sizes == [1, 2]


def test_kafka_starts_at_saved_offsets_and_defaults_to_earliest(spark):
    saved_offsets = [("t", 1, 216), ("t", 9, 5), ("other", 0, 1)]
    start_offsets_df = create_dataframe(
        spark, saved_offsets, "topic string, part_no int, start_offset long"
    )
    options = KafkaLog(
        "broker.invalid:9092", {"t": 2, "u": 1}, further_options={"minPartitions": "6"}
    ).options(start_offsets_df)
    assert options["minPartitions"] == "6"
    assert json.loads(options["startingOffsets"]) == {
        "t": {"0": -2, "1": 216},
        "u": {"0": -2},
    }
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("t,u", "150")
    assert options["kafka.isolation.level"] == "read_committed"
    assert (
        KafkaLog("broker.invalid:9092", {"t": 2})
        .limited_to(7)
        .options()["maxOffsetsPerTrigger"]
        == "7"
    )


def test_kafka_topic_partition_counts_are_optional(spark):
    log = KafkaLog("broker.invalid:9092", {"t": None, "u": None})
    assert (log.options()["subscribe"], log.options()["startingOffsets"]) == (
        "t,u",
        "earliest",
    )
    start_offsets_df = create_dataframe(
        spark,
        [("t", 1, 216), ("u", 0, 3)],
        "topic string, part_no int, start_offset long",
    )
    assert json.loads(log.options(start_offsets_df)["startingOffsets"]) == {
        "t": {"0": -2, "1": 216},
        "u": {"0": 3},
    }
    with pytest.raises(ValueError, match="NAME=PARTITIONS"):
        log.options(start_offsets_df.filter("topic = 't'"))


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    sent_at = datetime(2024, 5, 19, 12, tzinfo=timezone.utc)
    messages_df = KafkaLog.as_messages(
        create_dataframe(
            spark, [(None, "é".encode(), "t", 1, 2, sent_at)], kafka_schema
        )
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert_rows_equal(messages_df, [("t", 1, 2, NOON, None, "é")])
