"""Shared CLI option groups and the helpers that apply them."""

from __future__ import annotations

import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.plans.explain import get_plan_text
from tallyworks.sinks.tables import export
from tallyworks.streaming.message_log import (
    MESSAGES_PER_BATCH,
    FileLog,
    KafkaLog,
    MessageLog,
)
from tallyworks.streaming.pacing import AdaptiveStream
from tallyworks.streaming.runner import BATCH_SECONDS, RunningStream, StreamOptions

Option = Callable[[ArgumentParser], object]


def option(*flags: str, **kwargs) -> Option:
    """Define an option that commands can share. Takes the same arguments as `ArgumentParser.add_argument`."""
    return lambda command: command.add_argument(*flags, **kwargs)


def name_and_value(text: str) -> tuple[str, str]:
    """Split an argument of the form NAME=VALUE."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


PATHS_OPTION = option(
    "paths", nargs="*", metavar="PATH", help="files, folders or globs"
)
SOURCE_OPTION = option("--source", required=True, help="folder or table to read")
TARGET_OPTION = option("--target", required=True, help="where the result is stored")
REJECTS_OPTION = option(
    "--rejects", required=True, help="side table for what cannot be loaded"
)

OUTPUT_OPTIONS = [
    option(
        "--output", help="write the result to this new folder instead of showing it"
    ),
    option("--rows", type=int, default=20, help="how many rows to show"),
    option(
        "--explain",
        action="store_true",
        help="print the result's schema and plans instead of its rows",
    ),
]


def output_result(df: DataFrame, args: Namespace) -> None:
    """Show, write or explain `df` according to the `OUTPUT_OPTIONS` arguments."""
    if args.explain:
        df.printSchema()
        print(get_plan_text(df, "extended"))
    elif args.output:
        export(df, args.output)
    else:
        df.show(args.rows, truncate=False)


MICRO_BATCH_OPTIONS = [
    option(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    ),
    option(
        "--interval", type=float, default=BATCH_SECONDS, help="seconds between batches"
    ),
    option(
        "--state-partitions",
        type=int,
        help="tasks that hold state; fixed at the first start",
    ),
    option(
        "--remember", help="how long to recognise a repeated delivery, such as '2 days'"
    ),
    option("--max-batches", type=int, help="stop after this many batches"),
]
STREAM_OPTIONS = [
    *MICRO_BATCH_OPTIONS,
    option(
        "--files-per-batch", type=int, help="take at most this many files per batch"
    ),
    option(
        "--drain",
        action="store_true",
        help="take the input that is there now, then stop",
    ),
]


def build_stream_options(args: Namespace) -> StreamOptions:
    """Build `StreamOptions` from the `MICRO_BATCH_OPTIONS` or `STREAM_OPTIONS` arguments."""
    return StreamOptions(
        checkpoint=args.checkpoint,
        interval=args.interval,
        state_partitions=args.state_partitions,
        remember=args.remember,
        max_batches=args.max_batches,
        only_available="drain" in args and args.drain,
    )


def follow(stream: RunningStream | AdaptiveStream, args: Namespace) -> None:
    """Drain the stream, or run it until SIGINT or SIGTERM and stop gracefully after the current batch."""
    if args.drain:
        stream.drain()
        return
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stream.request_stop())
        for signum in stop_signals
    }
    try:
        stream.run_until_stopped()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _add_log_source_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder in which Parquet files of messages arrive"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )


MESSAGE_LOG_OPTIONS = [
    _add_log_source_options,
    option(
        "--topics",
        nargs="+",
        default=[],
        help="topic names; for Kafka also NAME=PARTITIONS",
    ),
    option(
        "--cap",
        type=int,
        help=f"Kafka messages per partition and batch: {MESSAGES_PER_BATCH}, or 0 for all",
    ),
    option(
        "--kafka-options",
        nargs="+",
        type=name_and_value,
        default=[],
        metavar="NAME=VALUE",
    ),
    *STREAM_OPTIONS,
]


def build_message_log(args: Namespace) -> MessageLog:
    """Build a file or Kafka message log from the `MESSAGE_LOG_OPTIONS` arguments."""
    if args.source:
        if args.cap is not None:
            raise ValueError(
                "--cap needs --kafka; for stored messages use drain-messages"
            )
        return FileLog(args.source, args.topics, args.files_per_batch)
    topics = {
        name: int(count) if count else None
        for name, _, count in (topic.partition("=") for topic in args.topics)
    }
    if not topics:
        raise ValueError("with --kafka, give --topics")
    return KafkaLog(
        args.kafka,
        topics,
        MESSAGES_PER_BATCH if args.cap is None else args.cap,
        dict(args.kafka_options),
    )
