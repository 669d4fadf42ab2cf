"""Commands that load and count votes."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from tallyworks.cli import options
from tallyworks.cli.options import (
    MICRO_BATCH_OPTIONS,
    MESSAGE_LOG_OPTIONS,
    PATHS_OPTION,
    REJECTS_OPTION,
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    option,
)
from tallyworks.ledger.reader import GroupReader, RangeLog
from tallyworks.ledger.reset import reset_to_time
from tallyworks.ledger.store import LOADER_GROUP, Ledger
from tallyworks.operators.lookup import LookupTable
from tallyworks.sinks.tables import append
from tallyworks.sources.files import read_whole_files
from tallyworks.sources.tables import read_table
from tallyworks.streaming.backlog import Backlog
from tallyworks.streaming.message_log import MESSAGES_PER_BATCH
from tallyworks.streaming.pacing import AdaptiveStream, Backpressure, drain_capped
from tallyworks.votes.audits import build_pending_parties
from tallyworks.votes.files import load_files
from tallyworks.votes.live_tally import LiveTally
from tallyworks.votes.loader import VoteLoader
from tallyworks.votes.parties import build_party_lookup
from tallyworks.votes.schema import Verdict
from tallyworks.votes.traffic import TrafficCounts
from tallyworks.votes.voters import VoterTable


def load_vote_files(spark: SparkSession, args: Namespace) -> None:
    """Append votes from JSON files to a table."""
    files = read_whole_files(spark, args.paths, skip_empty=True)
    load_files(
        files, _load_party_lookup(spark, args), args.target, args.rejects, args.strict
    )


def merge_vote_files(spark: SparkSession, args: Namespace) -> None:
    """Merge votes from JSON files into the voter table, using each file's modification time as its arrival time."""
    files = read_whole_files(spark, args.paths, skip_empty=True).withColumnRenamed(
        "modified_at", "arrived_at"
    )
    VoterTable(spark, args.target).merge_files(
        files, _load_party_lookup(spark, args), args.rejects
    )


def import_voters(spark: SparkSession, args: Namespace) -> None:
    """Import voters from an earlier poll into the voter table."""
    VoterTable(spark, args.target).add_earlier_poll(read_table(spark, args.source))


def import_ledger(spark: SparkSession, args: Namespace) -> None:
    """Import saved offsets from a plain table into an offset ledger."""
    Ledger(spark, args.target).import_rows(read_table(spark, args.source))


def reset_offsets(spark: SparkSession, args: Namespace) -> None:
    """Reset a consumer group's offsets to a timestamp and show how many stored messages will be replayed or skipped."""
    messages = read_table(spark, args.source)
    options.output_result(
        reset_to_time(Ledger(spark, args.target), args.group, messages, args.time), args
    )


def stream_votes(spark: SparkSession, args: Namespace) -> None:
    """Append votes from a message log to a table with exactly-once semantics."""
    if args.backpressure and not args.kafka:
        raise ValueError(
            "--backpressure needs --kafka; for stored messages use catch-up-votes"
        )
    loader = _build_vote_loader(spark, args)
    message_log = options.build_message_log(args)
    stream_options = options.build_stream_options(args)
    if args.backpressure:
        options.follow(
            AdaptiveStream(
                loader.start, message_log, Backpressure(args.interval), stream_options
            ),
            args,
        )
    else:
        options.follow(loader.start(message_log, stream_options), args)


def register_codes(spark: SparkSession, args: Namespace) -> None:
    """Add unknown party codes from stored messages or rejects to the party table with a placeholder name."""
    append(
        build_pending_parties(
            read_table(spark, args.source), _load_party_lookup(spark, args)
        ),
        args.parties,
    )


def reload_rejects(spark: SparkSession, args: Namespace) -> None:
    """Reload messages rejected by stream-votes that are now valid against the party table."""
    options.output_result(
        VoteLoader(spark, args.parties, args.target, args.rejects).reload_rejects(),
        args,
    )


def drain_messages(spark: SparkSession, args: Namespace) -> None:
    """Copy a stored message backlog in batches with a fixed message limit per partition."""
    drain_capped(
        read_table(spark, args.source),
        args.target,
        options.build_stream_options(args),
        args.cap,
    )


def catch_up_votes(spark: SparkSession, args: Namespace) -> None:
    """Load a stored backlog of vote messages, using backpressure to size batches to the trigger interval."""
    backlog = Backlog(read_table(spark, args.source), f"{args.checkpoint}/backlog")
    ingestion_stats = _build_vote_loader(spark, args).catch_up(
        backlog, Backpressure(args.interval), options.build_stream_options(args)
    )
    options.output_result(ingestion_stats, args)


def stream_voters(spark: SparkSession, args: Namespace) -> None:
    """Update the voter table from a message log, resuming from the ledger and committing offsets to it."""
    voters = VoterTable(spark, args.target)
    message_log = options.build_message_log(args)
    stream_options = options.build_stream_options(args)
    reader = GroupReader(spark, args.ledger, args.group)
    fail_on = (*Verdict.REJECTIONS, Verdict.NO_CPF) if args.strict else args.fail_on
    options.follow(
        voters.follow(
            message_log,
            _load_party_lookup(spark, args),
            args.rejects,
            stream_options,
            reader,
            fail_on,
        ),
        args,
    )


def stream_ranges(spark: SparkSession, args: Namespace) -> None:
    """Log and store the offset ranges of each micro-batch read from the subscribed topics."""
    range_log = RangeLog(spark, args.target)
    options.follow(
        range_log.follow(
            options.build_message_log(args),
            options.build_stream_options(args),
            args.group,
        ),
        args,
    )


def stream_tally(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running vote count per party from a message log."""
    tally = LiveTally(spark, args.target)
    message_log = options.build_message_log(args)
    options.follow(
        tally.follow(
            message_log,
            _load_party_lookup(spark, args),
            options.build_stream_options(args),
            args.shards,
        ),
        args,
    )


def stream_traffic(spark: SparkSession, args: Namespace) -> None:
    """Maintain message counts per topic and five-second window from a message log."""
    counts = TrafficCounts(spark, args.target)
    options.follow(
        counts.follow(
            options.build_message_log(args), options.build_stream_options(args)
        ),
        args,
    )


def _load_party_lookup(spark: SparkSession, args: Namespace) -> LookupTable:
    return build_party_lookup(read_table(spark, args.parties))


def _build_vote_loader(spark: SparkSession, args: Namespace) -> VoteLoader:
    fail_on = Verdict.REJECTIONS if args.strict else args.fail_on
    return VoteLoader(
        spark, args.parties, args.target, args.rejects, args.ledger, args.group, fail_on
    )


PARTIES_OPTION = option(
    "--parties", required=True, help="party table: a path or cassandra:KEYSPACE.TABLE"
)
STRICT_OPTION = option(
    "--strict",
    action="store_true",
    help="fail on any bad input instead of setting it aside",
)
GROUP_OPTION = option(
    "--group", default=LOADER_GROUP, help="this reader's name in the ledger"
)
LOADER_OPTIONS = [
    PARTIES_OPTION,
    TARGET_OPTION,
    REJECTS_OPTION,
    STRICT_OPTION,
    option(
        "--fail-on",
        nargs="+",
        default=[],
        choices=Verdict.REJECTIONS,
        help="fail on just these verdicts",
    ),
    option("--ledger", help="offset ledger to resume from and to save to"),
    GROUP_OPTION,
]
CAP_OPTION = option(
    "--cap",
    type=int,
    default=MESSAGES_PER_BATCH,
    help="messages per partition and batch",
)
TIME_OPTION = option(
    "--time",
    required=True,
    type=datetime.fromisoformat,
    help="in UTC, such as 2024-05-19T10:00",
)
SHARDS_OPTION = option(
    "--shards",
    type=int,
    help="state entries, best one per 500 voters; fixed at the first start",
)
BACKPRESSURE_OPTION = option(
    "--backpressure",
    action="store_true",
    help="fit Kafka batches to the interval, not to --cap",
)

COMMANDS = {
    load_vote_files: [
        PATHS_OPTION,
        PARTIES_OPTION,
        TARGET_OPTION,
        REJECTS_OPTION,
        STRICT_OPTION,
    ],
    merge_vote_files: [PATHS_OPTION, PARTIES_OPTION, TARGET_OPTION, REJECTS_OPTION],
    import_voters: [SOURCE_OPTION, TARGET_OPTION],
    import_ledger: [SOURCE_OPTION, TARGET_OPTION],
    reset_offsets: [
        SOURCE_OPTION,
        TARGET_OPTION,
        GROUP_OPTION,
        TIME_OPTION,
        *OUTPUT_OPTIONS,
    ],
    stream_votes: [*MESSAGE_LOG_OPTIONS, BACKPRESSURE_OPTION, *LOADER_OPTIONS],
    register_codes: [SOURCE_OPTION, PARTIES_OPTION],
    reload_rejects: [PARTIES_OPTION, TARGET_OPTION, REJECTS_OPTION, *OUTPUT_OPTIONS],
    drain_messages: [SOURCE_OPTION, TARGET_OPTION, CAP_OPTION, *MICRO_BATCH_OPTIONS],
    catch_up_votes: [
        SOURCE_OPTION,
        *MICRO_BATCH_OPTIONS,
        *LOADER_OPTIONS,
        *OUTPUT_OPTIONS,
    ],
    stream_voters: [*MESSAGE_LOG_OPTIONS, *LOADER_OPTIONS],
    stream_ranges: [*MESSAGE_LOG_OPTIONS, TARGET_OPTION, GROUP_OPTION],
    stream_tally: [*MESSAGE_LOG_OPTIONS, PARTIES_OPTION, TARGET_OPTION, SHARDS_OPTION],
    stream_traffic: [*MESSAGE_LOG_OPTIONS, TARGET_OPTION],
}
