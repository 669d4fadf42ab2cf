"""Vote reports over a data directory containing `vote_messages`, `vote_files`, `parties` and `voters`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.lookup import LookupTable
from tallyworks.plans.lineage import create_scratch_folder
from tallyworks.sinks.tables import export
from tallyworks.streaming import pacing
from tallyworks.streaming.backlog import Backlog
from tallyworks.streaming.message_log import MESSAGE_ID_COLUMNS
from tallyworks.streaming.runner import StreamOptions
from tallyworks.votes import (
    audits,
    files,
    history,
    messages,
    parties,
    share_model,
    tally,
    voters,
)
from tallyworks.votes.loader import VoteLoader
from tallyworks.votes.schema import FILES, MESSAGES, PARTIES, VOTERS


def _load_party_lookup(spark: SparkSession, data_dir: str) -> LookupTable:
    return parties.build_party_lookup(PARTIES.read(spark, data_dir))


def _read_messages_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return MESSAGES.read(spark, data_dir), FILES.read(spark, data_dir)


def party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved name and the number of distinct names for each party code."""
    return parties.party_names(PARTIES.read(spark, data_dir))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for each uploaded file."""
    return files.get_file_verdicts(
        files.validate_files(
            FILES.read(spark, data_dir), _load_party_lookup(spark, data_dir)
        )
    )


def message_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the validation verdict for each message."""
    return messages.validate_messages(
        MESSAGES.read(spark, data_dir), _load_party_lookup(spark, data_dir), strict
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party codes in the log that would fail a strict load."""
    return audits.find_unknown_codes(
        MESSAGES.read(spark, data_dir), _load_party_lookup(spark, data_dir)
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, offset gaps and late messages in each log partition."""
    return audits.compute_partition_health(MESSAGES.read(spark, data_dir))


def repeat_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voter IDs that appear in more than one message."""
    return audits.find_repeat_voters(MESSAGES.read(spark, data_dir))


def station_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by station and reason to identify faulty producers."""
    return audits.count_station_rejections(
        MESSAGES.read(spark, data_dir), _load_party_lookup(spark, data_dir)
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap of voter IDs across files, messages and the voter table."""
    messages_df, files_df = _read_messages_and_files(spark, data_dir)
    return audits.reconcile_sources(files_df, messages_df, VOTERS.read(spark, data_dir))


def poll_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote counts and shares per party across files and messages, counting one vote per voter."""
    party_lookup = _load_party_lookup(spark, data_dir)
    return tally.tally(
        tally.resolve_voter_choices(
            *_read_messages_and_files(spark, data_dir), party_lookup
        ),
        party_lookup,
    )


def party_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters by their party in the previous poll and their party in the current one."""
    choices = tally.resolve_voter_choices(
        *_read_messages_and_files(spark, data_dir), _load_party_lookup(spark, data_dir)
    )
    return tally.count_party_switches(choices, VOTERS.read(spark, data_dir))


def station_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading party at each station."""
    return tally.get_station_winners(
        MESSAGES.read(spark, data_dir), _load_party_lookup(spark, data_dir)
    )


def party_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each party's stored voters by gender and age."""
    return voters.summarize_party_demographics(VOTERS.read(spark, data_dir))


def voter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 voter history, write it to a scratch table and read it back."""
    votes = messages.parse_accepted_votes(
        MESSAGES.read(spark, data_dir), _load_party_lookup(spark, data_dir)
    )
    versions = history.build_change_history(VOTERS.read(spark, data_dir), votes)
    return export(
        versions, (create_scratch_folder(spark, "voter-history") / "versions").path
    )


def party_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's vote share by gender and age, training on voters outside the holdout set."""
    return share_model.fit_shares(
        VOTERS.read(spark, data_dir).filter(~share_model.is_held_out())
    )


def capped_deliveries(
    spark: SparkSession, data_dir: str, num_batches: int = 8
) -> DataFrame:
    """Drain the log with a rate limit sized for `num_batches` micro-batches and return each message's batch."""
    messages_df = MESSAGES.read(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "capped-drain")
    options = StreamOptions((scratch_dir / "checkpoint").path, interval=0)
    delivered = pacing.drain_capped(
        messages_df,
        (scratch_dir / "delivered").path,
        options,
        pacing.compute_batch_cap(messages_df, num_batches),
    )
    return delivered.select(*MESSAGE_ID_COLUMNS, "msg_key", "batch_no")


def adaptive_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log with adaptive backpressure and return the size and duration of each micro-batch."""
    messages_df = MESSAGES.read(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "catch-up")
    backlog = Backlog(messages_df, (scratch_dir / "backlog").path)
    loader = VoteLoader(
        spark,
        PARTIES.path(data_dir),
        (scratch_dir / "votes").path,
        (scratch_dir / "rejects").path,
    )
    return loader.catch_up(
        backlog,
        pacing.Backpressure(),
        StreamOptions((scratch_dir / "checkpoint").path, interval=0),
    )
