"""Ledger reports over a data directory containing `offset_ledger` and `vote_messages`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.ledger import batches, lag, offsets, reset
from tallyworks.ledger.store import LOADER_GROUP, Ledger
from tallyworks.plans.lineage import create_scratch_folder
from tallyworks.sources.tables import Table
from tallyworks.votes.schema import MESSAGES

LEDGER_TABLE = Table("offset_ledger", offsets.LEDGER_SCHEMA)


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's resume offset per topic and partition."""
    return offsets.get_resume_offsets(LEDGER_TABLE.read(spark, data_dir))


def group_ranges(
    spark: SparkSession, data_dir: str, group: str = LOADER_GROUP
) -> DataFrame:
    """Return one group's saved offset ranges as rows."""
    return offsets.group_ranges(LEDGER_TABLE.read(spark, data_dir), group)


def offset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each saved set of ranges as a single line for logging."""
    formatted_offsets = offsets.format_offsets(col("tpic_offs"))
    return LEDGER_TABLE.read(spark, data_dir).select(
        *offsets.SUBSCRIPTION_KEYS, formatted_offsets.alias("offsets")
    )


def after_next_batch(
    spark: SparkSession, data_dir: str, group: str = LOADER_GROUP
) -> DataFrame:
    """Return a copy of the ledger updated with the ranges of the group's next batch."""
    ledger = _copy_ledger(spark, data_dir)
    ledger.save(
        group,
        batches.plan_next_ranges(
            MESSAGES.read(spark, data_dir), ledger.next_offsets(group)
        ),
    )
    return ledger.read()


def after_reset(
    spark: SparkSession,
    data_dir: str,
    group: str = LOADER_GROUP,
    time: str = "2024-05-19 10:00:00",
) -> DataFrame:
    """Dry-run resetting `group` to `time` on a copy of the ledger, and report what would be reprocessed or skipped."""
    ledger = _copy_ledger(spark, data_dir)
    return reset.reset_to_time(
        ledger, group, MESSAGES.read(spark, data_dir), datetime.fromisoformat(time)
    )


def _copy_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    ledger_copy = Ledger(spark, create_scratch_folder(spark, "ledger").path)
    ledger_copy.import_rows(LEDGER_TABLE.read(spark, data_dir))
    return ledger_copy


def backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges of all micro-batches needed to consume the log at the default rate limit."""
    return batches.plan_backlog_batches(MESSAGES.read(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each group would read after a restart, and how many of those would be replayed."""
    return lag.compute_consumer_lag(
        LEDGER_TABLE.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or out-of-range offsets that would make a restart skip or reprocess messages."""
    return lag.audit_offsets(
        LEDGER_TABLE.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )
