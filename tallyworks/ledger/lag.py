"""Consumer group lag and offset audits against the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    greatest,
    lit,
    posexplode,
    when,
)

from tallyworks.functions.bits import bit_mask, bit_mask_from, bitmap_word_index
from tallyworks.ledger.batches import aggregate_offset_ranges
from tallyworks.ledger.offsets import POSITION_KEYS, get_positions, get_resume_offsets
from tallyworks.operators.running import with_running_aggregates
from tallyworks.operators.skew import fan_out_join, lookup_join

LEDGER_COLUMN_MAPPING = {"topic": "nom_tpic", "part_no": "tpic_part"}


def compute_consumer_lag(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the messages a restart would read (`pending`) and reread (`replayed`) per group and partition.

    Joining groups directly to messages would produce a row for every pair. Instead, the log is reduced to an
    offset bitmap with a running count, and each saved offset looks up a single bitmap word.
    """
    resume_offset = col("resume_offset")
    offsets_df = get_positions(ledger).select(
        *POSITION_KEYS,
        resume_offset,
        posexplode(array(resume_offset, greatest(resume_offset, "until_offset"))).alias(
            "is_until", "offset"
        ),
    )
    counts_df = _with_remaining_count(
        offsets_df, messages.withColumnsRenamed(LEDGER_COLUMN_MAPPING)
    )
    remaining = col("remaining")
    is_until = col("is_until") == 1
    return counts_df.groupBy(*POSITION_KEYS, resume_offset).agg(
        F.max(remaining).alias("pending"),
        F.sum(when(is_until, -remaining).otherwise(remaining)).alias("replayed"),
    )


def _with_remaining_count(offsets_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `remaining`: the number of distinct messages in each row's partition at or above its `offset`."""
    partition_keys = list(LEDGER_COLUMN_MAPPING.values())
    # Negate the word index so that the preceding words in the running sum hold the higher offsets.
    offsets_df = offsets_df.withColumn("word", -bitmap_word_index(col("offset")))
    offset = col("msg_offset")
    bitmap_df = (
        messages.select(
            *partition_keys,
            (-bitmap_word_index(offset)).alias("word"),
            bit_mask(offset).alias("mask"),
        )
        .union(offsets_df.select(*partition_keys, "word", lit(0)))
        .groupBy(*partition_keys, "word")
        .agg(bit_or("mask").alias("mask"))
    )
    bitmap_df = with_running_aggregates(
        bitmap_df, partition_keys, "word", sums={"above": bit_count("mask")}
    )
    remaining_in_word = bit_count(col("mask").bitwiseAND(bit_mask_from(col("offset"))))
    return lookup_join(offsets_df, bitmap_df, [*partition_keys, "word"]).withColumn(
        "remaining", col("above") + remaining_in_word
    )


def audit_offsets(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Report inconsistencies between each group's saved offsets and the log, with a `finding` for each.

    'unknown_partition': the log has no such partition. 'before_start': messages may have expired unread.
    'past_end': the group would skip future messages. 'no_offset': the group consumes the topic but has
    no saved offset for this partition, so it would restart from the earliest message.
    """
    log_ranges = aggregate_offset_ranges(messages).withColumnsRenamed(
        LEDGER_COLUMN_MAPPING
    )
    expected_df = fan_out_join(
        ledger.select("nom_grpo", "nom_tpic"), log_ranges, ["nom_tpic"]
    )
    resume_offset = col("resume_offset")
    finding = (
        when(col("from_offset").isNull(), "unknown_partition")
        .when(resume_offset.isNull(), "no_offset")
        .when(resume_offset < col("from_offset"), "before_start")
        .when(resume_offset > col("until_offset"), "past_end")
    )
    joined_df = get_resume_offsets(ledger).join(expected_df, POSITION_KEYS, "full")
    return joined_df.select(
        *POSITION_KEYS,
        finding.alias("finding"),
        resume_offset,
        col("from_offset").alias("log_start"),
        col("until_offset").alias("log_end"),
    ).filter(col("finding").isNotNull())
