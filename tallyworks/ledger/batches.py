"""Offset ranges of micro-batches, as rows of (`topic`, `part_no`, `from_offset`, `until_offset`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, least, lit, when

from tallyworks.functions.bits import WORD_BITS, bit_mask
from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.lookup import LookupTable
from tallyworks.streaming.message_log import MESSAGES_PER_BATCH, PARTITION_COLUMNS


def aggregate_offset_ranges(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the smallest offset range covering each partition's `messages`, plus any extra `aggregates`."""
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        *aggregates,
    )


def get_delivered_ranges(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return the offset ranges of the batch that delivered `messages`.

    A partition in `start_offsets` with no messages gets an empty range at its `start_offset`; otherwise
    saving the batch would drop that partition from the ledger.
    """
    return (
        aggregate_offset_ranges(messages)
        .join(start_offsets, PARTITION_COLUMNS, "full")
        .select(
            *PARTITION_COLUMNS,
            *(
                coalesce(bound, "start_offset").alias(bound)
                for bound in ("from_offset", "until_offset")
            ),
        )
    )


def plan_next_ranges(
    messages: DataFrame, start_offsets: DataFrame, batch_size: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Plan each log partition's next range: `batch_size` offsets from its start, capped at the log end offset.

    A partition without a `start_offset` starts at its earliest message.
    """
    start = coalesce("start_offset", "from_offset")
    until = when(
        start < col("until_offset"), least(start + batch_size, "until_offset")
    ).otherwise(start)
    joined_df = aggregate_offset_ranges(messages).join(
        start_offsets, PARTITION_COLUMNS, "left"
    )
    return joined_df.select(
        *PARTITION_COLUMNS, start.alias("from_offset"), until.alias("until_offset")
    )


def plan_backlog_batches(
    messages: DataFrame, batch_size: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Split the log into ranges of `batch_size` offsets and return the non-empty ones with distinct message counts.

    Offsets are aggregated into bitmasks map-side, which deduplicates redelivered messages and shuffles about
    one row per batch instead of one per message.
    """
    log_start = col("from_offset")
    log_end = col("until_offset")
    relative_offset = col("msg_offset") - log_start
    offset_in_batch = relative_offset % batch_size
    batch_start = col("msg_offset") - offset_in_batch
    joined_df = LookupTable(
        aggregate_offset_ranges(messages), PARTITION_COLUMNS
    ).attach(messages.select(*PARTITION_COLUMNS, "msg_offset"), "inner")
    bitmap_df = joined_df.groupBy(
        *PARTITION_COLUMNS,
        integer_divide(relative_offset, batch_size).alias("batch_no"),
        batch_start.alias("from_offset"),
        (batch_start + least(lit(batch_size), log_end - batch_start)).alias(
            "until_offset"
        ),
        integer_divide(offset_in_batch, WORD_BITS).alias("word"),
    ).agg(bit_or(bit_mask(offset_in_batch)).alias("mask"))
    return bitmap_df.groupBy(
        *PARTITION_COLUMNS, "batch_no", "from_offset", "until_offset"
    ).agg(F.sum(bit_count("mask")).alias("messages"))
