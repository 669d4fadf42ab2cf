"""Count and rank distinct messages using a bitmap of their offsets.

Each task packs 64 offsets into one integer before the shuffle. This also removes duplicate
deliveries, so these jobs shuffle about 1/64 as much data as a `distinct` on the message IDs.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, lit

from tallyworks.functions.bits import WORD_BITS, bit_mask, bitmap_word_index
from tallyworks.operators.running import with_running_aggregates
from tallyworks.streaming.message_log import PARTITION_COLUMNS


def build_offset_bitmap(messages: DataFrame) -> DataFrame:
    """Build a bitmap with one row per partition and 64-offset `word`, where `mask` marks the offsets present."""
    offset = col("msg_offset")
    return messages.groupBy(
        *PARTITION_COLUMNS, bitmap_word_index(offset).alias("word")
    ).agg(bit_or(bit_mask(offset)).alias("mask"))


def filter_not_in_bitmap(messages: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return messages whose offsets are not in `bitmap`. The bitmap grows with the log, so it is never broadcast."""
    offset = col("msg_offset")
    joined_df = messages.withColumn("word", bitmap_word_index(offset)).join(
        bitmap.hint("merge"), [*PARTITION_COLUMNS, "word"], "left"
    )
    return joined_df.filter(
        coalesce("mask", lit(0)).bitwiseAND(bit_mask(offset)) == 0
    ).select(*messages.columns)


class PersistedBitmap:
    """A bitmap from `build_offset_bitmap`, persisted for reuse across batches.

    It is read, repartitioned into `num_partitions` and sorted once, then kept on executor disks until closed.
    """

    def __init__(self, bitmap: DataFrame, num_partitions: int):
        join_keys = [*PARTITION_COLUMNS, "word"]
        self._words = (
            bitmap.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist(StorageLevel.DISK_ONLY)
        )
        end_offsets = (
            self._words.dropna()
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.max("word") * WORD_BITS + (WORD_BITS - 1))
        )
        self._ends = {
            (topic, part_no): end_offset
            for topic, part_no, end_offset in sorted(end_offsets.collect())
        }

    def not_held(self, messages: DataFrame, partition_stats: DataFrame) -> DataFrame:
        """Return messages not in the bitmap, given their `first_offset` per partition in `partition_stats`.

        Skips the shuffle if all offsets are past the end of the bitmap. Null offsets are dropped in either case.
        """
        first_offsets = (
            partition_stats.select(*PARTITION_COLUMNS, "first_offset")
            .dropna()
            .collect()
        )
        if any(
            offset <= self._ends.get((topic, part_no), -math.inf)
            for topic, part_no, offset in first_offsets
        ):
            return filter_not_in_bitmap(messages, self._words)
        return messages.filter(col("msg_offset").isNotNull())

    def close(self) -> None:
        """Unpersist the bitmap to free executor disk space."""
        self._words.unpersist()


def count_messages_per_partition(messages: DataFrame) -> DataFrame:
    """Count the distinct `messages` in each partition."""
    return (
        build_offset_bitmap(messages)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.sum(bit_count("mask")).alias("messages"))
    )


def with_preceding_message_count(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add `ahead`, the number of preceding messages in the same partition."""
    counts_per_word = build_offset_bitmap(messages).select(
        *PARTITION_COLUMNS,
        (col("word") * WORD_BITS).alias("msg_offset"),
        bit_count("mask").alias("messages"),
    )
    distinct_df = messages.distinct().withColumn("messages", lit(1))
    ranked_df = with_running_aggregates(
        distinct_df,
        PARTITION_COLUMNS,
        "msg_offset",
        {"ahead": col("messages")},
        totals_from=counts_per_word,
    )
    return ranked_df.drop("messages")
