"""Reset a consumer group's offsets to a timestamp, to reprocess or skip part of the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyworks.ledger.batches import aggregate_offset_ranges
from tallyworks.ledger.store import Ledger
from tallyworks.operators.lookup import LookupTable
from tallyworks.plans.lineage import materialize
from tallyworks.streaming.message_log import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from tallyworks.streaming.offset_bitmap import count_messages_per_partition


def reset_to_time(
    ledger: Ledger, group: str, messages: DataFrame, timestamp: datetime
) -> DataFrame:
    """Reset `group` to the lowest offset sent at or after `timestamp` in each partition of `messages`.

    A partition with no such message resumes at its end offset. The group's ranges for these topics are replaced.

    Returns:
        Per partition, the `old_offset`, the `new_offset` read back from the ledger, and the number of distinct
        messages that are `redone` or `skipped` because of the reset.
    """
    is_at_or_after = col("sent_at") >= lit(timestamp.isoformat()).cast("timestamp_ntz")
    log_ranges = aggregate_offset_ranges(
        messages, F.min(when(is_at_or_after, col("msg_offset"))).alias("first_since")
    )
    reset_ranges = log_ranges.join(
        ledger.start_offsets(group), PARTITION_COLUMNS, "left"
    ).select(
        *PARTITION_COLUMNS,
        coalesce("start_offset", "from_offset").alias("old_offset"),
        *(
            coalesce("first_since", "until_offset").alias(bound)
            for bound in ("from_offset", "until_offset")
        ),
    )
    reset_ranges = materialize(reset_ranges)
    ledger.save(group, reset_ranges)

    old_offset = col("old_offset")
    new_offset = col("new_offset")
    offset = col("msg_offset")
    new_offsets_df = ledger.start_offsets(group).withColumnRenamed(
        "start_offset", "new_offset"
    )
    offset_lookup = LookupTable(
        reset_ranges.select(*PARTITION_COLUMNS, old_offset).join(
            new_offsets_df, PARTITION_COLUMNS
        ),
        PARTITION_COLUMNS,
    )
    affected_messages = offset_lookup.attach(
        messages.select(*MESSAGE_ID_COLUMNS), "inner"
    ).filter((offset >= old_offset) != (offset >= new_offset))
    message_count = coalesce("messages", lit(0))
    reprocessed_count, skipped_count = (
        when(condition, message_count).otherwise(0)
        for condition in (new_offset < old_offset, old_offset < new_offset)
    )
    counts_df = offset_lookup.rows.join(
        count_messages_per_partition(affected_messages), PARTITION_COLUMNS, "left"
    )
    return counts_df.select(
        *PARTITION_COLUMNS,
        old_offset,
        new_offset,
        reprocessed_count.alias("redone"),
        skipped_count.alias("skipped"),
    )
