"""Ledger schema and offset lookups.

The ledger has one row per consumer group (`nom_grpo`) and topic (`nom_tpic`). `tpic_offs` holds the ranges
of the last batch that the group started: partition, from-offset (inclusive) and until-offset (exclusive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

OFFSET_RANGE_SCHEMA = (
    StructType()
    .add("tpic_part", IntegerType())
    .add("tpic_foff", LongType())
    .add("tpic_uoff", LongType())
)
LEDGER_SCHEMA = (
    StructType()
    .add("nom_grpo", StringType())
    .add("nom_tpic", StringType())
    .add("tpic_offs", ArrayType(OFFSET_RANGE_SCHEMA))
)
SUBSCRIPTION_KEYS = ["nom_grpo", "nom_tpic"]
POSITION_KEYS = [*SUBSCRIPTION_KEYS, "tpic_part"]


def ranges(ledger: DataFrame) -> DataFrame:
    """Explode the ledger into one row per group, topic and distinct saved range."""
    return ledger.select(
        *SUBSCRIPTION_KEYS, inline(array_distinct(array_compact("tpic_offs")))
    )


def group_ranges(ledger: DataFrame, group: str) -> DataFrame:
    """Return one group's saved ranges. The name is bound as a literal and the filter is pushed down to the scan."""
    return ranges(ledger.filter(col("nom_grpo") == lit(group))).drop("nom_grpo")


def get_positions(ledger: DataFrame) -> DataFrame:
    """Return the `resume_offset` and `until_offset` of the last started batch per group and partition.

    The ledger does not record whether a batch completed, so a consumer resumes at its minimum from-offset.
    """
    valid_ranges = ranges(ledger).dropna(subset=["tpic_part", "tpic_foff"])
    return valid_ranges.groupBy(*POSITION_KEYS).agg(
        F.min("tpic_foff").alias("resume_offset"),
        F.max("tpic_uoff").alias("until_offset"),
    )


def get_resume_offsets(ledger: DataFrame) -> DataFrame:
    """Return the resume offset for every group and partition that has a saved offset."""
    return get_positions(ledger).drop("until_offset")


def format_offsets(offset_ranges: Column) -> Column:
    """Format an array of ranges as numerically sorted `partition:from-offset` pairs, such as `0:216,2:7,10:90`."""
    valid_ranges = F.filter(
        offset_ranges,
        lambda entry: entry.tpic_part.isNotNull() & entry.tpic_foff.isNotNull(),
    )
    sorted_ranges = sort_array(array_distinct(valid_ranges))
    return concat_ws(
        ",",
        transform(
            sorted_ranges,
            lambda entry: concat_ws(":", entry.tpic_part, entry.tpic_foff),
        ),
    )


def to_ledger_rows(batch_ranges: DataFrame, group: str) -> DataFrame:
    """Aggregate (`topic`, `part_no`, `from_offset`, `until_offset`) into one ledger row per topic for `group`.

    Each array has one entry per topic partition, regardless of the number of messages.
    """
    entry = struct("part_no", "from_offset", "until_offset").cast(OFFSET_RANGE_SCHEMA)
    ranges_by_topic = batch_ranges.groupBy("topic").agg(
        sort_array(collect_list(entry)).alias("tpic_offs")
    )
    return ranges_by_topic.select(
        lit(group).alias("nom_grpo"), col("topic").alias("nom_tpic"), "tpic_offs"
    )
