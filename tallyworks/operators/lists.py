"""Distributed set and multiset operations over many lists at once.

Lists are stored as (`owner`, `item`) rows. A request is a row with columns that reference owners, and the
output repeats that row once per resulting `item`. Lists are never collected into arrays, so an owner
can have a very large list or appear in very many requests. Item comparisons are null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.skew import fan_out_join, lookup_join

COPIES_PER_TASK = 100_000


def join_list_items(requests: DataFrame, lists: DataFrame, owner: Column) -> DataFrame:
    """Join each request to every entry in its `owner`'s list."""
    return fan_out_join(requests.withColumn("owner", owner), lists, ["owner"]).drop(
        "owner"
    )


def filter_in_list(entries: DataFrame, lists: DataFrame, owner: Column) -> DataFrame:
    """Keep the entries whose `item` is in `owner`'s list."""
    return _join_on_owner_item(entries, lists, owner, "left_semi")


def filter_not_in_list(
    entries: DataFrame, lists: DataFrame, owner: Column
) -> DataFrame:
    """Keep the entries whose `item` is not in `owner`'s list."""
    return _join_on_owner_item(entries, lists, owner, "left_anti")


def _join_on_owner_item(
    entries: DataFrame, lists: DataFrame, owner: Column, how: str
) -> DataFrame:
    return lookup_join(
        entries.withColumn("owner", owner), lists, ["owner", "item"], how
    ).drop("owner")


def find_shared_items(
    requests: DataFrame,
    lists: DataFrame,
    one: Column,
    other: Column,
    one_is_shorter: Column,
) -> DataFrame:
    """Join each request to the intersection of the two owners' lists.

    The shorter list is expanded and the longer one only probed, so the fan-out is bounded by the shorter list.
    """
    shorter = when(one_is_shorter, one).otherwise(other)
    longer = when(one_is_shorter, other).otherwise(one)
    return filter_in_list(join_list_items(requests, lists, shorter), lists, longer)


def with_lengths(requests: DataFrame, lists: DataFrame, *owner_cols: str) -> DataFrame:
    """Add `<column>_length` for each owner column: the row count of that owner's list, or 0 if it has none."""
    lengths = lists.groupBy("owner").count()
    for owner_col in owner_cols:
        requests = lookup_join(
            requests,
            lengths.toDF(owner_col, f"{owner_col}_length"),
            [owner_col],
            "left",
        )
    return requests.fillna(0, [f"{owner_col}_length" for owner_col in owner_cols])


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its `count_col` value (must be at least 1), adding a 1-based `copy` index.

    Copies beyond the first `COPIES_PER_TASK` are split into chunks and repartitioned across tasks.
    """
    total, chunk = col(count_col), col("_piece")
    overflow_chunk_ids = sequence(lit(1), integer_divide(total - 1, COPIES_PER_TASK))
    overflow = rows.filter(total > COPIES_PER_TASK).withColumn(
        "_piece", explode(overflow_chunk_ids)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = rows.withColumn("_piece", lit(0)).union(
        overflow.repartition(num_partitions, *overflow.columns)
    )
    copy_indices = sequence(
        chunk * COPIES_PER_TASK + 1, least((chunk + 1) * COPIES_PER_TASK, total)
    )
    return chunks.select(*rows.columns, explode(copy_indices).alias("copy"))
