"""Pairwise comparison within groups of any size, split into tiles that each fit in one task.

Pairs exist only inside a task, as matrix cells or indices. They are never materialized as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import run_offsets
from tallyworks.llm.frames import Arrays, OutputSchema
from tallyworks.operators.skew import lookup_join

TILE_KEYS = ("group", "left_part", "right_part")

Comparison = Callable[[pa.Table, np.ndarray], Iterable[Arrays]]


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    target_load: int,
    compare: Comparison,
    schema: str,
) -> DataFrame:
    """Compare every left member of a group with every right member, covering each pair in exactly one tile.

    Args:
        members: `group`, `node`, `is_left`, `is_right` (a member may be both) and the member's `load`.
        payloads: one row per `node`, joined only to members that have another member to compare with.
        target_load: approximate load per hash partition on each side of a group. A tile is a pair of partitions.
        compare: takes a table of complete tiles and their offsets, and yields rows matching `schema`.
    """
    output_schema = OutputSchema(schema)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _iter_complete_tiles(batches):
            yield from map(output_schema.batch, compare(table, offsets))

    tiled_df = lookup_join(
        _replicate_to_tiles(members, target_load), payloads, ["node"]
    )
    return (
        tiled_df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(compare_partition, output_schema.spark)
    )


def _replicate_to_tiles(members: DataFrame, target_load: int) -> DataFrame:
    """Replicate each member to every tile it belongs to, with `is_left` and `is_right` set for that tile."""

    def partition_count(side: str) -> Column:
        return ceil(F.sum(when(col(f"is_{side}"), col("load"))) / target_load).alias(
            f"{side}_parts"
        )

    def partition_id(side: str) -> Column:
        return pmod(xxhash64("node"), col(f"{side}_parts"))

    def all_partition_ids(side: str) -> Column:
        return sequence(lit(0), col(f"{side}_parts") - 1)

    def is_on_side(side: str) -> Column:
        return col(f"is_{side}") & (col(f"{side}_part") == partition_id(side))

    groups = members.groupBy("group").agg(
        partition_count("left"), partition_count("right"), count("*").alias("members")
    )
    groups = groups.filter("members > 1 AND left_parts > 0 AND right_parts > 0").drop(
        "members"
    )
    left_partitions = when(col("is_right"), all_partition_ids("left")).otherwise(
        array(partition_id("left"))
    )
    right_partitions = when(is_on_side("left"), all_partition_ids("right")).otherwise(
        array(partition_id("right"))
    )
    return (
        lookup_join(members, groups, ["group"])
        .withColumn("left_part", explode(left_partitions))
        .withColumn("right_part", explode(right_partitions))
        .withColumns({"is_left": is_on_side("left"), "is_right": is_on_side("right")})
        .drop("left_parts", "right_parts", "load")
    )


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into complete tiles, buffering each batch's last tile in case it continues in the next."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        offsets = run_offsets(*(np.asarray(table[key]) for key in TILE_KEYS))
        if len(offsets) > 2:
            yield table[: offsets[-2]], offsets[:-1]
        buffered = table[offsets[-2] :].to_batches()
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, np.array([0, len(table)])
