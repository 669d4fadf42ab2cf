"""Streaming message deduplication using about one bit of state per offset.

Each state store entry is a bitmap for one block of a partition's offsets, so a batch only reads and writes
the blocks it touches, and a hot partition is spread across all tasks. State never expires.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_BITS = 14


def deduplicate_by_offset(
    messages: DataFrame, then_aggregated: bool = False
) -> DataFrame:
    """Keep the first occurrence of each (`topic`, `part_no`, `msg_offset`), across batches and restarts.

    All columns must have atomic types. Set `then_aggregated` if an aggregation follows, as Spark needs append mode.
    """
    # Pass these columns as binary: pandas integers can't be null, and it rejects invalid UTF-8 and years after 2262.
    original_types = {
        name: dtype
        for name, dtype in messages.dtypes
        if name not in ("part_no", "msg_offset")
    }
    encoded_df = messages.withColumns(
        {name: col(name).cast("string").cast("binary") for name in original_types}
    )
    encoded_df = encoded_df.withColumn("_block", shiftright("msg_offset", BLOCK_BITS))
    deduplicated_df = encoded_df.groupBy(
        "topic", "part_no", "_block"
    ).applyInPandasWithState(
        _filter_unseen_offsets,
        encoded_df.schema,
        "seen binary",
        "append" if then_aggregated else "update",
        GroupStateTimeout.NoTimeout,
    )
    decoded_columns = {
        name: col(name).cast("string").cast(dtype)
        for name, dtype in original_types.items()
    }
    return deduplicated_df.drop("_block").withColumns(decoded_columns)


def _filter_unseen_offsets(
    block: tuple, deliveries: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = (
        np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        if state.exists
        else np.zeros(2**BLOCK_BITS, np.uint8)
    )
    for pdf in deliveries:
        bit_positions, first_indices = np.unique(
            pdf["msg_offset"].to_numpy(np.int64) % len(seen), return_index=True
        )
        yield pdf.take(first_indices[seen[bit_positions] == 0])
        seen[bit_positions] = 1
    state.update((np.packbits(seen).tobytes(),))
