"""Gapless row numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyworks.operators.ranking import Order
from tallyworks.plans.lineage import create_scratch_folder
from tallyworks.sinks.sorted_files import write_sorted


def numbered(df: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based row number `place`, sorted by `order`, which should be unique.

    A global `row_number()` would sort everything in one task. This sort is distributed and its result is
    materialized, so the numbers stay stable if a task is retried with different range partition bounds.
    """
    return write_sorted(
        df, order, (create_scratch_folder(df.sparkSession, "sorted") / "rows").path
    )
