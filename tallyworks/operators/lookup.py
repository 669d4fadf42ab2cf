"""Row enrichment from a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from tallyworks.functions.evaluation import assert_condition
from tallyworks.operators.skew import uniform_salted_join, lookup_join, salted_join
from tallyworks.plans.lineage import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20
FIRST_FETCH_ROW_BYTES = 2**10
# Up to this many keys are inlined as literals to avoid a join.
MAX_LITERAL_KEYS = 1_000


class LookupTable:
    """A snapshot of a dimension table; later source changes are never visible, even to a retried task.

    A small table is broadcast to avoid shuffling the enriched rows. A larger one is
    materialized in shared scratch storage and joined with its hot keys salted.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_rows: int = MAX_BROADCAST_ROWS
    ):
        self.keys = list(keys)
        table = table.dropna(subset=self.keys)
        self._fetched = _fetch_if_small(table, max_rows)
        self.is_small = self._fetched is not None
        if self.is_small:
            self.rows = table.sparkSession.createDataFrame(self._fetched, table.schema)
        else:
            self.rows = materialize(table)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the table's non-key columns onto `df`; a left join leaves them null for null or unmatched keys."""
        if self.is_small:
            return df.join(broadcast(self.rows), self.keys, how)
        if df.isStreaming:
            return uniform_salted_join(df, self.rows, self.keys, how)
        return salted_join(df, self.rows, self.keys, how)

    def attach_strictly(self, df: DataFrame, value_col: str) -> DataFrame:
        """Like `attach`, but fail the job with an error naming the join key if a row's `value_col` is null."""
        key_json = to_json(struct(*self.keys), {"ignoreNullFields": "false"})
        error_message = concat(lit(f"no {value_col} for "), key_json)
        return self.attach(df).filter(
            assert_condition(col(value_col).isNotNull(), error_message)
        )

    def with_all_known(self, df: DataFrame, keys: Column) -> DataFrame:
        """Add `all_known`: whether every element of the `keys` array is in the table. Requires a single key column."""
        (key_col,) = self.keys
        if self.is_small and self._fetched.num_rows <= MAX_LITERAL_KEYS:
            known_keys = self._fetched[key_col].to_pylist()
            has_unknown_key = exists(
                keys, lambda key: key.isNull() | ~key.isin(known_keys)
            )
            return df.withColumn("all_known", ~coalesce(has_unknown_key, lit(False)))
        df = df.withColumn("_keys", array_sort(array_distinct(keys)))
        unmatched = self.attach(
            df.select("_keys", explode("_keys").alias(key_col)).distinct(), "left_anti"
        )
        flags = unmatched.select("_keys", lit(False).alias("all_known")).distinct()
        return (
            lookup_join(df, flags, ["_keys"], "left")
            .drop("_keys")
            .fillna(True, ["all_known"])
        )


def _fetch_if_small(table: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the table to the driver, or return None if it exceeds the broadcast row or byte limit.

    The size check also collects a bounded amount of data: for large rows, the first fetch returns only their size.
    """
    row_size = octet_length(to_json(struct(*table.columns)))
    columns = (
        when(row_size <= FIRST_FETCH_ROW_BYTES, col(name)).alias(name)
        for name in table.columns
    )
    head = table.select(row_size, *columns).limit(max_rows + 1).toArrow()
    row_sizes = head[0].to_numpy()
    if len(row_sizes) > max_rows or row_sizes.sum() > MAX_BROADCAST_BYTES:
        return None
    return (
        table.limit(max_rows).toArrow()
        if (row_sizes > FIRST_FETCH_ROW_BYTES).any()
        else head.remove_column(0)
    )
