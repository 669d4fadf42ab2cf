"""Row selection by sort order: top-k, one row per key, and minimum per key with ties."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, spark_partition_id, struct

from tallyworks.operators.skew import lookup_join
from tallyworks.plans.lineage import materialize

Order = Sequence[Column | str]


def top(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows, numbered in `place`. Only each partition's local top `k` rows are merged."""
    top_k = rows.orderBy(*order).limit(k)
    return top_k.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows per key, numbered in `place`.

    Catalyst limits each partition to `k` rows per key before the shuffle, so hot keys do not cause skew.
    """
    other_cols = [name for name in rows.columns if name not in keys]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.select(*keys, row_number.alias("place"), *other_cols).filter(
        col("place") <= k
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by the `order` columns."""
    return _select_one_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by the `order` columns with nulls first."""
    return _select_one_per_key(rows, keys, order, F.max)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key with map-side aggregation. Other columns break ties, so retries are deterministic."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*rows.columns)


def min_per_key_with_ties(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows that have the minimum non-null `value_col` for their key.

    `rows` is evaluated once. Only each partition's local minima are shuffled and materialized. The window key
    includes the source partition ID, which avoids skew even if most rows of a hot key tie.
    """
    non_null = rows.filter(col(value_col).isNotNull()).withColumn(
        "_task", spark_partition_id()
    )
    local_rank = rank().over(Window.partitionBy(*keys, "_task").orderBy(value_col))
    candidates = materialize(
        non_null.withColumn("_place", local_rank)
        .filter("_place = 1")
        .drop("_task", "_place")
    )
    min_values = candidates.groupBy(*keys).agg(F.min(value_col).alias(value_col))
    return lookup_join(candidates, min_values, [*keys, value_col], "left_semi")
