"""Running aggregates ordered by an integer position, without shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, shiftright

# Number of low-order position bits a window spans at each level; the top level covers the remaining 24.
BLOCK_BITS = (16, 24)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, ordered by `position_col` and excluding the current row.

    Positions are split into blocks of 65,536. A window runs within each block, and each block's offset is
    computed recursively from the block totals, so window sizes are bounded for any distribution of positions.

    Args:
        keys: non-null partition columns. Positions must be unique within a key.
        sums, maxima: mappings from output column name to input expression. In a key's first row, sums
            are 0 and maxima are null.
        totals_from: a cheaper DataFrame with the same block totals as `df`, for example one without the
            wide columns. If provided, `df` is scanned only once.
    """
    totals_source = df if totals_from is None else totals_from
    return _aggregate_preceding_by_block(
        df,
        totals_source,
        list(keys),
        position_col,
        sums or {},
        maxima or {},
        BLOCK_BITS,
    )


def _aggregate_preceding_by_block(
    df: DataFrame,
    totals_source: DataFrame,
    keys: list[str],
    position_col: str,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    block_bits: Sequence[int],
) -> DataFrame:
    if not block_bits:
        return _aggregate_preceding_by_window(df, keys, position_col, sums, maxima)

    # A nullable block ID would get a different filter at each level, preventing shuffle reuse.
    block_col = f"_{position_col}_block"
    block_id = coalesce(shiftright(position_col, block_bits[0]), lit(0))
    totals = totals_source.groupBy(*keys, block_id.alias(block_col)).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offset_cols = {name: f"_{name}_carried" for name in (*sums, *maxima)}
    offset_sums = {offset_cols[name]: col(name) for name in sums}
    offset_maxima = {offset_cols[name]: col(name) for name in maxima}
    block_offsets = _aggregate_preceding_by_block(
        totals, totals, keys, block_col, offset_sums, offset_maxima, block_bits[1:]
    )

    within_block = _aggregate_preceding_by_window(
        df.withColumn(block_col, block_id),
        [*keys, block_col],
        position_col,
        sums,
        maxima,
    )
    return within_block.join(
        block_offsets.drop(*offset_cols), [*keys, block_col]
    ).select(
        *df.columns,
        *((col(name) + col(offset_cols[name])).alias(name) for name in sums),
        *(greatest(name, offset_cols[name]).alias(name) for name in maxima),
    )


def _aggregate_preceding_by_window(
    df: DataFrame,
    keys: list[str],
    position_col: str,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.select(
        "*",
        *(
            coalesce(F.sum(value).over(preceding_window), lit(0)).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.max(value).over(preceding_window).alias(name)
            for name, value in maxima.items()
        ),
    )
