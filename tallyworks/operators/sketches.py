"""Approximate aggregations using mergeable sketches, for when shuffling every distinct value is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# 2**14 registers give a standard error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The count error of a frequent-items sketch with m entries is at most this factor times rows / m.
FREQUENT_ERROR_FACTOR = 3.5
MERGE_BUCKETS = 256


def estimate_distinct_counts(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the row count (`entries`) and distinct `estimate` per non-null key, plus a null-key grand total."""
    sketch = hll_sketch_agg(xxhash64(value_col), DISTINCT_SKETCH_BITS)
    per_key = df.groupBy(key_col).agg(
        count("*").alias("entries"), sketch.alias("sketch")
    )
    overall = per_key.agg(
        coalesce(F.sum("entries"), lit(0)).alias("entries"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return per_key.unionByName(overall, allowMissingColumns=True).select(
        key_col, "entries", hll_sketch_estimate("sketch").alias("estimate")
    )


def find_frequent_values(
    df: DataFrame, value_col: str, share: float, tolerance: float
) -> DataFrame:
    """Return values with a relative frequency of at least `share`, each with an `estimate` of its count.

    There are no false negatives, no value below `share - tolerance` is reported, and the count error is at most
    `tolerance` / 2 times the row count. Partial sketches are merged in two stages, so no task receives them all.
    """
    max_items_tracked = lit(math.ceil(FREQUENT_ERROR_FACTOR / (tolerance / 2)))
    partial_sketches = (
        df.filter(col(value_col).isNotNull())
        .groupBy(pmod(spark_partition_id(), lit(MERGE_BUCKETS)).alias("lane"))
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col(value_col), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant to skip empty partitions; Spark cannot serialize a sketch that was never updated.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_values = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / (share - tolerance)))
    )
    return (
        merged.select("rows", inline(top_values).alias(value_col, "estimate"))
        .filter(col("estimate") >= (share - tolerance / 2) * col("rows"))
        .drop("rows")
    )
