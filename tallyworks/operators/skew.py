"""Joins for data with skewed keys. All joins are null-safe.

`lookup_join` relies on adaptive query execution (AQE) to split skewed partitions and adds no overhead. The
salted joins split hot keys explicitly, for cases that AQE misses: it detects skew by input bytes, so it cannot
account for join fan-out, and it is disabled for stateful streaming queries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

ROWS_PER_SHARD = 250_000
MAX_SHARDS = 8_192
MAX_HOT_KEYS = 20_000
ROWS_PER_TASK = 1_000_000
COUNTED_BUCKETS = 8_192


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks for a row count, using at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(rows / ROWS_PER_TASK), MAX_SHARDS),
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table that has few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A null-safe join hashes derived keys, which
    guarantees both, even when `table` was just grouped by the same keys.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, salting the hot keys of `rows` and replicating their matches in `table`.

    `sizes` holds `keys` and each key's row count (`size`) in `rows`; pass it if available to avoid recounting.
    """
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(count("*").alias("size"))
    hot_keys = find_hot_keys(sizes, keys)
    return lookup_join(
        add_salt(rows, keys, hot_keys),
        replicate_per_salt(table, keys, hot_keys),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def uniform_salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `salted_join` but salt every key, for streams whose hot keys cannot be detected in advance."""
    num_shards = min(rows.sparkSession.sparkContext.defaultParallelism, MAX_SHARDS)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(num_shards)))
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    Hot keys are detected by output row count. For each, the larger side is salted and the other is replicated.
    Spark would join two small tables in one task regardless of output size; `tasks` overrides the partition count.
    """
    hot_keys = _limit_hot_keys(_estimate_fan_out_per_key(left, right, keys))

    def salt_or_replicate(side: DataFrame, should_split: Column) -> DataFrame:
        salts = when(should_split, array(_row_salt(side))).otherwise(_all_salts())
        return _with_salt(side, keys, hot_keys, explode(salts))

    split_left = col("_split_left")
    sides = (salt_or_replicate(left, split_left), salt_or_replicate(right, ~split_left))
    join_keys = [*keys, "_salt"]
    if tasks is None:
        return lookup_join(*sides, join_keys).drop("_salt")
    # Struct keys also match on null fields, and unlike a null-safe join they preserve the partitioning.
    left_df, right_df = (
        side.withColumn("_shard", struct(*join_keys)).repartition(tasks, "_shard")
        for side in sides
    )
    # Rename after repartitioning: Spark would replace two shuffles that feed a join directly with its own.
    right_df = right_df.drop(*join_keys).withColumnRenamed("_shard", "_other_shard")
    return left_df.join(right_df, col("_shard") == col("_other_shard")).drop(
        "_shard", "_other_shard", "_salt"
    )


def estimate_fan_out_size(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> int:
    """Estimate the output row count of `fan_out_join` without running the join."""
    return int(
        _estimate_fan_out_per_key(left, right, keys).agg(F.sum("size")).first()[0] or 0
    )


def _estimate_fan_out_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = left.select(_key_hash(keys), lit(True).alias("is_left")).union(
        right.select(_key_hash(keys), lit(False))
    )
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    return tagged_keys.groupBy("_key").agg(
        (n_left.cast("double") * n_right).alias("size"),
        (n_left >= n_right).alias("_split_left"),
    )


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys whose `size` is too large for one task, for use with `add_salt` and `replicate_per_salt`."""
    hot_keys = _limit_hot_keys(sizes.select(_key_hash(keys), "size"))
    return hot_keys.groupBy("_key").agg(F.max("_shards").alias("_shards"))


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with non-skewed keys and those with potentially hot keys. No key is in both.

    Rows are counted per hash bucket rather than per key, which bounds the counts shuffled and collected to the
    driver. If a bucket exceeds the average by more than `ROWS_PER_SHARD`, all of its keys are treated as hot.
    """
    bucket = pmod(xxhash64(*keys), lit(COUNTED_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / COUNTED_BUCKETS + ROWS_PER_SHARD
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return rows.filter(~is_hot), rows.filter(is_hot)


def add_salt(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add a `_salt` column that distributes each hot key's rows across its shards and is 0 for other keys."""
    return _with_salt(rows, keys, hot, _row_salt(rows))


def replicate_per_salt(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Replicate each row for every `_salt` value that `add_salt` can assign to its key."""
    return _with_salt(rows, keys, hot, explode(_all_salts()))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_key")


def _limit_hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the largest hot keys as at most `MAX_HOT_KEYS` fixed-width rows, which are safe to broadcast.

    A key that is omitted, or whose hash collides with a hot key's, still joins correctly.
    """
    size = col("size")
    return (
        sizes.filter(size > ROWS_PER_SHARD)
        .orderBy(size.desc(), "_key")
        .limit(MAX_HOT_KEYS)
        .withColumn(
            "_shards", least(ceil(size / ROWS_PER_SHARD), lit(MAX_SHARDS)).cast("int")
        )
        .drop("size")
    )


def _with_salt(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame, salt: Column
) -> DataFrame:
    joined = rows.select("*", _key_hash(keys)).join(broadcast(hot), "_key", "left")
    return joined.select(*rows.columns, salt.alias("_salt"))


def _row_salt(rows: DataFrame) -> Column:
    """Hash the row and its partition ID into a salt that is stable across retries but still spreads duplicates."""
    row_hash = xxhash64(*rows.columns, spark_partition_id())
    return coalesce(pmod(row_hash, col("_shards")).cast("int"), lit(0))


def _all_salts() -> Column:
    return sequence(lit(0), coalesce(col("_shards") - 1, lit(0)))
