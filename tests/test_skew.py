"""Check that skewed joins return complete results and spread hot keys across multiple tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyworks.operators import skew
from tallyworks.operators.skew import (
    fan_out_join,
    estimate_fan_out_size,
    lookup_join,
    salted_join,
    split_by_hot_keys,
)
from tallyworks.plans.explain import get_plan_text
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, num_rows, hot):
    key = when(col("id") % 3 == 0, lit(hot).cast("long")).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=8).select(key.alias("key"), "id")


def count_tasks_with_key(joined_df, key):
    rows_with_task = joined_df.select("*", spark_partition_id().alias("task")).collect()
    return len({row.task for row in rows_with_task if row.key == key})


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(spark):
    df = make_skewed_df(spark, 90_000, hot=1)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max(col("count") + col("id")).alias("most"))
        .agg(F.max("most"))
    )
    assert result_df.collect()[0][0] == 30_001 + 89_997
    assert "skew=true" in get_plan_text(result_df)


@pytest.mark.parametrize("hot", [1, 2, None], ids=["matched", "unmatched", "null"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot, how):
    df = make_skewed_df(spark, 900, hot)
    lookup_df = create_dataframe(
        spark,
        [(1, "a"), (1, "b"), (4, "c"), (None, "d"), (-1, "e")],
        "key long, name string",
    )
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], how),
        lookup_join(df, lookup_df, ["key"], how),
    )


def test_salted_join_spreads_hot_key_across_tasks(spark):
    assert (
        count_tasks_with_key(
            salted_join(
                make_skewed_df(spark, 900, 1), spark.range(9).toDF("key"), ["key"]
            ),
            key=1,
        )
        > 4
    )


@pytest.mark.parametrize("join", [salted_join, fan_out_join])
def test_duplicate_rows_are_spread_across_tasks(spark, join):
    duplicates_df = spark.range(900, numPartitions=30).select(
        lit(1).cast("long").alias("key")
    )
    joined_df = join(duplicates_df, spark.range(9).toDF("key"), ["key"])
    assert joined_df.count() == 900 and count_tasks_with_key(joined_df, key=1) > 4


def test_hot_keys_over_broadcast_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    df = spark.range(300).withColumn("key", col("id") % 3)
    assert salted_join(df, spark.range(3).toDF("key"), ["key"]).count() == 300


def test_fan_out_join_splits_larger_side_per_key(spark):
    row_counts_by_key = {
        1: (200, 2),
        2: (2, 200),
        3: (15, 15),
        None: (30, 1),
        5: (1, 1),
        6: (50, 0),
    }
    left_rows = [
        (key, n) for key, (count, _) in row_counts_by_key.items() for n in range(count)
    ]
    right_rows = [
        (key, n) for key, (_, count) in row_counts_by_key.items() for n in range(count)
    ]
    joined_df = fan_out_join(
        create_dataframe(spark, left_rows, "key long, a int"),
        create_dataframe(spark, right_rows, "key long, b int"),
        ["key"],
    )
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for key, a in left_rows
            for right_key, b in right_rows
            if key == right_key
        ],
    )
    assert all(count_tasks_with_key(joined_df, key) > 2 for key in (1, 2, 3))


@pytest.mark.parametrize("broadcast_below", ["-1", "10m"])
def test_small_inputs_with_high_fan_out_are_joined_in_parallel(spark, broadcast_below):
    rows = [(key, n) for key in (None, *range(30)) for n in range(8)]
    left_df, right_df = (
        create_dataframe(spark, rows, f"key long, {name} int").coalesce(1)
        for name in "ab"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_below}
    ):
        rows_with_task = (
            fan_out_join(left_df, right_df, ["key"], 5)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_rows_equal(
        [row[:3] for row in rows_with_task],
        [(key, a, b) for key, a in rows for right_key, b in rows if key == right_key],
    )
    assert len({row.task for row in rows_with_task}) == 5 and estimate_fan_out_size(
        left_df, right_df, ["key"]
    ) == len(rows_with_task)


@pytest.mark.parametrize("hot", [0, None])
def test_split_by_hot_keys_isolates_hot_key_and_preserves_all_rows(spark, hot):
    df = make_skewed_df(spark, 900, hot)
    regular_rows, hot_rows = (
        split_df.collect() for split_df in split_by_hot_keys(df, ["key"])
    )
    assert_rows_equal(regular_rows + hot_rows, df)
    assert all(row.key != hot for row in regular_rows) and len(regular_rows) > 590


def test_bucket_collisions_do_not_produce_false_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "COUNTED_BUCKETS", 16)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 200)
    assert split_by_hot_keys(spark.range(16_000), ["id"])[1].isEmpty()
