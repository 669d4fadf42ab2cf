import random
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import StructType

from tallyworks.operators import lists
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.ranges import sum_even_squares
from tallyworks.operators.ranking import (
    first_per_key,
    last_per_key,
    min_per_key_with_ties,
    top,
    top_per_key,
)
from tallyworks.operators.records import conform_to_schema
from tallyworks.operators.running import with_running_aggregates
from tallyworks.operators.sets import compute_membership, union_all, anti_join
from tallyworks.operators.sketches import estimate_distinct_counts, find_frequent_values
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal


@pytest.fixture(params=[100, 1], ids=["broadcast", "too large to broadcast"])
def lookup(spark, at, request):
    """Return a lookup table whose source was overwritten right after it was snapshotted."""
    create_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "code string, name int"
    ).write.parquet(at("names"))
    snapshot = LookupTable(
        spark.read.parquet(at("names")), ["code"], max_rows=request.param
    )
    create_dataframe(spark, [("z", 9)], "code string, name int").write.parquet(
        at("names"), mode="overwrite"
    )
    assert snapshot.is_small == (request.param == 100)
    return snapshot


def test_lookup_uses_snapshot_and_never_matches_null_keys(spark, lookup):
    df = create_dataframe(spark, zip(["a", "a", "z", None]), "code string")
    assert_rows_equal(
        lookup.attach(df), [("a", 1), ("a", 1), ("z", None), (None, None)]
    )


@pytest.mark.parametrize("name_bytes, is_small", [(2**11, True), (2**24, False)])
def test_broadcast_depends_on_total_size_and_long_rows_are_not_truncated(
    spark, name_bytes, is_small
):
    df = create_dataframe(
        spark, [("a", "x" * name_bytes), ("b", "y")], "code string, name string"
    )
    lookup = LookupTable(df, ["code"])
    assert lookup.is_small == is_small
    assert_rows_equal(lookup.attach(df.select("code")), df)


@pytest.mark.parametrize("code, named", [("z", '"z"'), (None, "null")])
def test_strict_lookup_reports_missing_key_even_on_count(spark, lookup, code, named):
    df = create_dataframe(spark, zip(["a", code]), "code string")
    with pytest.raises(PySparkException, match=f'no name for {{"code":{named}}}'):
        lookup.attach_strictly(df, "name").count()


def test_lookup_validates_key_arrays(spark, lookup):
    expected = [
        (["a", "b", "a"], True),
        (["a", "z"], False),
        (["a", None], False),
        ([], True),
        (None, True),
    ]
    df = create_dataframe(spark, [row[:1] for row in expected], "codes array<string>")
    assert_rows_equal(lookup.with_all_known(df, col("codes")), expected)


def test_ranking_operators_select_rows_by_sort_order(spark):
    data = [
        ("a", 2, "x"),
        ("a", 1, "y"),
        ("a", 1, "z"),
        (None, 5, "n"),
        ("b", None, "m"),
    ]
    df = create_dataframe(spark, data, "key string, rank int, name string")
    assert_rows_equal(top(df, [desc("rank")], 2), [(1, None, 5, "n"), (2, "a", 2, "x")])
    assert_rows_equal(
        top_per_key(df, ["key"], ["name"], 2).filter("key = 'a'"),
        [("a", 1, 2, "x"), ("a", 2, 1, "y")],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["rank", "name"]), [data[1], data[3], data[4]]
    )
    assert_rows_equal(last_per_key(df, ["key"], ["rank"]), [data[0], data[3], data[4]])
    assert_rows_equal(min_per_key_with_ties(df, ["key"], "rank"), data[1:4])


def test_running_aggregates_span_block_boundaries_at_every_level(spark):
    rng = random.Random(1)
    starts = [-(2**63), -40, 2**16 - 40, 2**32, 2**40 - 40, 2**63 - 81]
    data, expected = [], []
    for key in "ab":
        preceding_values = []
        for position in sorted(
            start + step for start in starts for step in rng.sample(range(81), 30)
        ):
            data.append((key, position, rng.choice([None, rng.randrange(-1000, 1000)])))
            expected.append(
                (*data[-1], sum(preceding_values), max(preceding_values, default=None))
            )
            preceding_values += [] if data[-1][2] is None else [data[-1][2]]
    rng.shuffle(data)
    df = create_dataframe(spark, data, "key string, position long, value int")
    value = col("value")
    assert_rows_equal(
        with_running_aggregates(
            df, ["key"], "position", {"total": value}, {"peak": value}
        ),
        expected,
    )


def test_set_operations_handle_duplicates_and_are_null_safe(spark):
    left_df = create_dataframe(spark, zip(["m1", "m1", "m2", "m2", None]), "id string")
    right_df = create_dataframe(spark, zip(["m2", "m3", None]), "id string")
    assert union_all(left_df, right_df).count() == 8
    assert_rows_equal(anti_join(left_df, right_df), [("m1",), ("m1",)])
    expected = [
        ("m1", True, False),
        ("m2", True, True),
        ("m3", False, True),
        (None, True, True),
    ]
    assert_rows_equal(
        compute_membership({"in_one": left_df, "in_other": right_df}), expected
    )


def test_repeat_rows_generates_all_copies_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(lists, "COPIES_PER_TASK", 4)
    counts = [1, 4, 5, 8, 13]
    repeated_df = lists.repeat_rows(
        create_dataframe(spark, zip(counts), "times long"), "times"
    )
    assert_rows_equal(
        repeated_df,
        [
            (count, copy_number)
            for count in counts
            for copy_number in range(1, count + 1)
        ],
    )


def test_conform_to_schema_resolves_by_name_and_rejects_incompatible_schemas(spark):
    df = create_dataframe(
        spark, [(3, "x", True)], "price int, title string, extra boolean"
    )
    assert_rows_equal(
        conform_to_schema(df, StructType.fromDDL("title string, price double")),
        [("x", 3.0)],
    )
    for incompatible_ddl in ("artist string", "title double"):
        with pytest.raises(AnalysisException):
            conform_to_schema(df, StructType.fromDDL(incompatible_ddl))


def test_even_squares_are_summed_exactly_beyond_64_bits(spark):
    even_count = 2_500_000
    expected_sum = 2 * even_count * (even_count + 1) * (2 * even_count + 1) // 3
    assert expected_sum > 2**64
    sums_df = sum_even_squares(
        spark, {"none": 1, "ten": 10, "huge": 2 * even_count + 1}
    )
    assert_rows_equal(
        sums_df,
        [
            ("none", 1, 0, 0),
            ("ten", 10, 5, 220),
            ("huge", 2 * even_count + 1, even_count, Decimal(expected_sum)),
        ],
    )


def test_distinct_estimates_are_close_for_small_and_large_groups(spark):
    group = when(col("id") < 3, "few").otherwise("many").alias("group")
    df = spark.range(600_000).select(
        group, (col("id") % 200_000).cast("string").alias("value")
    )
    results = {
        row.group: row
        for row in estimate_distinct_counts(df, "group", "value").collect()
    }
    assert {name: row.entries for name, row in results.items()} == {
        "few": 3,
        "many": 599_997,
        None: 600_000,
    }
    assert results["few"].estimate == 3
    assert [results["many"].estimate, results[None].estimate] == pytest.approx(
        [200_000] * 2, rel=0.03
    )
    assert_rows_equal(
        estimate_distinct_counts(df.limit(0), "group", "value"), [(None, 0, 0)]
    )


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    total, bucket = 400_000, col("id") % 10_000
    value = (
        when(bucket < 3000, "hot")
        .when(bucket < 3050, "just in")
        .when(bucket < 3089, "just out")
    )
    df = spark.range(total).select(
        value.otherwise(col("id").cast("string")).alias("value")
    )
    estimates = dict(
        find_frequent_values(df, "value", share=0.005, tolerance=0.001).collect()
    )
    assert estimates == pytest.approx(
        {"hot": 0.3 * total, "just in": 0.005 * total}, abs=0.0005 * total
    )
    assert find_frequent_values(
        df.filter("value = ''"), "value", 0.005, 0.001
    ).isEmpty()
