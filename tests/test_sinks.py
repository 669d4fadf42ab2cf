from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat, when
from pyspark.sql.types import StructType

from tallyworks.session import session_settings
from tallyworks.sinks import keyed_table, sorted_files
from tallyworks.sinks.batch_table import BatchTable
from tallyworks.sinks.console import preview
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.sorted_files import write_sorted
from tallyworks.sinks.tables import append_missing, export
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal


def test_batch_append_is_idempotent_per_stream(spark, at):
    table = BatchTable(spark, at("table"), spark.range(0).schema)
    assert table.read().isEmpty()
    for stream_id, batch_id in [("a", 0), ("a", 0), ("a", 1), ("b", 0)]:
        table.append(spark.range(2), stream_id, batch_id)
    assert table.read().count() == spark.read.parquet(at("table")).count() == 6


def test_precedence_columns_override_upsert_order(spark, at):
    schema = StructType.fromDDL("key string, version int, value string")
    table = KeyedTable(spark, at("table"), schema, ["key"], precedence=["version"])
    table.upsert(
        create_dataframe(
            spark, [("a", 2, "new"), ("b", None, "base"), (None, 1, "first")], schema
        )
    )
    table.upsert(
        create_dataframe(
            spark, [("a", 1, "late"), ("b", 0, None), (None, 1, "second")], schema
        )
    )
    assert_rows_equal(
        table.read(), [("a", 2, "new"), ("b", 0, None), (None, 1, "second")]
    )


def test_compaction_shrinks_history_and_preserves_current_rows(spark, at, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 3)
    schema = StructType.fromDDL("key int, value int")
    table = KeyedTable(spark, at("table"), schema, ["key"])
    for value in range(4):
        table.upsert(create_dataframe(spark, [(value % 2, value)], schema))
    assert_rows_equal(table.read(), [(0, 2), (1, 3)])
    assert table.history().count() == 3


def test_large_table_is_compacted_one_bucket_at_a_time(spark, at, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 1)
    df = spark.range(3000).withColumn("value", lit(-1))
    table = KeyedTable(spark, at("table"), df.schema, ["id"], buckets=3)
    expected = dict(df.collect())
    table.upsert(df)
    for revision in range(1, 10):
        assert (
            table.upsert(spark.range(revision, 12).withColumn("value", lit(revision)))
            == revision
        )
        expected |= dict.fromkeys(range(revision, 12), revision)
        assert_rows_equal(table.read(), expected.items())
    compacted_row_counts = [
        pq.read_table(folder).num_rows
        for folder in Path(at("table")).glob("*/compacted=*")
    ]
    assert len(compacted_row_counts) == 7 and max(compacted_row_counts) < 1200
    assert table.history().count() < 3030


def test_keyed_table_rejects_directory_with_other_data(spark, at):
    df = export(spark.range(2), at("plain"))
    with pytest.raises(ValueError, match="other than a keyed table"):
        KeyedTable(spark, at("plain"), df.schema, ["id"]).read()


def test_export_fails_if_directory_exists(spark, at):
    export(spark.range(2), at("out"))
    with pytest.raises(AnalysisException, match="already exists"):
        export(spark.range(3), at("out"))


def test_only_missing_keys_are_appended(spark, at):
    append_missing(spark.range(3), at("out"), ["id"])
    assert_rows_equal(
        append_missing(spark.range(2, 5), at("out"), ["id"]), zip(range(5))
    )


@pytest.mark.parametrize("max_files", [100, 5])
def test_write_sorted_splits_hot_key_and_assigns_global_row_numbers(
    spark, at, monkeypatch, max_files
):
    monkeypatch.setattr(sorted_files, "MAX_FILES", max_files)
    skewed_value = when(col("id") % 10 < 7, 1).when(
        col("id") % 10 < 9, 4000 - col("id")
    )
    df = spark.range(4000).select(skewed_value.alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = sorted(
            write_sorted(df, ["value"], at("out"), split_ties=True).collect()
        )

    expected = sorted(
        (row.value for row in df.collect()), key=lambda v: (v is not None, v)
    )
    values_per_file = [
        pq.read_table(path)["value"].to_pylist()
        for path in sorted(Path(at("out")).glob("part-*"))
    ]
    assert sum(values_per_file, []) == expected
    assert numbered_rows == list(enumerate(expected, 1))
    assert (
        len(values_per_file) <= max_files
        and max(map(len, values_per_file)) < len(expected) / 3
    )


def test_preview_does_not_truncate_long_values(spark, capsys):
    preview_df = preview(
        spark.range(50).select(repeat(lit("x"), 300).alias("text")), n=2
    )
    assert preview_df.count() == 2
    assert capsys.readouterr().out.count("x" * 300) == 2
