from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tallyworks.sources.files import read_lines, read_whole_files
from tallyworks.sources.folder import Folder
from tallyworks.sources.json_lines import (
    infer_schema,
    read_with_schema,
    read_with_inferred_schema,
    describe_schema,
)
from tallyworks.sources.schema_check import validate_schema
from tallyworks.sources.tables import integers, create_dataframe, table_options
from tests.support import assert_rows_equal


def test_read_whole_files_preserves_names_and_contents(spark, tmp_path):
    bodies = {
        "a b.json": "{\r\n}\n",
        "cópia+1 100%.json": "é",
        "empty.json": "",
        "x[1]#.json": "\ufeff \n\n",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    files_df = read_whole_files(spark, str(tmp_path)).drop("modified_at")
    assert_rows_equal(
        files_df, [(name, body, len(body.encode())) for name, body in bodies.items()]
    )


def test_reads_hidden_files_but_skips_marker_and_temporary_files(
    spark, tmp_path, caplog
):
    bodies = {
        "a.json": "1",
        "_b.json": "2\r\n",
        ".c": "3",
        "_k=v": "4",
        "_none": "",
        "in/_d é": "5",
        "_metadata": "6",
    }
    skipped_files = dict.fromkeys(
        ["_SUCCESS", ".x.json.crc", "_temporary/e.json", "f.json._COPYING_"], "7"
    )
    for name, body in (bodies | skipped_files).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body.encode())

    files_df = read_whole_files(spark, str(tmp_path)).select("file_name", "body")
    assert_rows_equal(
        files_df, [(name.removeprefix("in/"), body) for name, body in bodies.items()]
    )
    assert (
        "_temporary is not read" in caplog.text
        and "f.json._COPYING_ is not read" in caplog.text
    )
    assert_rows_equal(read_lines(spark, f"{tmp_path}/*"), zip("123456"))
    assert_rows_equal(
        read_lines(spark, [f"{tmp_path}/_SUCCESS", f"{tmp_path}/_temporary"]), zip("77")
    )


def test_read_lines_raises_if_no_path_matches(spark, tmp_path):
    with pytest.raises(ValueError, match="no file or folder matches"):
        read_lines(spark, f"{tmp_path}/*.txt")


def test_each_non_blank_line_is_one_record(spark, tmp_path):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        '{"n": 1, "t": "x", "other": 2}': ("x", 1),
        ' {"t": 12, "n": "33"} trailing words': ("12", None),
        '{"t": {"a": [1]}, "n": 33.0}': ('{"a":[1]}', None),
        '{"t": true, "n": 3000000000}': ("true", None),
        '{"T": "x", "n": -4}{"t": "second"}': (None, -4),
        '{"t": "cut", "n": 1': (None, None),
        '{"t": "bad escape\\q, "n": 1}': (None, None),
        '[{"t": "a"}, {"t": "b"}]': (None, None),
        "{'t': 'single quotes'}": (None, None),
        "[]": (None, None),
        "null": (None, None),
    }
    (tmp_path / "lines.json").write_text("\n".join([*expected_by_line, "", " \t"]))
    assert_rows_equal(
        read_with_schema(spark, str(tmp_path), StructType.fromDDL("t string, n int")),
        expected_by_line.values(),
    )


def test_infer_schema_merges_all_objects_and_ignores_other_lines(spark):
    lines = [
        '{"id": 1, "score": 1, "huge": 1, "mixed": 1, "blank": "", "at": "2024-05-06T00:42:13Z", "hollow": {}}',
        '{"ID": true, "score": 1.0, "huge": 99999999999999999999, "mixed": {"a": 1}, "blank": 2, "void": null}',
        '{"tags": [], "rows": [{"cells": [[1]]}, null], "deep": {"er": {"flag": false}}} {"second": 1}',
        '[{"in_array": 1}]',
        '{"cut": 1',
        "no json",
    ]
    schema = infer_schema(create_dataframe(spark, zip(lines), "line string"))
    assert dict(describe_schema(spark, schema).collect()) == {
        **{"id": "bigint", "ID": "boolean", "score": "double", "huge": "double"},
        **dict.fromkeys(["mixed", "blank", "at", "void", "tags[]"], "string"),
        **{"rows[].cells[][]": "bigint", "deep.er.flag": "boolean"},
    }


def test_schema_hints_take_precedence_and_other_fields_are_inferred(spark, tmp_path):
    lines = [
        '{"price": 2, "who": {"name": "a"}, "shop": {"id": 1, "city": "c"}}',
        '{"price": "free", "Price": 1, "who": "b", "new": 1}',
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    hints = StructType.fromDDL(
        "price double, who struct<name: string>, shop struct<id: string>, absent int"
    )
    df = read_with_inferred_schema(spark, str(tmp_path), hints)
    assert df.columns == ["absent", "new", "price", "shop", "who"]
    assert_rows_equal(
        df, [(None, None, 2.0, ("c", "1"), ("a",)), (None, 1, None, None, None)]
    )


def test_validate_schema_reports_first_matching_status_per_field(spark):
    # The malformed lines are synthetic test data.
    lines = ['{"n": "1", "\\u006e": 2, "t": 1.5, "o": {"b": true, "B": 1, "B": 2}} x']
    lines += [
        ' {"n": 1e3, "t": "", "o": "{}"}',
        '{"n": 3000000000, "t": null, "o": {}}',
        '{"t": "\\q"}',
        "[{}]",
        " ",
    ]
    schema = StructType.fromDDL("n int, t string, o struct<b: boolean>")
    expected = {
        ("", "n"): "ok mistyped mistyped",
        ("", "t"): "converted ok null",
        ("", "o"): "ok mistyped ok",
    }
    expected |= {
        ("o", "b"): "ok missing",
        ("o", "B"): "undeclared",
        ("", None): "malformed malformed",
    }
    expected_counts = [
        (*field, *count)
        for field, statuses in expected.items()
        for count in Counter(statuses.split()).items()
    ]
    assert_rows_equal(
        validate_schema(create_dataframe(spark, zip(lines), "line string"), schema),
        expected_counts,
    )


def test_integer_range_is_inclusive(spark):
    assert_rows_equal(integers(spark, 2, 4), [(2,), (3,), (4,)])
    assert integers(spark, 1, 0).isEmpty()


def test_table_options_parses_locations():
    assert table_options("s3a://bucket/parties") == {
        "format": "parquet",
        "path": "s3a://bucket/parties",
    }
    assert (
        table_options("cassandra:poll.parties").items()
        >= {"keyspace": "poll", "table": "parties"}.items()
    )
    with pytest.raises(ValueError, match="KEYSPACE.TABLE"):
        table_options("cassandra:parties")


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "out"))

    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        folder.write_once(write_then_fail)
    assert not list(tmp_path.iterdir())
    folder.write_once(spark.range(2).write.parquet)
    folder.write_once(spark.range(5).write.parquet)
    assert spark.read.parquet(folder.path).count() == 2
