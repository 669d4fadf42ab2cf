import pytest

from tallyworks.plans.explain import get_physical_operators
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe
from tallyworks.texts import lines, scans
from tests.support import assert_rows_equal

ROWS = [
    ("b", 7, "x"),
    ("b", -2, None),
    ("b", 3, ""),
    ("b", 2**40, "a.c x"),
    ("B", 9, "abc"),
    ("empty", 1, None),
]


@pytest.fixture(scope="module")
def table(spark):
    return create_dataframe(spark, ROWS, "file_name string, line_no long, line string")


def test_line_counts_include_empty_files_and_sum_across_splits(spark, tmp_path):
    for name, text in {
        "a b.data": "line\n" * 12345,
        "versão.txt": "\n\nno final break",
        "none": "",
    }.items():
        (tmp_path / name).write_text(text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        rows = scans.with_report(
            scans.line_counts(spark, [str(path) for path in tmp_path.iterdir()])
        ).collect()
    assert sorted(rows) == [
        ("a b.data", 12345, "### a b.data: count 12,345"),
        ("none", 0, "### none: count 0"),
        ("versão.txt", 3, "### versão.txt: count 3"),
    ]


def test_input_files_are_deduplicated_and_existing_paths_are_not_globbed(
    spark, tmp_path
):
    for name, count in {"c[1].data": 2, "c1.data": 3, "_b.data": 4}.items():
        (tmp_path / name).write_text("line\n" * count)
    literal_path = f"{tmp_path}/c[1].data"
    assert_rows_equal(
        scans.line_counts(spark, [literal_path, literal_path]), [("c[1].data", 2)]
    )
    overlapping_paths = [
        literal_path,
        str(tmp_path),
        f"{tmp_path}/./c1.data",
        f"{tmp_path}/*.data",
        f"{tmp_path}/_b.data",
    ]
    assert_rows_equal(
        scans.line_counts(spark, overlapping_paths),
        [("c[1].data", 2), ("c1.data", 3), ("_b.data", 4)],
    )
    assert_rows_equal(
        scans.count_keyword_lines(spark, str(tmp_path), "*b.data", ["line"]),
        [("_b.data", 4), (None, 4)],
    )


def test_file_list_is_not_embedded_in_query_plan(spark, tmp_path):
    (tmp_path / "empty.data").touch()
    assert "LocalTableScan" not in get_physical_operators(
        scans.line_counts(spark, str(tmp_path))
    )


def test_keywords_are_counted_per_line_in_matching_files_only(spark, tmp_path):
    texts = {
        "a.data": "star star\nStar\n\nstardust sky\n",
        "none.data": "",
        "b.DATA": "star",
        "c.data.bak": "star",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    counts_df = scans.count_keyword_lines(
        spark, str(tmp_path), "*.data", ["star", "Star"], ["sky"]
    )
    assert counts_df.columns == [
        "file_name",
        "star_lines",
        "Star_lines",
        "no_sky_lines",
    ]
    assert_rows_equal(
        counts_df, [("a.data", 2, 1, 3), ("none.data", 0, 0, 0), (None, 2, 1, 3)]
    )
    assert_rows_equal(
        scans.count_keyword_lines(spark, str(tmp_path), "*.other", ["star"]),
        [(None, 0)],
    )


def test_heads_and_drop_first_lines_are_complementary(table):
    assert_rows_equal(lines.heads(table), [("b", 3, ""), ("B", 9, "abc")])
    assert_rows_equal(
        lines.drop_first_lines(table), [("b", 7, "x"), ("b", 2**40, "a.c x")]
    )


def test_files_are_concatenated_in_code_point_order(table):
    expected = [
        (1, "B", 9, "abc"),
        (2, "b", 3, ""),
        (3, "b", 7, "x"),
        (4, "b", 2**40, "a.c x"),
    ]
    assert_rows_equal(lines.concatenate_files(table), expected)
    assert lines.concatenate_files(table.filter("file_name = 'empty'")).isEmpty()


def test_search_terms_are_matched_literally(table):
    assert_rows_equal(lines.filter_lines(table, "a.c"), [ROWS[3]])
    assert_rows_equal(lines.filter_lines(table, "x", lacking="."), [ROWS[0]])
