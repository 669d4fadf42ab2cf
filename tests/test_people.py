"""Tests for the people queries. All records are synthetic."""

from tallyworks.people import register
from tallyworks.sources.json_lines import read_with_schema
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal

PEOPLE = [
    ("Al", "M", 35),
    ("Bo", "F", 50),
    ("Cy", "F", 50),
    ("Di", "f", 90),
    ("Ed", None, 25),
    ("Fa", "F", None),
]


def test_type_mismatch_preserves_other_fields_of_nested_record(spark, tmp_path):
    expected = {
        '{"age": 4, "name": "A", "address": {"zip": "007", "city": "C"}}': (
            ("C", None, None, "007"),
            "A",
            None,
            4,
        ),
        '{"name": "B", "age": "41", "address": {"zip": 12}}': (
            (None, None, None, "12"),
            "B",
            None,
            None,
        ),
        '{"address": "1 Main Street", "gender": " F", "age": -1}': (
            None,
            None,
            " F",
            -1,
        ),
        '{"address": {}, "age": 41.5}': ((None, None, None, None), None, None, None),
    }
    (tmp_path / "people.json").write_text("\n".join(expected))
    assert_rows_equal(
        read_with_schema(spark, str(tmp_path), register.RESIDENT_SCHEMA),
        expected.values(),
    )
    assert_rows_equal(
        read_with_schema(spark, str(tmp_path), register.PERSON_SCHEMA),
        [row[1:] for row in expected.values()],
    )


def test_age_range_excludes_both_bounds_and_null_ages(spark):
    assert_rows_equal(
        register.filter_by_age_range(
            create_dataframe(spark, PEOPLE, register.PERSON_SCHEMA), 25, 50
        ),
        PEOPLE[:1],
    )


def test_oldest_keeps_ties_and_duplicates_and_leaves_view_registered(spark):
    people_df = create_dataframe(spark, PEOPLE + PEOPLE[1:2], register.PERSON_SCHEMA)
    assert_rows_equal(
        register.oldest(people_df, "F", view="folks"),
        [("Bo", 50), ("Bo", 50), ("Cy", 50)],
    )
    assert spark.table("folks").count() == 7
    assert register.oldest(people_df.filter("age IS NULL"), "F").isEmpty()
