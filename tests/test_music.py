import pytest

from tallyworks.music import catalogue, queries
from tallyworks.sources.json_lines import records
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def items(spark, data_dir):
    return records(queries.LINES.read(spark, data_dir), catalogue.ITEM_SCHEMA)


def test_catalogue_resolves_fields_by_name_and_discounts_without_rounding(
    spark, tmp_path
):
    expected = {
        '{"artist": "A", "category": "Pop", "price": 10.97, "title": "T"}': (
            "T",
            "A",
            "Pop",
            9.873000000000001,
        ),
        '{"title": 1984, "price": 10, "Title": "other", "label": "L"}': (
            "1984",
            None,
            None,
            9.0,
        ),
        '{"title": "Free", "price": "9.99"}': ("Free", None, None, None),
        '{"title": "Odd", "_misfit": 1, "_corrupt_record": 2, "a.b": 3}': (
            "Odd",
            None,
            None,
            None,
        ),
        "not an item": (None, None, None, None),
    }
    (tmp_path / "music.json").write_text("\n".join(expected))
    assert_rows_equal(
        catalogue.apply_discount(catalogue.read_catalogue(spark, str(tmp_path))),
        expected.values(),
    )


def test_python_discount_matches_column_expression(items):
    def discount_item(item):
        return {**item, "price": None if item["price"] is None else item["price"] * 0.9}

    assert_rows_equal(
        catalogue.map_items(items, discount_item), catalogue.apply_discount(items)
    )


def test_python_predicate_matches_column_filter(spark, data_dir, items):
    result_df = queries.in_category(
        spark, data_dir, lambda item: item["category"] == "Pop"
    )
    assert_rows_equal(result_df, catalogue.filter_by_category(items, "Pop"))


def test_grouping_by_python_key_matches_grouping_by_column(spark, data_dir, items):
    result_df = queries.min_price_by_category(
        spark, data_dir, lambda item: item["category"]
    )
    assert_rows_equal(result_df, catalogue.get_min_prices(items))


def test_non_numeric_factor_returns_null_or_fails_fast_in_strict_mode(spark):
    item_df = create_dataframe(spark, [("T", "A", "Pop", 10.0)], catalogue.ITEM_SCHEMA)
    assert_rows_equal(
        catalogue.scale_prices(item_df, ["2e0", "A"]),
        [("T", 10.0, "2e0", 20.0), ("T", 10.0, "A", None)],
    )
    with pytest.raises(ValueError, match="'A'"):
        catalogue.scale_prices(item_df, ["0.9", "A"], strict=True)


def test_cheapest_items_keeps_ties_and_null_category(spark):
    rows = [
        ("a", "x", None, 1.0),
        ("a", "x", None, 1.0),
        ("b", None, None, 1.0),
        ("c", "x", None, 2.0),
    ]
    result_df = catalogue.cheapest_items(
        create_dataframe(spark, [*rows, ("d", "x", "Rap", None)], catalogue.ITEM_SCHEMA)
    )
    assert_rows_equal(result_df, [(None, "a", "x", 1.0), (None, "b", None, 1.0)])
