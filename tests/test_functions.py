from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, format_string

from tallyworks.functions.evaluation import assert_condition
from tallyworks.functions.numbers import to_double, to_utc_time, parse_integer
from tallyworks.functions.text import is_blank, tokens, words
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def assert_maps(spark, request):
    """Check an expression on a string column against an input-to-output mapping, with ANSI mode on and off."""

    def check(expression, expected):
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            df = create_dataframe(spark, zip(expected), "text string").repartition(1)
            assert (
                dict(df.select("text", expression(col("text"))).collect()) == expected
            )

    return check


def test_parse_integer_rounds_half_away_from_zero(assert_maps):
    expected = {
        "7": 7,
        "+07": 7,
        "3.7": 4,
        "2.5": 3,
        "-2.5": -3,
        ".5": 1,
        "5.": 5,
        "1e3": 1000,
        "25E-1": 3,
    }
    expected |= {
        "0.49999999999999999999": 0,
        "1e-999999999": 0,
        "0e999": 0,
        "0" * 50 + "7": 7,
    }
    assert_maps(lambda text: parse_integer(text, "int"), expected)


def test_parse_integer_returns_null_on_overflow(assert_maps):
    int_cases = {
        "2147483647": 2**31 - 1,
        "2147483647.5": None,
        "-2147483648.4": -(2**31),
        "3000000001": None,
    }
    assert_maps(lambda text: parse_integer(text, "int"), int_cases)
    bigint_cases = {
        "+9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e999": None,
        "9" * 60: None,
    }
    assert_maps(lambda text: parse_integer(text, "bigint"), bigint_cases)


def test_malformed_numbers_parse_to_null(assert_maps):
    expected = dict.fromkeys(
        [
            "",
            None,
            "n/a",
            "0kB",
            "NaN",
            "Infinity",
            "1d",
            "0x1F",
            "٣",
            "1,5",
            " 1",
            "1\x85",
        ]
    )
    assert_maps(lambda text: parse_integer(text, "int"), expected)
    assert_maps(to_double, expected)


def test_invalid_or_malformed_timestamps_parse_to_null(assert_maps):
    invalid_inputs = [
        "2023-02-29T00:00:00Z",
        "2024-05-06T24:00:00Z",
        "2024-05-06 00:42:13",
        "2024-05-06T00:42:13Z\n",
        None,
    ]
    assert_maps(
        to_utc_time,
        {
            "2024-02-29T00:42:13Z": datetime(2024, 2, 29, 0, 42, 13),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_tokens_split_only_on_ascii_whitespace_without_trimming(assert_maps):
    expected = {
        "": [""],
        " a": ["", "a"],
        "a\t \vb\f": ["a", "b", ""],
        "a\u00a0b c": ["a\u00a0b", "c"],
    }
    assert_maps(tokens, expected)
    assert_maps(words, {"": [], " a  b,\t": ["a", "b,"], "a\u00a0b": ["a\u00a0b"]})
    assert_maps(
        is_blank,
        {None: True, "": True, " \t\r\n\v\f": True, "\u00a0": False, " x": False},
    )


def test_assert_condition_is_not_optimized_away_by_count(spark):
    checked_df = spark.range(3).filter(
        assert_condition(col("id") < 2, format_string("%d is too large", "id"))
    )
    with pytest.raises(PySparkException, match="2 is too large"):
        checked_df.count()
