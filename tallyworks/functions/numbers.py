"""Number and timestamp parsing. Invalid input returns null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# Spark's casts alone would also accept 'NaN', '1d', surrounding whitespace and non-ASCII digits.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
UTC_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def to_double(text: Column) -> Column:
    """Parse `text` as a double."""
    return when(_matches(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse `text` as an integer, rounding half away from zero. Return null if it overflows `data_type`.

    Digit-only strings use a cheap direct cast. Others are cast through a decimal for exact rounding, except
    for tiny values: rescaling something like '1e-999999999' would hang.
    """
    magnitude = F.abs(to_double(text))
    return (
        when(_matches(text, "[0-9]+"), text.try_cast(data_type))
        .when(magnitude < 0.1, lit(0).cast(data_type))
        .when(magnitude < 1e20, text.try_cast("decimal(21,0)").try_cast(data_type))
    )


def to_utc_time(text: Column) -> Column:
    """A real time written exactly like `2024-05-06T00:42:13Z`, as a timestamp without a zone."""
    return when(_matches(text, UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def strictly_between(value: Column, low: int, high: int) -> Column:
    """Like `Column.between`, but with exclusive bounds."""
    return (value > low) & (value < high)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that is exact over the full 64-bit range, unlike `floor(a / b)`."""
    return call_function("div", dividend, lit(divisor))
