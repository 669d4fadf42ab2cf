"""Text expressions. Whitespace means ASCII whitespace, so a non-breaking space is an ordinary character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    url_decode,
)

WHITESPACE = " \t\n\v\f\r"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return text.isNull() | ~text.rlike(r"\S")


def tokens(text: Column, limit: int = -1) -> Column:
    """Split on runs of whitespace without trimming: leading or trailing whitespace yields an empty token."""
    return split(text, r"\s+", limit)


def words(text: Column) -> Column:
    """Extract the non-empty, whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def file_name(uri: Column) -> Column:
    """Extract the decoded basename from a file URI."""
    return percent_decode(substring_index(uri, "/", -1))
