"""Transformations on text files represented as (`file_name`, `line_no`, `line`) rows.

A row with a null `line` is a placeholder that only records that its file exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from tallyworks.functions.text import words
from tallyworks.operators.numbering import numbered
from tallyworks.operators.ranking import first_per_key
from tallyworks.operators.sets import anti_join
from tallyworks.plans.lineage import materialize


def _drop_null_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line").isNotNull())


def filter_lines(
    lines: DataFrame, containing: str, lacking: str | None = None
) -> DataFrame:
    """Return lines that include `containing` but not `lacking`. Both are matched as literal substrings."""
    matched_df = lines.filter(col("line").contains(containing))
    return (
        matched_df
        if lacking is None
        else matched_df.filter(~col("line").contains(lacking))
    )


def heads(lines: DataFrame) -> DataFrame:
    """Return the first line of each non-empty file."""
    return first_per_key(_drop_null_lines(lines), ["file_name"], ["line_no"])


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file.

    The first line numbers are materialized so Spark knows their size and can broadcast them if small, avoiding a
    shuffle of the text. Otherwise, joining on both file name and line number keeps a large file from causing skew.
    """
    first_line_keys = materialize(
        _drop_null_lines(lines)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    return anti_join(_drop_null_lines(lines), first_line_keys)


def concatenate_files(lines: DataFrame) -> DataFrame:
    """Concatenate all files in name order, adding each line's global row number as `place`."""
    return numbered(_drop_null_lines(lines), ["file_name", "line_no"])


def count_words(lines: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `word` and the number of `files` that contain it."""
    words_df = lines.select("file_name", explode(words(col("line"))).alias("word"))
    return words_df.groupBy("word").agg(
        count("*").alias("occurrences"), count_distinct("file_name").alias("files")
    )
