"""Count and search lines in raw text files. All files are scanned in one job, with large files split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, format_string, lit

from tallyworks.functions.text import file_name
from tallyworks.sources.files import read_file_lines
from tallyworks.sources.selection import Paths
from tallyworks.texts.lines import filter_lines

# Report line format: the file name and its line count with thousands separators.
REPORT_FORMAT = "### %s: count %,d"


def _aggregate_per_file(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    aggregated_df = lines.groupBy("uri").agg(*agg_exprs)
    return aggregated_df.withColumn("uri", file_name(col("uri"))).withColumnRenamed(
        "uri", "file_name"
    )


def line_counts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the `file_name` and `line_count` of each file, including empty files."""
    return _aggregate_per_file(
        read_file_lines(spark, paths), count("line").alias("line_count")
    )


def with_report(counts: DataFrame) -> DataFrame:
    """Add a `report` column with each file's name and formatted line count."""
    return counts.withColumn(
        "report", format_string(REPORT_FORMAT, "file_name", "line_count")
    )


def find_matching_lines(
    spark: SparkSession, paths: Paths, containing: str, lacking: str | None = None
) -> DataFrame:
    """Return `file_name` and `line` for lines that include `containing` but not `lacking`, both matched literally."""
    matched_df = filter_lines(read_file_lines(spark, paths), containing, lacking)
    return matched_df.select(file_name(col("uri")).alias("file_name"), "line")


def count_keyword_lines(
    spark: SparkSession,
    paths: Paths,
    pattern: str,
    containing: Sequence[str],
    lacking: Sequence[str] = (),
) -> DataFrame:
    """Count lines by keyword in each file matching the glob `pattern`, plus a total row with a null `file_name`.

    The result has a `WORD_lines` column for each word in `containing` and `no_WORD_lines` for each in `lacking`.
    Words are matched as case-sensitive substrings.
    """
    line = col("line")
    predicates = {f"{word}_lines": line.contains(word) for word in containing}
    predicates |= {f"no_{word}_lines": ~line.contains(word) for word in lacking}
    if not predicates:
        raise ValueError("give at least one word to count")
    # Keywords may contain dots or differ only in case, so use temporary aliases and rename the columns at the end.
    count_exprs = {
        f"count_{index}": count_if(predicate)
        for index, predicate in enumerate(predicates.values())
    }
    per_file_df = _aggregate_per_file(
        read_file_lines(spark, paths, pattern),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    total_df = per_file_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs)
    )
    return per_file_df.unionByName(total_df, allowMissingColumns=True).toDF(
        "file_name", *predicates
    )
