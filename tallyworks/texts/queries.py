"""Text reports on the `text_lines` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.ranges import sum_even_squares
from tallyworks.plans.lineage import create_scratch_folder
from tallyworks.sinks.tables import export
from tallyworks.sources.tables import Table
from tallyworks.texts import lines

LINES = Table("text_lines", "file_name string, line_no long, line string")


def grep_export(
    spark: SparkSession,
    data_dir: str,
    containing: str = "twinkle",
    lacking: str = "diamond",
) -> DataFrame:
    """Export lines that include `containing` but not `lacking` to a scratch directory, then read them back."""
    output_dir = create_scratch_folder(spark, "export") / "matches"
    return export(
        lines.filter_lines(LINES.read(spark, data_dir), containing, lacking),
        output_dir.path,
    )


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line of each file."""
    return lines.heads(LINES.read(spark, data_dir))


def without_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first line of each file, for example to remove headers."""
    return lines.drop_first_lines(LINES.read(spark, data_dir))


def concatenated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all files into one numbered sequence of lines."""
    return lines.concatenate_files(LINES.read(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and the number of files that contain it."""
    return lines.count_words(LINES.read(spark, data_dir))


def even_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squares of the even numbers up to 10, up to 100 and up to the table's row count."""
    return sum_even_squares(
        spark,
        {"ten": 10, "hundred": 100, "all_rows": LINES.read(spark, data_dir).count()},
    )
