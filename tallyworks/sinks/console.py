"""Print DataFrames to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyworks.sources.tables import create_dataframe


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Show `n` arbitrary rows without truncation and return those same rows. The scan stops once it has enough."""
    preview_df = create_dataframe(df.sparkSession, df.take(n), df.schema)
    preview_df.show(n, truncate=False)
    return preview_df


def print_lines(lines: DataFrame) -> None:
    """Print a single-column DataFrame in order, fetching one partition at a time."""
    for (line,) in lines.toLocalIterator():
        print(line)
