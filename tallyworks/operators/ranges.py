"""Aggregations over generated integer ranges, which Spark partitions without reading any input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyworks.operators.sets import union_all
from tallyworks.sources.tables import integers


def sum_even_squares(spark: SparkSession, ranges: Mapping[str, int]) -> DataFrame:
    """Return the count of even numbers and the exact sum of their squares for each named range from 1 to `n`."""
    # Use decimal because the sum overflows 64 bits at about five million numbers.
    number = col("id").cast("decimal(19,0)")
    sum_squares = coalesce(F.sum(number * number), lit(0)).alias("sum_squares")

    def aggregate_range(name: str, n: int) -> DataFrame:
        evens = integers(spark, 1, n).filter(col("id") % 2 == 0)
        labels = lit(name).alias("range_name"), lit(n).cast("long").alias("n")
        return evens.agg(*labels, count("*").alias("evens"), sum_squares)

    return union_all(*(aggregate_range(name, n) for name, n in ranges.items()))
