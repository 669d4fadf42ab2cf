"""Set and multiset operations on DataFrames. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from tallyworks.operators.skew import lookup_join


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def anti_join(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows that match `exclusions` on all of its columns, preserving duplicates among the rest.

    `DataFrame.subtract` would deduplicate the remaining rows, and `exceptAll` drops only one copy per match.
    """
    return lookup_join(df, exclusions.distinct(), exclusions.columns, "left_anti")


def compute_membership(sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows of all inputs, with one boolean membership column per input.

    Any intersection, union or difference of the inputs can be derived from this single shuffle.
    """
    tagged = union_all(
        *(df.withColumn("_set", lit(index)) for index, df in enumerate(sets.values()))
    )
    flags = (
        bool_or(col("_set") == index).alias(name) for index, name in enumerate(sets)
    )
    return tagged.groupBy(*tagged.drop("_set").columns).agg(*flags)
