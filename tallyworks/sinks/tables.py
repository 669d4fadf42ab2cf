"""Basic table writers. None of them overwrite or delete existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.sources.folder import Folder
from tallyworks.sources.tables import table_options


def export(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, location: str) -> None:
    """Add `rows` to the table at `location`, a Parquet path or `cassandra:KEYSPACE.TABLE`."""
    df.write.save(mode="append", **table_options(location))


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows whose unique key is not yet in the table, and return the full table.

    The call is idempotent: retrying after a partial write appends only the remaining rows.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    missing_df = (
        df.join(read_target(), list(keys), "left_anti")
        if Folder(spark, path).names()
        else df
    )
    if partition_by:
        missing_df = missing_df.hint("rebalance", *partition_by)
    missing_df.write.parquet(path, mode="append", partitionBy=list(partition_by))
    return read_target()
