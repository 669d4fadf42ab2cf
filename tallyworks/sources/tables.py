"""Read stored tables and create DataFrames from in-memory data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.folder import Folder

CASSANDRA_PREFIX = "cassandra:"
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def is_cassandra(location: str) -> bool:
    """Return whether `location` refers to a Cassandra table rather than a path."""
    return location.startswith(CASSANDRA_PREFIX)


def table_options(location: str) -> dict[str, str]:
    """Reader and writer options for a Parquet path or for `cassandra:KEYSPACE.TABLE`."""
    if not is_cassandra(location):
        return {"format": "parquet", "path": location}
    keyspace, _, table = location.removeprefix(CASSANDRA_PREFIX).partition(".")
    if not keyspace or not table:
        raise ValueError(f"expected {CASSANDRA_PREFIX}KEYSPACE.TABLE, got {location!r}")
    return {"format": CASSANDRA_FORMAT, "keyspace": keyspace, "table": table}


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the table at `location`. The scan supports column pruning and predicate pushdown."""
    return spark.read.load(**table_options(location))


@dataclass(frozen=True)
class Table:
    """A table stored as `NAME.parquet` in a data folder."""

    name: str
    schema: StructType | str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in `data_dir`."""
        return Folder(spark, self.path(data_dir)).exists()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, so no file is opened until an action runs."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory tuples via Arrow, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def integers(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Return the integers from `first` to `last`, inclusive, in an `id` column."""
    return spark.range(first, last + 1)
