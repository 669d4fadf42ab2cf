"""Cassandra table sink. Requires the Spark Cassandra connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sinks.tables import append
from tallyworks.sources.tables import read_table


class CassandraTable:
    """An existing table at `cassandra:KEYSPACE.TABLE` that stands in for a `KeyedTable` or a `BatchTable`.

    Cassandra replaces a row that has the same primary key, so every write is an upsert and writing a
    batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current rows. The connector pushes down filters on the partition key."""
        return read_table(self.spark, self.location).select(*self.schema.names)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` by primary key."""
        append(df.select(*self.schema.names), self.location)

    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Upsert a micro-batch. The stream and batch IDs are unused because upserts are idempotent."""
        self.upsert(df)
