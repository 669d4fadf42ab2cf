"""Ledger storage: read and upsert each consumer group's offset ranges."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.ledger.offsets import (
    LEDGER_SCHEMA,
    SUBSCRIPTION_KEYS,
    to_ledger_rows,
    group_ranges,
)
from tallyworks.operators.ranking import last_per_key
from tallyworks.operators.sets import union_all
from tallyworks.sinks.cassandra import CassandraTable
from tallyworks.sinks.keyed_table import KeyedTable, read_histories
from tallyworks.sources.folder import Folder, escape_glob
from tallyworks.sources.tables import is_cassandra
from tallyworks.streaming.message_log import PARTITION_COLUMNS

# Default consumer group under which the vote loader saves its offsets.
LOADER_GROUP = "loader_v1"

IMPORTED = "imported"
GROUP_PREFIX = "group-"


class Ledger:
    """Offset store backed by a folder or a Cassandra table, shared by any number of concurrent consumer groups.

    In a folder, each group writes to its own table, whose rows take precedence over imported ones. A missing
    folder is treated as an empty ledger. An unreadable folder raises an error and is never treated as empty.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        if any(
            name != IMPORTED and not name.startswith(GROUP_PREFIX)
            for name in self._names()
        ):
            raise ValueError(f"{location} holds something other than a ledger")

    def read(self) -> DataFrame:
        """Return the current row for each group and topic."""
        return self._current(f"{GROUP_PREFIX}*")

    def import_rows(self, df: DataFrame) -> None:
        """Import rows from another ledger. They apply until a group saves its own ranges for the topic."""
        self._table(IMPORTED).upsert(df)

    def begun(self, group: str) -> DataFrame:
        """Return the `from_offset` and `until_offset` that cover the group's saved ranges in each partition."""
        saved_ranges = group_ranges(self._current(_table_name(group)), group).filter(
            col("tpic_part").isNotNull()
        )
        return saved_ranges.groupBy(
            col("nom_tpic").alias("topic"), col("tpic_part").alias("part_no")
        ).agg(
            F.min("tpic_foff").alias("from_offset"),
            F.max("tpic_uoff").alias("until_offset"),
        )

    def start_offsets(self, group: str) -> DataFrame:
        """Return the `start_offset` at which the group resumes each partition, replaying its last batch."""
        return (
            self.begun(group)
            .select(*PARTITION_COLUMNS, col("from_offset").alias("start_offset"))
            .dropna()
        )

    def next_offsets(self, group: str) -> DataFrame:
        """Return the `start_offset` of the group's next batch, assuming the last batch completed."""
        return (
            self.begun(group)
            .select(*PARTITION_COLUMNS, col("until_offset").alias("start_offset"))
            .dropna()
        )

    def save(self, group: str, batch_ranges: DataFrame) -> None:
        """Replace all of the group's ranges for each topic in `batch_ranges`."""
        self._table(_table_name(group)).upsert(to_ledger_rows(batch_ranges, group))

    def _names(self) -> list[str]:
        return (
            []
            if is_cassandra(self.location)
            else Folder(self.spark, self.location).names()
        )

    def _table(self, name: str) -> KeyedTable | CassandraTable:
        if is_cassandra(self.location):
            return CassandraTable(self.spark, self.location, LEDGER_SCHEMA)
        return KeyedTable(
            self.spark, f"{self.location}/{name}", LEDGER_SCHEMA, SUBSCRIPTION_KEYS
        )

    def _current(self, group_table_glob: str) -> DataFrame:
        """Merge the imported rows with those of the group tables matching the glob, which take precedence."""
        if is_cassandra(self.location):
            return self._table(IMPORTED).read()
        history_dfs = (
            read_histories(
                self.spark, f"{escape_glob(self.location)}/{name}", LEDGER_SCHEMA
            ).withColumn("is_own", lit(is_group_table))
            for name, is_group_table in ((IMPORTED, False), (group_table_glob, True))
        )
        return last_per_key(
            union_all(*history_dfs), SUBSCRIPTION_KEYS, ["is_own", "revision"]
        ).select(*LEDGER_SCHEMA.names)


def _table_name(group: str) -> str:
    """Return the group's table name. Group names are hashed as they may contain any character or differ only in case."""
    return GROUP_PREFIX + hashlib.sha256(group.encode()).hexdigest()
