"""A merge-on-read table with one current row per key, used in place of a key-value store."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyworks.operators.ranking import last_per_key
from tallyworks.session import default_settings
from tallyworks.sources.files import listing_settings
from tallyworks.sources.folder import Folder, escape_glob
from tallyworks.sources.tables import create_dataframe

# Number of revisions between compactions. Each compaction rewrites one bucket.
COMPACT_EVERY = 16
# Bucket count for tables that grow with the input, so an upsert rewrites at most a small part of the table.
BUCKET_COUNT_THRESHOLD = 64

REVISION_FIELD = StructField("revision", LongType())


class KeyedTable:
    """A keyed Parquet table stored under `generation=G/`. Concurrent writers are not supported.

    An upsert appends the changed rows in a `changes=R` folder, so its cost scales with the change rather than
    the table. Reads deduplicate by key, keeping the row with the highest `precedence` values and breaking ties
    by latest revision, which makes upserts idempotent.

    Keys are hashed into a fixed number of `buckets`. During each generation, the previous generation's current
    rows are compacted into `compacted=B`, one bucket at a time. Generations older than that are no longer read;
    the table's owner is responsible for deleting them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.buckets = buckets
        self._stored_schema = StructType(
            [*schema, REVISION_FIELD, StructField("bucket", IntegerType())]
        )

    def read(self) -> DataFrame:
        """Read the current row for each key. Filters on key columns are pushed down to the scan."""
        return self.resolve(self.history())

    def history(self) -> DataFrame:
        """Return all retained row versions with their `revision`. Some may be superseded."""
        latest_generation = self._newest_generation()
        history_df = self._rows(latest_generation)
        num_compacted = self._buckets_carried(latest_generation)
        if num_compacted < self.buckets:
            history_df = history_df.union(
                self._rows(latest_generation - 1).filter(col("bucket") >= num_compacted)
            )
        return history_df.drop("bucket")

    def resolve(self, history_df: DataFrame) -> DataFrame:
        """Return the current row for each key in `history_df`, which may be pre-filtered by key."""
        return self._latest(history_df).drop("revision")

    def upsert(self, rows: DataFrame) -> int:
        """Atomically upsert `rows` and return the new revision.

        Duplicate keys in `rows` are allowed only if the `precedence` columns break the tie.
        """
        generation_size = COMPACT_EVERY * self.buckets
        latest_generation = self._newest_generation()
        revision = (
            max(
                self._generation(latest_generation).numbers("changes"),
                default=latest_generation * generation_size - 1,
            )
            + 1
        )
        generation, offset = divmod(revision, generation_size)
        for bucket in range(
            self._buckets_carried(generation), offset // COMPACT_EVERY + 1
        ):
            compacted_df = self._latest(
                self._rows(generation - 1).filter(col("bucket") == bucket)
            )
            (self._generation(generation) / f"compacted={bucket}").write_new(
                compacted_df.write.parquet
            )

        bucket = (
            pmod(xxhash64(*self.keys), lit(self.buckets)).cast("int").alias("bucket")
        )
        changes_df = rows.select(
            *self.schema.names, lit(revision).cast("long").alias("revision"), bucket
        )
        # Sort by bucket so compaction can skip the Parquet pages of other buckets.
        write_fn = changes_df.sortWithinPartitions("bucket").write.parquet
        (self._generation(generation) / f"changes={revision}").write_new(write_fn)
        return revision

    def _latest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, [*self.precedence, "revision"])

    def _rows(self, generation: int) -> DataFrame:
        folder = self._generation(generation)
        return _scan(
            self.spark, [folder.path] if folder.exists() else [], self._stored_schema
        )

    def _buckets_carried(self, generation: int) -> int:
        return (
            len(self._generation(generation).numbers("compacted"))
            if generation
            else self.buckets
        )

    def _generation(self, generation: int) -> Folder:
        return self.folder / f"generation={generation}"

    def _newest_generation(self) -> int:
        generations = self.folder.numbers("generation")
        if not generations and self.folder.names():
            raise ValueError(
                f"{self.folder.path} holds something other than a keyed table"
            )
        return max(generations, default=0)


def read_histories(spark: SparkSession, glob: str, schema: StructType) -> DataFrame:
    """Read the rows and revisions of all keyed tables matching `glob` in a single scan."""
    generation_paths = sorted(Folder(spark, f"{glob}/generation=*").matches())
    paths = []
    for _, generations in groupby(
        generation_paths, lambda path: path.rpartition("/")[0]
    ):
        paths += sorted(generations, key=lambda path: int(path.rpartition("=")[2]))[-2:]
    return _scan(spark, paths, StructType([*schema, REVISION_FIELD]))


def _scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    if not paths:
        return create_dataframe(spark, [], schema)
    with default_settings(spark, listing_settings(spark)):
        return spark.read.schema(schema).parquet(
            *map(escape_glob, paths), recursiveFileLookup=True
        )
