"""An append-only table with exactly-once micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.folder import Folder
from tallyworks.sources.tables import create_dataframe


class BatchTable:
    """Parquet files under `stream=ID/batch=N/`, readable as an ordinary partitioned table.

    Batch writes are atomic and idempotent. Batch IDs restart with each new checkpoint location,
    so the stream ID is part of the path.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Write a micro-batch, unless a previous attempt already committed it."""
        self._part(stream_id, batch_id).write_once(
            df.select(*self.schema.names).write.parquet
        )

    def streams(self) -> list[str]:
        """Return the IDs of the streams that have written to this table."""
        return [name.removeprefix("stream=") for name in self.folder.names()]

    def batches(self, stream_id: str) -> list[int]:
        """Return the IDs of a stream's committed batches."""
        return self._part(stream_id).numbers("batch")

    def read(
        self, stream_id: str | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the whole table, a single stream, or a single batch of a stream."""
        folder = self._part(stream_id, batch_id)
        if not folder.exists():
            return create_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder.path)
            .select(*self.schema.names)
        )

    def _part(self, stream_id: str | None, batch_id: int | None = None) -> Folder:
        if stream_id is None:
            return self.folder
        return self.folder / (
            f"stream={stream_id}"
            if batch_id is None
            else f"stream={stream_id}/batch={batch_id}"
        )
