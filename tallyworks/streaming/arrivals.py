"""File stream readers and streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

# By default, Spark silently skips a newly added file whose modification time is a week older than the latest file's.
MAX_FILE_AGE = "36500d"
BATCH_BYTES_PER_CORE = 8 * 2**20


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file in a directory once, oldest first, including late arrivals.

    Unless `files_per_batch` is set, each batch reads a few megabytes per core, and at least one file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_line_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    folder_columns: Sequence[StructField] = (),
) -> DataFrame:
    """Stream the text files under `path` as `line` rows, with partition columns from `name=value` directories."""
    schema = StructType([StructField("line", StringType()), *folder_columns])
    return create_file_stream_reader(spark, schema, files_per_batch).text(path)


def deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], remember: str | None = None
) -> DataFrame:
    """Deduplicate a stream by `keys`, across batches and restarts.

    By default, keys stay in state indefinitely. Set `remember` to a retention period, such as '2 days', to
    bound the state by expiring keys that long after they were read. The watermark uses processing time
    rather than event time, so rows are never dropped for arriving late.
    """
    if remember is None:
        return rows.dropDuplicates(list(keys))
    watermarked_df = rows.withColumn("_read_at", current_timestamp()).withWatermark(
        "_read_at", remember
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_read_at")
