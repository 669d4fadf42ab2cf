"""Write globally sorted Parquet output, where file name order matches row order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from tallyworks.sources.tables import create_dataframe

# Spark pads part file numbers to five digits; with more files, name order would not match row order.
MAX_FILES = 100_000


def write_sorted(
    rows: DataFrame, order: Sequence[Column | str], path: str, split_ties: bool = False
) -> DataFrame:
    """Write sorted `rows` to the new folder `path` and read them back with a 1-based row number in `place`.

    Rows with equal sort keys go to the same partition, unless `split_ties` breaks ties by input position.
    Only enable it for rows read directly from a file scan, where positions are deterministic across task retries.

    The row number is the row's index within its file plus the row count of all preceding files. Only the
    per-file row counts, at most `MAX_FILES` values, are collected and broadcast.
    """
    spark = rows.sparkSession
    sorted_df = rows
    if split_ties:
        sorted_df = rows.withColumn("_position", monotonically_increasing_id())
        order = [*order, "_position"]
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
        sorted_df = sorted_df.repartitionByRange(
            MAX_FILES, *order
        ).sortWithinPartitions(*order)
    else:
        sorted_df = sorted_df.orderBy(*order)
    sorted_df.select(*rows.columns).write.option("maxRecordsPerFile", 0).parquet(path)

    stored_df = spark.read.schema(rows.schema).parquet(path)
    stored_df = stored_df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    row_counts = dict(sorted(stored_df.groupBy("_file").count().collect()))
    offsets_df = create_dataframe(
        spark,
        zip(row_counts, accumulate(row_counts.values(), initial=1)),
        "_file string, _start long",
    )
    row_number = col("_start") + col("_index")
    return stored_df.join(broadcast(offsets_df), "_file").select(
        row_number.alias("place"), *rows.columns
    )
