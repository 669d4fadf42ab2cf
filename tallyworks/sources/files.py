"""Read text files line by line or as whole files.

A path may be a file, a folder or a glob; see `selection`. Spark skips hidden files, whose names start
with `_` or `.`, so each of those is read by a single task through the PyArrow filesystem API.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.functions.text import file_name, percent_decode
from tallyworks.session import default_settings
from tallyworks.sources.folder import Folder, escape_glob
from tallyworks.sources.selection import Paths, FileSelection, select_files
from tallyworks.sources.tables import create_dataframe

ROWS_PER_ARROW_BATCH = 4_096

# Estimated cost of opening a file. Spark's 4 MB default limits a task to 32 files, however small they are.
SMALL_FILE_BYTES = 64 * 2**10


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit parallel file listing to one task per core instead of one per path."""
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
    }


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack up to about 2,000 small files per task for actions in this context, producing fewer output files."""
    return default_settings(
        spark, {"spark.sql.files.openCostInBytes": str(SMALL_FILE_BYTES)}
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files into a `line` column, with one row per line."""
    selection = select_files(spark, paths)
    return _lines(_scan(spark, selection, "text"), selection).select("line").dropna()


def read_file_lines(spark: SparkSession, paths: Paths, pattern: str = "*") -> DataFrame:
    """Read files whose name matches the glob `pattern` into one (`uri`, `line`) row per line.

    Each file also produces a row with a null line, so that grouping by `uri` includes empty files.
    """
    selection = select_files(spark, paths, pattern)
    scan_df = _scan(spark, selection, "text", pathGlobFilter=pattern)
    return _lines(scan_df, selection).unionByName(
        _list_input_files(scan_df), allowMissingColumns=True
    )


def read_whole_files(
    spark: SparkSession, paths: Paths, skip_empty: bool = False
) -> DataFrame:
    """Like `read_file_bytes` for UTF-8 files: return `file_name`, the verbatim `body`, `n_bytes` and `modified_at`."""
    name = file_name(col("uri")).alias("file_name")
    body = col("content").cast("string").alias("body")
    return read_file_bytes(spark, paths, skip_empty).select(
        name, body, "n_bytes", "modified_at"
    )


def read_file_bytes(
    spark: SparkSession, paths: Paths, skip_empty: bool = False
) -> DataFrame:
    """Read one row per file with its `uri`, raw `content`, `n_bytes` and `modified_at`.

    Spark's scan skips zero-byte files. Unless `skip_empty` is set, they are added with a null `modified_at`.
    """

    def read_hidden_file(filesystem: fs.FileSystem, path: str) -> Iterator[tuple]:
        with filesystem.open_input_stream(path, compression=None) as stream:
            content = stream.read()
        if content or not skip_empty:
            yield content, len(content), (
                filesystem.get_file_info(path).mtime if content else None
            )

    selection = select_files(spark, paths)
    scan_df = _scan(spark, selection, "binaryFile")
    files_df = scan_df.select(
        col("_metadata.file_path").alias("uri"), "content", "length", "modificationTime"
    )
    if not skip_empty:
        nonempty_df = files_df.select(percent_decode(col("uri")).alias("path"))
        empty_df = _list_input_files(scan_df).join(
            nonempty_df, percent_decode(col("uri")) == col("path"), "left_anti"
        )
        files_df = files_df.unionByName(empty_df, allowMissingColumns=True)
    return _union_hidden_files(files_df, selection, read_hidden_file).select(
        "uri",
        coalesce("content", lit(b"")).alias("content"),
        coalesce("length", lit(0)).alias("n_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def _scan(
    spark: SparkSession, selection: FileSelection, file_format: str, **options: str
) -> DataFrame:
    with default_settings(spark, listing_settings(spark)):
        return spark.read.load(
            list(map(escape_glob, selection.visible)),
            file_format,
            recursiveFileLookup=True,
            **options,
        )


def _lines(scan_df: DataFrame, selection: FileSelection) -> DataFrame:
    def read_hidden_file(filesystem: fs.FileSystem, path: str) -> Iterator[tuple]:
        yield (None,)
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace"
        ) as stream:
            yield from ((line.removesuffix("\n"),) for line in stream)

    lines_df = scan_df.select(
        col("_metadata.file_path").alias("uri"), col("value").alias("line")
    )
    return _union_hidden_files(lines_df, selection, read_hidden_file)


def _union_hidden_files(
    df: DataFrame,
    selection: FileSelection,
    read_fn: Callable[[fs.FileSystem, str], Iterator],
) -> DataFrame:
    """Union `df` with rows from the hidden files: the `uri` followed by the columns that `read_fn` yields."""
    if not selection.hidden:
        return df
    spark = df.sparkSession
    schema = to_arrow_schema(df.schema.toNullable())

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            rows = read_fn(*fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1)))
            while chunk := [
                dict(zip(schema.names, (uri, *row)))
                for row in islice(rows, ROWS_PER_ARROW_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(chunk, schema)

    uris_df = create_dataframe(
        spark, [(Folder(spark, path).uri,) for path in selection.hidden], "uri string"
    )
    return df.union(uris_df.mapInArrow(read_partition, df.schema.toNullable()))


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `scan_df`, including empty files that produce no rows.

    The file list is parallelized within the JVM, so it is neither sent to Python nor embedded in the query plan.
    """
    spark = scan_df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toVector()
    )
    uris = spark._jsc.parallelize(
        getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(uris)
    ).rdd()
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri = regexp_replace("value", r"\A([^/]+):///", "$1:/").alias("uri")
    # Exclude Parquet summary files, which Spark lists but does not scan.
    return (
        DataFrame(java_dataset.toDF(), spark)
        .select(uri)
        .where(~col("uri").rlike(r"/_(common_)?metadata[^/=]*\z"))
    )
