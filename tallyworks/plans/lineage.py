"""Materialize and cache intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import default_settings, is_local
from tallyworks.sources.folder import Folder, TemporaryFolder

# Without this, a step's shuffle files stay on executor disks until the next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir`, which lasts as long as the application."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallyworks-")
        spark.sparkContext.setCheckpointDir(root)
    return TemporaryFolder(Folder(spark, root), prefix)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame that reads them back.

    Unlike `checkpoint()`, this computes the rows once and preserves size and column information for Catalyst.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "step"), compression
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit. Derived results must be written inside the block."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


def _write_and_read_back(
    rows: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = (folder / "rows").path
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
