"""Folder operations on any Spark-supported filesystem, using the Hadoop `FileSystem` API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


def fetch_paths(spark: SparkSession, java_array: JavaArray) -> list[str]:
    """Fetch a JVM array of paths as strings in one transfer. Iterating would take several Py4J calls per path."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder that may or may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of the folder."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, as it appears in file listings."""
        return self._system.makeQualified(self._path).toString()

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self._system.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the fully qualified matches."""
        return self._paths_of(self._system.globStatus(self._path))

    def has_match(self) -> bool:
        """Return whether this path matches anything as a glob."""
        return bool(self._system.globStatus(self._path))

    def is_empty(self) -> bool:
        """Return whether the folder exists and has no entries visible to Spark."""
        return self.exists() and not self.names()

    def create(self) -> Folder:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths_of(self._system.listStatus(self._path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, partition_key: str) -> list[int]:
        """Return the sorted integer partition values of entries named `<partition_key>=N`."""
        prefix = f"{partition_key}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not exist."""
        target.parent.create()
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_new(self, write_fn: Callable[[str], object]) -> None:
        """Atomically create this folder, which must not exist, from the output of `write_fn(path)`.

        Files are written to a hidden staging path that is then renamed, so readers never see partial output.
        """
        staging = self.parent / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging.path)
            staging.move_to(self)
        except Exception:
            self._system.delete(staging._path, True)
            raise

    def write_once(self, write_fn: Callable[[str], object]) -> None:
        """Like `write_new`, but a no-op if a previous attempt already created the folder."""
        if not self.exists():
            self.write_new(write_fn)

    def copy_to(self, path: str) -> None:
        """Copy this folder to a new path. Intended for small folders."""
        target = Folder(self.spark, path)
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._system.getConf(),
        )

    def write_text(self, text: str) -> None:
        """Atomically write a small text file at this path, which must not exist."""

        def write_file(staging_path: str) -> None:
            stream = self._system.create(Folder(self.spark, staging_path)._path)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.write_new(write_file)

    def read_text(self) -> str:
        """Read the small text file at this path."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _paths_of(self, statuses: JavaArray | None) -> list[str]:
        if not statuses:
            return []
        return fetch_paths(
            self.spark,
            getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                statuses
            ),
        )


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
