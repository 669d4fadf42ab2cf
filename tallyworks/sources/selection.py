"""Resolve input paths to the files to read.

An existing path is treated literally, and any other as a glob. Folders are read recursively. Files matched by
multiple paths are deduplicated. Full file listings stay in the JVM, where Spark's scans maintain them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyworks.sources.folder import Folder, escape_glob

logger = logging.getLogger(__name__)

Paths = str | Sequence[str]

# File names that Spark's readers skip, and the subset that writers create as success markers or checksums.
HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc", re.DOTALL)
INCOMPLETE_UPLOAD_SUFFIX = "._COPYING_"


@dataclass(frozen=True)
class FileSelection:
    """Resolved input paths: `visible` files and folders that Spark can scan, and `hidden` files that it skips."""

    visible: list[str]
    hidden: list[str]


def select_files(
    spark: SparkSession, paths: Paths, pattern: str = "*"
) -> FileSelection:
    """Resolve `paths`, including hidden files only if their name matches the glob `pattern`.

    Unless listed explicitly, marker files are skipped silently, and hidden folders and incomplete
    uploads are skipped with a warning.
    """
    explicit_paths, glob_matches = set(), set()
    for path in [paths] if isinstance(paths, str) else paths:
        if (location := Folder(spark, path)).exists():
            explicit_paths.add(location.full_path)
        elif matches := location.matches():
            glob_matches.update(matches)
        else:
            raise ValueError(f"no file or folder matches {path}")

    hidden_paths = {
        path
        for path in explicit_paths | glob_matches
        if HIDDEN_FILE_PATTERN.fullmatch(_basename(path))
    }
    hidden_paths -= {
        path
        for path in hidden_paths & explicit_paths
        if Folder(spark, path).is_folder()
    }
    visible_paths = _remove_nested_paths((explicit_paths | glob_matches) - hidden_paths)
    hidden_paths.update(_find_hidden_paths(spark, visible_paths))

    name_filter = spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern)
    hidden_files = []
    for path in sorted(hidden_paths):
        if (
            path not in explicit_paths
            and MARKER_FILE_PATTERN.fullmatch(_basename(path))
        ) or path in visible_paths:
            continue
        if path not in explicit_paths and (
            path.endswith(INCOMPLETE_UPLOAD_SUFFIX) or Folder(spark, path).is_folder()
        ):
            logger.warning("%s is not read; name it outright to have it read", path)
        elif name_filter.matches(_basename(path)):
            hidden_files.append(path)
    return FileSelection(visible_paths, hidden_files)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _remove_nested_paths(paths: set[str]) -> list[str]:
    """Drop paths that are already covered by a recursive scan of another path."""

    def is_covered(path: str) -> bool:
        parent, _, name = path.rpartition("/")
        return (
            bool(parent)
            and not HIDDEN_FILE_PATTERN.fullmatch(name)
            and (parent in paths or is_covered(parent))
        )

    return sorted(path for path in paths if not is_covered(path))


def _find_hidden_paths(spark: SparkSession, roots: Iterable[str]) -> Iterator[str]:
    """Yield the hidden entries that a scan of `roots` would encounter, searching breadth-first."""
    for root in roots:
        level_glob = escape_glob(root)
        while Folder(spark, f"{level_glob}/*").has_match():
            for name_glob in ("[_.]*", f"*{INCOMPLETE_UPLOAD_SUFFIX}"):
                for path in Folder(spark, f"{level_glob}/{name_glob}").matches():
                    *folders, name = path.removeprefix(f"{root}/").split("/")
                    if HIDDEN_FILE_PATTERN.fullmatch(name) and not any(
                        map(HIDDEN_FILE_PATTERN.fullmatch, folders)
                    ):
                        yield path
            level_glob += "/*"
