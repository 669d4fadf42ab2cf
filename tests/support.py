"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import json
import os
import time
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.streaming.message_log import MESSAGE_SCHEMA, FileLog
from tallyworks.streaming.runner import StreamOptions

NOON = datetime(2024, 5, 19, 12)
PARTIES = [
    ("AAA", "Alfa"),
    ("BBB", "Beta"),
    ("BBB", "Beta Nova"),
    ("CCC", "Alfa"),
    ("NNN", None),
]


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows) -> Counter:
    """Convert rows to plain tuples and count the occurrences of each."""
    return Counter(
        map(_to_tuples, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:5]}; "
            f"{missing.total()} missing rows, such as {list(missing)[:5]}"
        )


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def make_empty_data_dir(data_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table in `data_dir` to `output_dir`, preserving its schema."""
    for table_path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


def assert_matches_sql(
    actual: DataFrame, connection, sql: str, approximate: str | None = None
) -> None:
    """Assert that columns and rows match the SQL result; only the `approximate` column is compared with a tolerance."""
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    if approximate is None:
        assert_rows_equal(actual, expected.fetchall())
        return
    index = actual.columns.index(approximate)
    actual_rows, expected_rows = (
        sorted(to_multiset(rows).elements()) for rows in (actual, expected.fetchall())
    )
    assert [row[:index] + row[index + 1 :] for row in actual_rows] == [
        row[:index] + row[index + 1 :] for row in expected_rows
    ]
    assert [row[index] for row in actual_rows] == pytest.approx(
        [row[index] for row in expected_rows], rel=1e-9
    )


def vote(cpf="1", sigla="AAA", **fields) -> str:
    """Build a vote as a JSON string. All voter IDs and parties in the tests are synthetic."""
    return json.dumps(
        {"cpf": cpf, "genero": "F", "idade": 30, "sigla": sigla, **fields}
    )


def message(offset, value, second=0, topic="t", part=0, key="st") -> tuple:
    return topic, part, offset, NOON + timedelta(seconds=second), key, value


def write_parties(path: str, rows=PARTIES) -> str:
    pq.write_table(pa.table(dict(zip(("sigla", "partido"), zip(*rows)))), path)
    return path


class Inbox:
    """Streaming source directory whose files are added in order, to be read one per micro-batch."""

    def __init__(self, path: str):
        self.path = path
        self._arrived = 0
        self._opened = time.time() - 3600
        os.makedirs(path)

    def add_messages(self, *batches: list[tuple]) -> FileLog:
        for rows in batches:
            table = pa.Table.from_pylist(
                [dict(zip(MESSAGE_SCHEMA.names, row)) for row in rows],
                to_arrow_schema(MESSAGE_SCHEMA),
            )
            pq.write_table(table, path := self._next_file(""))
            self._stamp(path)
        return FileLog(self.path, files_per_batch=1)

    def add_lines(self, lines: list[str], subdir: str = "") -> None:
        (path := self._next_file(subdir)).write_text(
            "".join(f"{line}\n" for line in lines)
        )
        self._stamp(path)

    def _next_file(self, subdir: str) -> Path:
        self._arrived += 1
        Path(self.path, subdir).mkdir(exist_ok=True)
        return Path(self.path, subdir, f"arrival-{self._arrived}")

    def _stamp(self, path: Path) -> None:
        os.utime(path, (self._opened + self._arrived,) * 2)


class SimulatedCrash(Exception):
    """Simulates a process crash after a batch is written but before it is committed."""


def fast_stream_options(checkpoint: str, after_batch=None) -> StreamOptions:
    return StreamOptions(
        checkpoint, interval=0, state_partitions=2, after_batch=after_batch
    )


def crashing_stream_options(checkpoint: str, after: int) -> StreamOptions:
    def crash(batch):
        if batch.number == after:
            raise SimulatedCrash

    return fast_stream_options(checkpoint, crash)
