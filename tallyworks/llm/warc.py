"""Build, parse, read and write records in the WARC format (ISO 28500).

A record consists of `head`, the payload and `RECORD_END`. The head contains the WARC header and, if the record
holds an HTTP message, the HTTP header, each followed by a blank line.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
)

from tallyworks.llm.frames import SLICE_BYTES, OutputSchema
from tallyworks.sources.files import read_file_bytes
from tallyworks.sources.selection import Paths

LINE_END = "\r\n"
RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)[ \t]*\r", re.IGNORECASE)
HTTP_CONTENT_TYPE = re.compile(rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE)


def header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields and escaping line breaks in values."""

    def format_field(name: str, value: Column | str) -> Column:
        text = lit(value).cast("string")
        escaped = replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), escaped)

    lines = (format_field(name, value) for name, value in fields.items())
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(RECORD_END))


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of a field in a record's WARC header, or null if the field is missing."""
    warc_header = substring_index(record.cast("string"), RECORD_END, 1)
    values = regexp_extract_all(warc_header, lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r]*)"))
    return get(values, 0)


def read_warc_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, zero-based `position`, `head` and `payload`.

    Directories are read recursively, regardless of file names, and empty files yield no records. Each file is read
    by a single task and must be smaller than 2 GB on disk. A malformed record fails the job.
    """
    output_schema = OutputSchema(
        "file string, position long, head binary, payload binary"
    )

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for uri, content in zip(batch["uri"].to_pylist(), batch["content"]):
                for position, (head, payload) in enumerate(
                    split_records(content.as_py(), uri)
                ):
                    buffer.append((uri, position, head, payload))
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= SLICE_BYTES:
                        yield output_schema.batch(list(map(list, zip(*buffer))))
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield output_schema.batch(list(map(list, zip(*buffer))))

    return (
        read_file_bytes(spark, paths, skip_empty=True)
        .select("uri", "content")
        .mapInArrow(parse, output_schema.spark)
    )


def write_warc_files(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write the `record` column as one WARC file per partition. The output directory must not already exist."""
    # The text writer copies bytes verbatim, and its line separator restores each record's terminator.
    unterminated = substring("record", 1, length("record") - len(RECORD_END)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        path, "gzip" if compressed else "none", lineSep=RECORD_END
    )


def split_records(content: bytes, file_name: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in a WARC file's content."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    line_end = LINE_END.encode()
    record_end = RECORD_END.encode()
    while first_line := stream.readline():
        start = stream.tell() - len(first_line)
        lines = [first_line]
        while lines[-1] not in (line_end, b""):
            lines.append(stream.readline())
        head = b"".join(lines)
        length_match = CONTENT_LENGTH.search(head)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not head.startswith(b"WARC/")
            or not length_match
            or stream.read(len(record_end)) != record_end
        ):
            raise ValueError(f"{file_name} has a broken WARC record at byte {start}")
        http_header, blank_line, payload = (
            block.partition(record_end)
            if HTTP_CONTENT_TYPE.search(head)
            else (b"", b"", block)
        )
        yield head + http_header + blank_line, payload
