import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, substring

from tallyworks.llm import warc, web_archive
from tallyworks.llm.web_archive import archive_pages, archive_records, read_archive
from tallyworks.sources.tables import create_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal

LARGE = "é" * 500
SMALL = "x" * 999
TRICKY = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"


def pages(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "page_id long, url string, html string")
    )


def make_raw_warc_record(headers: bytes, block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\n"
        + headers
        + b"content-length:  %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def test_large_payloads_are_deduplicated_with_revisit_records(spark, at):
    rows = [
        (1, "u", LARGE),
        (3, "v\r\nWARC-Page-ID: 9", LARGE),
        (None, None, LARGE),
        (1, "u", LARGE),
    ]
    rows += [
        (4, "u", SMALL),
        (5, "u", SMALL),
        (6, "u", None),
        (7, "", ""),
        (8, "u", TRICKY),
        (9, "u", "y" * 3_000_000),
    ]
    archive_pages(pages(spark, rows), at("archive"))
    assert spark.read.parquet(at("archive/payloads")).count() == 5

    header_names = (
        web_archive.PAGE_ID,
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Refers-To",
    )
    header_cols = (warc.get_header_field(col("record"), name) for name in header_names)
    actual = (
        read_archive(spark, at("archive"))
        .select("record", "payload", *header_cols)
        .collect()
    )
    (original_id,) = (
        record_id for _, _, page_id, _, record_id, _ in actual if page_id == "3"
    )
    expected = []
    for page_id, _, html in rows:
        type_and_ref = (
            ("revisit", original_id)
            if html == LARGE and page_id != 3
            else ("response", None)
        )
        expected.append(
            ((html or "").encode(), page_id and str(page_id), *type_and_ref)
        )
    assert_rows_equal(
        [
            (payload, page_id, warc_type, refers_to)
            for _, payload, page_id, warc_type, _, refers_to in actual
        ],
        expected,
    )
    for record, payload, _, type_and_ref, _, _ in actual:
        ((_, body),) = warc.split_records(record, "record")
        assert body == (payload if type_and_ref == "response" else b"")


@pytest.mark.parametrize("compressed", [True, False])
def test_warc_records_round_trip_byte_for_byte(spark, tmp_path, at, compressed):
    headers = b"Content-Type: application/http\r\nX-Odd:\tcaf\xe9 \r\n"
    image = bytes(range(256)) * 9
    records = [
        make_raw_warc_record(b"WARC-Type: warcinfo\r\n", TRICKY.encode()),
        make_raw_warc_record(b"", b""),
    ]
    records += [
        make_raw_warc_record(
            headers, b"HTTP/1.1 200 OK\r\nAge: %d\r\n\r\n" % age + image
        )
        for age in (1, 2, 2)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        b"".join(map(gzip.compress, records) if compressed else records)
    )

    archive_records(warc.read_warc_files(spark, at("in")), at("archive"))
    assert spark.read.parquet(at("archive/payloads")).count() == 3
    warc.write_warc_files(
        read_archive(spark, at("archive")).orderBy("file", "position"),
        at("out"),
        compressed,
    )
    written = b"".join(
        path.read_bytes() for path in sorted(Path(at("out")).glob("part-*"))
    )
    assert (gzip.decompress(written) if compressed else written) == b"".join(records)


def test_reads_all_crawl_files_including_hidden_and_nested(spark, tmp_path):
    crawl_dir = tmp_path / "crawl[1]"
    names = ["a.warc", "_b.warc", ".c.warc", "segment/d.warc"]
    (crawl_dir / "segment").mkdir(parents=True)
    (crawl_dir / "empty.warc").touch()
    for name in names:
        (crawl_dir / name).write_bytes(
            gzip.compress(make_raw_warc_record(b"", name.encode()))
        )
    assert_rows_equal(
        warc.read_warc_files(spark, str(crawl_dir)).select(
            col("payload").cast("string")
        ),
        zip(names),
    )


def test_read_archive_raises_on_corrupt_payload(spark, at):
    archive_pages(pages(spark, [(1, "u", "intact")]), at("archive"))
    spark.read.parquet(at("archive/heads")).write.parquet(at("damaged/heads"))
    payloads = pq.read_table(at("archive/payloads"))
    # Write a synthetic copy with a deliberately corrupted payload.
    pq.write_table(
        payloads.set_column(1, "payload", pa.array([b"intakt"])), at("damaged/payloads")
    )
    with pytest.raises(PySparkException, match="damaged or missing payload"):
        read_archive(spark, at("damaged")).count()


def test_digest_collision_raises_and_leaves_no_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archive, "_digest", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="same digest"):
        archive_pages(
            pages(spark, [(1, "u", "ab"), (2, "u", "ac")]), str(tmp_path / "archive")
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("cut", [1, 5, 20])
def test_truncated_file_error_reports_file_and_byte_offset(cut):
    record = make_raw_warc_record(b"", b"payload")
    with pytest.raises(
        ValueError, match=f"a.warc has a broken WARC record at byte {len(record)}"
    ):
        list(warc.split_records(record + record[:-cut], "a.warc"))
