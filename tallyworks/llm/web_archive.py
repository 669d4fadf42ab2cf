"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. `payloads` stores deduplicated payloads keyed by SHA-256 digest.
`heads` stores each record's exact header bytes and payload digest. Joining them reconstructs the original
records byte for byte.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from tallyworks.llm import warc
from tallyworks.llm.frames import quoted_col
from tallyworks.operators.skew import lookup_join
from tallyworks.plans.lineage import SHUFFLE_CLEANUP_SETTINGS, materialize
from tallyworks.session import default_settings
from tallyworks.sources.folder import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link a record, and the original it revisits, to their source rows.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
UNKNOWN_URL = "about:blank"
HTML_TYPE = "text/html; charset=utf-8"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Create an archive with one record per page, using the page's UTF-8 HTML as the payload.

    Among pages with the same payload of at least `min_revisit_bytes`, the one with the highest id is a `response`
    and the others are `revisit` records referring to it. Null ids sort lowest, and rows tied for the highest id are
    all responses. Duplicate rows produce duplicate records. Null HTML becomes empty and a null URL `about:blank`.

    Args:
        fetched_at: the timestamp for all records. Defaults to the current time.
    """
    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized_df = pages.select(
        quoted_col(id_column).alias("id"),
        coalesce(quoted_col(url_column).cast("string"), lit(UNKNOWN_URL)).alias("url"),
        coalesce(quoted_col(html_column).cast("binary"), lit(b"")).alias("payload"),
    )
    metadata_columns = {
        "digest": _digest(col("payload")),
        "sha1": sha1("payload"),
        "bytes": length("payload"),
    }
    captures = materialize(normalized_df.withColumns(metadata_columns).drop("payload"))

    latest = F.max(struct("id", "url")).alias("original")
    originals = (
        captures.filter(col("bytes") >= min_revisit_bytes).groupBy("digest").agg(latest)
    )
    is_revisit = col("original").isNotNull() & ~col("id").eqNullSafe(col("original.id"))
    captures = lookup_join(captures, originals, ["digest"], "left").withColumn(
        "is_revisit", is_revisit
    )
    has_payload = (~col("is_revisit")).alias("has_payload")
    _write_archive(
        captures.select(
            _build_record_head(date).cast("binary").alias("head"), "digest", has_payload
        ),
        normalized_df,
        path,
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Create an archive from the `file`, `position`, `head` and `payload` returned by `warc.read_warc_files`."""
    records = records.withColumn("payload", coalesce("payload", lit(b"")))
    digest = _digest(col("payload")).alias("digest")
    _write_archive(
        records.select(
            "file", "position", "head", digest, lit(True).alias("has_payload")
        ),
        records,
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every `record` from its `head` and the full `payload`, which revisit records only reference.

    Each payload is verified against its digest on read, and a corrupt or missing payload fails the job.
    Records archived from files also include their `file` and `position`.
    """
    folder = Folder(spark, path)
    heads, payloads = (
        spark.read.parquet((folder / table).path) for table in ("heads", "payloads")
    )
    error_message = concat(lit("damaged or missing payload "), lower(F.hex("digest")))
    is_valid = assert_true(
        _digest(col("payload")) == col("digest"), error_message
    ).isNull()
    block = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    record = concat("head", block, lit(warc.RECORD_END.encode()))
    joined_df = lookup_join(heads, payloads, ["digest"], "left")
    return joined_df.filter(is_valid).withColumn("record", record).drop("has_payload")


def _write_archive(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both archive tables, deduplicating payloads by their exact bytes. A digest collision fails the job."""
    distinct_payloads = payloads.select(
        _digest(col("payload")).alias("digest"), "payload"
    ).distinct()

    def write_tables(staging_path: str) -> None:
        distinct_payloads.write.parquet(f"{staging_path}/payloads", compression="zstd")
        digest_counts = (
            spark.read.schema("digest binary")
            .parquet(f"{staging_path}/payloads")
            .groupBy("digest")
            .count()
        )
        if not digest_counts.filter(col("count") > 1).isEmpty():
            raise ValueError("two different payloads have the same digest")
        heads.write.parquet(f"{staging_path}/heads", compression="zstd")

    spark = heads.sparkSession
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        Folder(spark, path).write_new(write_tables)


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_record_head(date: str) -> Column:
    def if_revisit(value: Column | str) -> Column:
        return when(col("is_revisit"), value)

    http_header = warc.header(
        "HTTP/1.1 200 OK", {"Content-Type": HTML_TYPE, "Content-Length": col("bytes")}
    )
    fields = {
        "WARC-Type": if_revisit("revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("id"), col("url"), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        PAGE_ID: col("id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": if_revisit(REVISIT_PROFILE),
        "WARC-Refers-To": if_revisit(
            _record_id(col("original.id"), col("original.url"), date)
        ),
        "WARC-Refers-To-Target-URI": if_revisit(col("original.url")),
        "WARC-Refers-To-Date": if_revisit(date),
        REFERS_TO_PAGE_ID: if_revisit(col("original.id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + if_revisit(lit(0)).otherwise(col("bytes")).cast("long"),
    }
    return concat(warc.header(warc.VERSION, fields), http_header)


def _record_id(page_id: Column, url: Column, date: str) -> Column:
    """Derive a deterministic UUIDv8 from the capture, so a revisit can reference its original without a lookup."""
    capture_hash = sha2(
        concat_ws(" ", lit(date), F.hex("digest"), page_id.cast("string"), url), 256
    )
    return regexp_replace(
        capture_hash,
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
