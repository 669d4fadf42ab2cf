"""Read raw page view dumps and parse their lines into typed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.numbers import parse_integer
from tallyworks.functions.text import tokens
from tallyworks.session import default_settings
from tallyworks.sinks.sorted_files import write_sorted
from tallyworks.sinks.tables import export
from tallyworks.sources.files import listing_settings
from tallyworks.sources.folder import Folder
from tallyworks.sources.tables import create_dataframe

DUMP_HOUR_FIELD = StructField("dump_hour", TimestampNTZType())
DUMP_LINE_SCHEMA = StructType([DUMP_HOUR_FIELD, StructField("line", StringType())])
ENTRY_COLUMNS = ["domain", "page_name", "view_count", "size"]


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read `dump_hour` and `line` from the text files in the `dump_hour=...` partitions under `path`."""
    if Folder(spark, path).is_empty():
        return create_dataframe(spark, [], DUMP_LINE_SCHEMA)
    with default_settings(spark, listing_settings(spark)):
        return (
            spark.read.schema(DUMP_LINE_SCHEMA)
            .text(path)
            .select(*DUMP_LINE_SCHEMA.names)
        )


def entries(lines: DataFrame) -> DataFrame:
    """Replace `line` with typed columns parsed from its first four tokens; missing or invalid values are null.

    Lines are not trimmed, so leading whitespace produces an empty domain.
    """
    domain, page_name, view_count, size = (
        get("tokens", index) for index in range(len(ENTRY_COLUMNS))
    )
    return lines.withColumn(
        "tokens", evaluate_once(tokens(col("line"), len(ENTRY_COLUMNS) + 1))
    ).select(
        *lines.drop("line").columns,
        domain.alias("domain"),
        page_name.alias("page_name"),
        parse_integer(view_count, "int").alias("view_count"),
        parse_integer(size, "bigint").alias("size"),
    )


def parse_domain_entries(
    lines: DataFrame, domain: str, and_longer: bool = False
) -> DataFrame:
    """Parse the entries of `domain`, or of all domains with that prefix if `and_longer` is set.

    A prefix filter on the raw lines is pushed down to the scan, which avoids most of the tokenization.
    """
    parsed = entries(lines.filter(col("line").startswith(domain)))
    return parsed.filter(
        col("domain").startswith(domain) if and_longer else col("domain") == domain
    )


def load_dumps(lines: DataFrame, target: str) -> DataFrame:
    """Write one typed entry per line, including malformed lines, and return the written table."""
    return export(entries(lines), target)


def export_by_views(lines: DataFrame, prefix: str, target: str) -> DataFrame:
    """Write the entries of domains starting with `prefix`, sorted by view count with nulls first.

    Returns the written entries with their sort position (`place`). View counts are skewed towards a few small
    values, so ties are broken by input position, which lets a single value span any number of tasks and files.
    """
    domain_entries = parse_domain_entries(lines, prefix, and_longer=True).select(
        *ENTRY_COLUMNS
    )
    return write_sorted(domain_entries, ["view_count"], target, split_ties=True)
