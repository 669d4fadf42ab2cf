"""Page view reports over the `pageview_lines` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tallyworks.functions.text import tokens
from tallyworks.pageviews import domains, dumps, rankings
from tallyworks.plans.lineage import create_scratch_folder
from tallyworks.sinks.console import preview
from tallyworks.sources.tables import Table

LINES = Table("pageview_lines", dumps.DUMP_LINE_SCHEMA)


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.entries(LINES.read(spark, data_dir))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line on whitespace to inspect the raw format."""
    tokenized = LINES.read(spark, data_dir).select(
        "dump_hour", tokens(col("line")).alias("tokens")
    )
    return tokenized.withColumn("n_tokens", array_size("tokens"))


def popular_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with more than 500 views."""
    return rankings.filter_popular(_read_entries(spark, data_dir))


def popular_preview(
    spark: SparkSession, data_dir: str, domain: str = "en"
) -> DataFrame:
    """Print and return five arbitrary popular entries of a domain, scanning only as much input as needed."""
    return preview(
        rankings.filter_popular(
            dumps.parse_domain_entries(LINES.read(spark, data_dir), domain)
        ).select(*dumps.ENTRY_COLUMNS)
    )


def top_articles(spark: SparkSession, data_dir: str, domain: str = "en") -> DataFrame:
    """Return the five most viewed article entries of a domain."""
    return rankings.get_top_entries(
        rankings.articles(
            dumps.parse_domain_entries(LINES.read(spark, data_dir), domain)
        )
    )


def top_pages_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed articles per domain across all hours."""
    with_domain = _read_entries(spark, data_dir).filter(col("domain") != "")
    return rankings.get_top_pages(
        rankings.sum_article_views(with_domain, "domain"), "domain"
    )


def sorted_export(spark: SparkSession, data_dir: str, prefix: str = "en") -> DataFrame:
    """Export and return the entries of domains starting with `prefix`, sorted by view count."""
    target = create_scratch_folder(spark, "export") / "by-views"
    return dumps.export_by_views(LINES.read(spark, data_dir), prefix, target.path)


def domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, distinct pages, total views and missing or invalid view counts per domain."""
    return domains.compute_domain_totals(_read_entries(spark, data_dir))


def view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 view counts per domain."""
    return domains.estimate_view_quantiles(_read_entries(spark, data_dir))


def mobile_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between pages viewed on each language's desktop and mobile sites."""
    return domains.compute_mobile_overlap(_read_entries(spark, data_dir))
