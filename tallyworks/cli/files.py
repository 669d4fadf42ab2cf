"""Commands for text files, page view dumps, event archives, people and the music catalogue."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyworks.activity import logins
from tallyworks.activity.events import load_daily_table
from tallyworks.cli import options
from tallyworks.cli.options import (
    PATHS_OPTION,
    REJECTS_OPTION,
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    STREAM_OPTIONS,
    TARGET_OPTION,
    option,
)
from tallyworks.music import catalogue
from tallyworks.pageviews import dumps, rankings
from tallyworks.people.register import read_people
from tallyworks.sinks.console import print_lines
from tallyworks.sources.files import read_lines
from tallyworks.sources.json_lines import infer_schema, describe_schema
from tallyworks.sources.tables import read_table
from tallyworks.streaming.arrivals import read_line_stream
from tallyworks.texts import scans


def count_lines(spark: SparkSession, args: Namespace) -> None:
    """Print the number of lines in each text file."""
    print_lines(
        scans.with_report(scans.line_counts(spark, args.paths))
        .orderBy("file_name")
        .select("report")
    )


def count_keywords(spark: SparkSession, args: Namespace) -> None:
    """Count the lines with or without the given keywords in files that match a glob pattern."""
    options.output_result(
        scans.count_keyword_lines(
            spark, args.paths, args.pattern, args.containing, args.lacking
        ),
        args,
    )


def find_lines(spark: SparkSession, args: Namespace) -> None:
    """Find the lines in text files that contain one keyword but not another."""
    options.output_result(
        scans.find_matching_lines(spark, args.paths, args.containing, args.lacking),
        args,
    )


def describe_json(spark: SparkSession, args: Namespace) -> None:
    """List the path and the inferred type of every field in JSON-lines files."""
    options.output_result(
        describe_schema(spark, infer_schema(read_lines(spark, args.paths))), args
    )


def load_people(spark: SparkSession, args: Namespace) -> None:
    """Read person records from JSON-lines files using an explicit schema."""
    options.output_result(read_people(spark, args.paths, args.with_address), args)


def discount_music(spark: SparkSession, args: Namespace) -> None:
    """Read the music catalogue from JSON-lines files and apply a discount to every price."""
    options.output_result(
        catalogue.apply_discount(
            catalogue.read_catalogue(spark, args.paths), args.factor
        ),
        args,
    )


def load_pageviews(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of hourly page view dumps into a typed table."""
    dumps.load_dumps(dumps.read_dumps(spark, args.source), args.target)


def top_pageviews(spark: SparkSession, args: Namespace) -> None:
    """Find the five most viewed entries for a domain in dump files."""
    entries = dumps.parse_domain_entries(read_lines(spark, args.paths), args.domain)
    options.output_result(
        rankings.get_top_entries(
            rankings.articles(entries) if args.articles else entries
        ),
        args,
    )


def export_pageviews(spark: SparkSession, args: Namespace) -> None:
    """Export the entries from a directory of dumps, globally sorted by view count."""
    dumps.export_by_views(
        dumps.read_dumps(spark, args.source), args.prefix, args.target
    )


def stream_pageviews(spark: SparkSession, args: Namespace) -> None:
    """Update the hourly ranking of most viewed articles as dumps arrive."""
    lines = read_line_stream(
        spark, args.source, args.files_per_batch, [dumps.DUMP_HOUR_FIELD]
    )
    ranking = rankings.HourlyRanking(spark, args.target, args.domain)
    options.follow(ranking.follow(lines, options.build_stream_options(args)), args)


def load_events(spark: SparkSession, args: Namespace) -> None:
    """Load a table of archive lines into a flat event table partitioned by date."""
    load_daily_table(read_table(spark, args.source), args.target, args.rejects)


def top_logins(spark: SparkSession, args: Namespace) -> None:
    """Find the top 20 logins by record count in archive files."""
    options.output_result(logins.get_archive_top_logins(spark, args.paths), args)


def stream_logins(spark: SparkSession, args: Namespace) -> None:
    """Update the event count per login as archive files arrive."""
    lines = read_line_stream(spark, args.source, args.files_per_batch)
    options.follow(
        logins.LiveLoginCounts(spark, args.target).follow(
            lines, options.build_stream_options(args)
        ),
        args,
    )


KEYWORD_OPTIONS = [
    option("--pattern", default="*", help="glob for the file names"),
    option("--containing", nargs="+", default=[], metavar="WORD"),
    option("--lacking", nargs="+", default=[], metavar="WORD"),
]
SEARCH_OPTIONS = [
    option("--containing", required=True, metavar="WORD"),
    option("--lacking", metavar="WORD"),
]
WITH_ADDRESS_OPTION = option(
    "--with-address", action="store_true", help="also read the nested address"
)
FACTOR_OPTION = option(
    "--factor",
    type=float,
    default=catalogue.DISCOUNT_FACTOR,
    help="what prices are multiplied by",
)
DOMAIN_OPTION = option("--domain", default="en", help="the domain whose entries count")
ARTICLES_OPTION = option(
    "--articles", action="store_true", help="leave out special pages"
)
PREFIX_OPTION = option("--prefix", default="", help="how the exported domains start")

COMMANDS = {
    count_lines: [PATHS_OPTION],
    count_keywords: [PATHS_OPTION, *KEYWORD_OPTIONS, *OUTPUT_OPTIONS],
    find_lines: [PATHS_OPTION, *SEARCH_OPTIONS, *OUTPUT_OPTIONS],
    describe_json: [PATHS_OPTION, *OUTPUT_OPTIONS],
    load_people: [PATHS_OPTION, WITH_ADDRESS_OPTION, *OUTPUT_OPTIONS],
    discount_music: [PATHS_OPTION, FACTOR_OPTION, *OUTPUT_OPTIONS],
    load_pageviews: [SOURCE_OPTION, TARGET_OPTION],
    top_pageviews: [PATHS_OPTION, DOMAIN_OPTION, ARTICLES_OPTION, *OUTPUT_OPTIONS],
    export_pageviews: [SOURCE_OPTION, TARGET_OPTION, PREFIX_OPTION],
    stream_pageviews: [SOURCE_OPTION, TARGET_OPTION, DOMAIN_OPTION, *STREAM_OPTIONS],
    load_events: [SOURCE_OPTION, TARGET_OPTION, REJECTS_OPTION],
    top_logins: [PATHS_OPTION, *OUTPUT_OPTIONS],
    stream_logins: [SOURCE_OPTION, TARGET_OPTION, *STREAM_OPTIONS],
}
