"""Batch and streaming rankings of the most viewed entries and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyworks.operators.ranking import top, top_per_key
from tallyworks.pageviews.dumps import (
    DUMP_HOUR_FIELD,
    ENTRY_COLUMNS,
    parse_domain_entries,
)
from tallyworks.sinks.keyed_table import BUCKET_COUNT_THRESHOLD, KeyedTable
from tallyworks.streaming.runner import Batch, RunningStream, StreamOptions

_PAGE_VIEW_FIELDS = [
    StructField("page_name", StringType()),
    StructField("views", LongType()),
]
HOURLY_TOTAL_SCHEMA = StructType([DUMP_HOUR_FIELD, *_PAGE_VIEW_FIELDS])
HOURLY_RANK_SCHEMA = StructType(
    [DUMP_HOUR_FIELD, StructField("place", IntegerType()), *_PAGE_VIEW_FIELDS]
)


def articles(entries: DataFrame) -> DataFrame:
    """Filter out special pages (names containing a colon) and entries with a null page name."""
    return entries.filter(~col("page_name").contains(":"))


def filter_popular(entries: DataFrame, threshold: int = 500) -> DataFrame:
    """Return the entries with more than `threshold` views."""
    return entries.filter(col("view_count") > threshold)


def get_top_entries(entries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` entries by view count, without aggregating by page."""
    sort_order = [
        desc("view_count"),
        asc_nulls_last("page_name"),
        asc_nulls_last("size"),
    ]
    return top(entries.select(*ENTRY_COLUMNS), sort_order, k)


def sum_article_views(entries: DataFrame, group_col: str) -> DataFrame:
    """Return the total `views` per `group_col` and article."""
    valid_articles = articles(entries).filter(col("view_count").isNotNull())
    return valid_articles.groupBy(group_col, "page_name").agg(
        F.sum("view_count").alias("views")
    )


def get_top_pages(totals: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """Return the top `k` pages by `views` for each value of `group_col`."""
    return top_per_key(totals, [group_col], [desc("views"), "page_name"], k)


class HourlyRanking:
    """Persisted hourly top `k` articles by views for one domain; late data updates the hour it belongs to."""

    def __init__(self, spark: SparkSession, path: str, domain: str = "en", k: int = 5):
        page_keys = ["dump_hour", "page_name"]
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            HOURLY_TOTAL_SCHEMA,
            page_keys,
            buckets=BUCKET_COUNT_THRESHOLD,
        )
        self.places = KeyedTable(
            spark, f"{path}/places", HOURLY_RANK_SCHEMA, ["dump_hour", "place"]
        )
        self.domain = domain
        self.k = k

    def read(self) -> DataFrame:
        """Return the `page_name` and `views` for each `dump_hour` and rank (`place`)."""
        return self.places.read()

    def follow(self, lines: DataFrame, options: StreamOptions) -> RunningStream:
        """Start updating the ranking from a stream of `dump_hour` and `line`."""
        totals = sum_article_views(
            parse_domain_entries(lines, self.domain), "dump_hour"
        )
        return RunningStream(totals, self._revise, options)

    def _revise(self, batch: Batch) -> None:
        """Upsert the changed totals and rank those pages against the current top `k`.

        An unchanged page can only move up if a negative count reduced a top page's total. All totals
        are reread only for the hours in which that happened.
        """
        page_keys = self.totals.keys
        changed_totals = batch.rows
        top_pages = self.read().drop("place")
        self.totals.upsert(changed_totals)

        # Without the merge hint, Spark would collect and broadcast all changed totals in the batch.
        updates = changed_totals.withColumnRenamed("views", "views_now").hint("merge")
        updated_top_pages = top_pages.join(updates, page_keys)
        invalidated_hours = (
            updated_top_pages.filter(col("views_now") < col("views"))
            .select("dump_hour")
            .distinct()
        )
        candidates = changed_totals.unionByName(
            top_pages.join(updates, page_keys, "left_anti")
        )
        if not invalidated_hours.isEmpty():
            reloaded_totals = self.totals.resolve(
                self.totals.history().join(invalidated_hours, "dump_hour", "left_semi")
            )
            candidates = candidates.join(
                invalidated_hours, "dump_hour", "left_anti"
            ).unionByName(reloaded_totals)
        self.places.upsert(get_top_pages(candidates, "dump_hour", self.k))
