"""Meetup reports over a data directory containing `meetup_visits` and `meetup_trios`."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.meetups import audiences, recommender, trios
from tallyworks.sources.tables import Table

VISITS = Table(
    "meetup_visits", "member_id long, meetup string, visited_at timestamp_ntz"
)
TRIOS = Table("meetup_trios", "trio_id long, u1 long, u2 long, u3 long")

# Default watchlists for the reach report.
WATCHLISTS = {
    "a": ("m1", "m2", "m3"),
    "b": ("m2", "m3", "m4", "m5"),
    "c": ("m1", "m3", "m5"),
}


def _read_trios_and_visits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return TRIOS.read(spark, data_dir), VISITS.read(spark, data_dir)


def common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meetups that the first two members of each trio both attend."""
    return trios.common(*_read_trios_and_visits(spark, data_dir))


def combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits by the first two members of each trio, including duplicates."""
    return trios.combined(*_read_trios_and_visits(spark, data_dir))


def either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meetups that at least one of the first two members of each trio attends."""
    return trios.either(*_read_trios_and_visits(spark, data_dir))


def subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first member's visits to meetups that the second member does not attend."""
    return trios.subtract(*_read_trios_and_visits(spark, data_dir))


def exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meetups that exactly one of the first two members of each trio attends."""
    return trios.exclusive(*_read_trios_and_visits(spark, data_dir))


def trio_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each trio member the unvisited meetups that both other members attend."""
    return trios.recommend(*_read_trios_and_visits(spark, data_dir))


def watchlist_reach(
    spark: SparkSession,
    data_dir: str,
    watchlists: Mapping[str, Collection[str]] = WATCHLISTS,
) -> DataFrame:
    """Count the members who attend any, and all, of the meetups in each watchlist."""
    return audiences.compute_watchlist_reach(VISITS.read(spark, data_dir), watchlists)


def related_meetups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meetup's top five related meetups by audience overlap."""
    return audiences.find_related_meetups(VISITS.read(spark, data_dir))


def similar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of members who attend nearly the same meetups."""
    return audiences.find_similar_members(VISITS.read(spark, data_dir))


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into connected components linked by shared meetups."""
    return audiences.find_communities(VISITS.read(spark, data_dir))


def learned_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2024-11-01"
) -> DataFrame:
    """Recommend five new meetups to each member, trained on the visits before `cutoff_date`."""
    is_before_cutoff = col("visited_at") < lit(cutoff_date).cast("timestamp_ntz")
    return recommender.recommend(VISITS.read(spark, data_dir).filter(is_before_cutoff))
