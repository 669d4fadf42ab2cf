"""Event archive reports over the `activity_lines` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.activity import events, logins, repositories
from tallyworks.plans.lineage import create_scratch_folder
from tallyworks.sources.json_lines import lines_table

LINES_TABLE = lines_table("activity_lines")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, distinct logins, distinct event types and create events in the archive."""
    return logins.profile_archive(LINES_TABLE.read(spark, data_dir))


def actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct actor accounts as a flat table."""
    return events.get_distinct_actors(LINES_TABLE.read(spark, data_dir))


def login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per login."""
    return logins.count_by_login(
        events.flatten_events(LINES_TABLE.read(spark, data_dir), "login")
    )


def example_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event of each type as an example."""
    return events.get_first_event_per_type(LINES_TABLE.read(spark, data_dir))


def commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode push events into one row per commit."""
    return events.explode_commits(LINES_TABLE.read(spark, data_dir))


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a flat table partitioned by date and deduplicated by event id."""
    scratch_dir = create_scratch_folder(spark, "daily-events")
    lines = LINES_TABLE.read(spark, data_dir)
    return events.load_daily_table(
        lines, (scratch_dir / "events").path, (scratch_dir / "invalid").path
    )


def repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record, push and contributor counts and the most active login for each repository."""
    return repositories.summarize_repos(LINES_TABLE.read(spark, data_dir))


def contribution_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logins and repositories by PageRank over the contribution graph."""
    return repositories.compute_contribution_rank(LINES_TABLE.read(spark, data_dir))


def approx_distinct_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct logins per event type and overall."""
    return logins.estimate_distinct_logins(LINES_TABLE.read(spark, data_dir))


def heavy_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logins that account for at least 0.5% of the archive's records."""
    return logins.find_frequent_logins(LINES_TABLE.read(spark, data_dir))
