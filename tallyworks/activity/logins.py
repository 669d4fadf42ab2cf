"""Batch and streaming aggregations of archive events by login."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
)
from pyspark.sql.types import LongType, StringType, StructType

from tallyworks.activity.events import CREATE_EVENT, EVENT_SCHEMA, flatten_events
from tallyworks.operators.ranking import top
from tallyworks.operators.sketches import estimate_distinct_counts, find_frequent_values
from tallyworks.sinks.keyed_table import BUCKET_COUNT_THRESHOLD, KeyedTable
from tallyworks.sources.files import read_lines
from tallyworks.sources.json_lines import prune_schema, infer_schema_with_hints, records
from tallyworks.sources.selection import Paths
from tallyworks.streaming.arrivals import deduplicate_stream
from tallyworks.streaming.runner import RunningStream, StreamOptions

EVENTS_VIEW = "activity_events"
LOGIN_COUNT_SCHEMA = (
    StructType().add("login", StringType()).add("event_count", LongType())
)

TOP_LOGINS_SQL = """
SELECT row_number() OVER (ORDER BY entry_count DESC, login NULLS LAST) AS place, login, entry_count
FROM (
    SELECT actor.login AS login, count(*) AS entry_count
    FROM IDENTIFIER(:view)
    GROUP BY actor.login
    ORDER BY entry_count DESC, login NULLS LAST
    LIMIT :k
)
"""


def register_archive_view(
    spark: SparkSession, paths: Paths, view: str = EVENTS_VIEW, only: Sequence[str] = ()
) -> DataFrame:
    """Register the nested events in archive files as the temp view `view`, using the full inferred schema.

    Returns the events. If `only` lists dotted field paths, the returned DataFrame parses just those fields.
    """
    lines = read_lines(spark, paths)
    schema = infer_schema_with_hints(lines, hints=EVENT_SCHEMA)
    records(lines, schema).createOrReplaceTempView(view)
    return records(lines, prune_schema(schema, only)) if only else spark.table(view)


def get_archive_top_logins(spark: SparkSession, paths: Paths, k: int = 20) -> DataFrame:
    """Register archive files as a temp view and return their top `k` logins by record count."""
    return top_logins(register_archive_view(spark, paths, only=["actor.login"]), k)


def count_by_login(events: DataFrame, login_col: str = "login") -> DataFrame:
    """Count records by `login_col`, which may be a nested field. Nulls form their own group."""
    return events.groupBy(col(login_col).alias("login")).agg(
        count("*").alias("entry_count")
    )


def top_logins(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` logins by record count from nested events."""
    return top(
        count_by_login(events, "actor.login"),
        [desc("entry_count"), asc_nulls_last("login")],
        k,
    )


def get_top_logins_sql(
    spark: SparkSession, view: str = EVENTS_VIEW, k: int = 20
) -> DataFrame:
    """Run the SQL equivalent of `top_logins` against the view created by `register_archive_view`."""
    return spark.sql(TOP_LOGINS_SQL, args={"view": view, "k": k})


def profile_archive(lines: DataFrame) -> DataFrame:
    """Compute one row of summary statistics in a single pass over the archive."""
    # Wrap the columns in structs so that count_distinct counts null as a distinct value.
    return flatten_events(lines, "login", "event_type").agg(
        count("*").alias("records"),
        count_distinct(struct("login")).alias("distinct_logins"),
        count_distinct(struct("event_type")).alias("distinct_types"),
        count_if(col("event_type") == CREATE_EVENT).alias("create_events"),
    )


def estimate_distinct_logins(lines: DataFrame) -> DataFrame:
    """Return exact `entries` and approximate distinct logins per event type, plus a total row with a null type."""
    events = flatten_events(lines, "event_type", "login").dropna(
        subset=["event_type", "login"]
    )
    return estimate_distinct_counts(events, "event_type", "login").withColumnRenamed(
        "estimate", "approx_logins"
    )


def find_frequent_logins(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return approximate counts for the logins (mostly bots) that account for at least `min_share` of the records."""
    heavy_hitters = find_frequent_values(
        flatten_events(lines, "login"), "login", min_share, tolerance
    )
    return heavy_hitters.withColumnRenamed("estimate", "approx_entries")


class LiveLoginCounts(KeyedTable):
    """Keyed table that stores the number of distinct event ids per login."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, LOGIN_COUNT_SCHEMA, ["login"], buckets=BUCKET_COUNT_THRESHOLD
        )

    def follow(self, lines: DataFrame, options: StreamOptions) -> RunningStream:
        """Start a streaming query that deduplicates archive events and upserts the count per login."""
        dedup_keys = ["login", "event_id"]
        events = deduplicate_stream(
            flatten_events(lines, *dedup_keys).dropna(subset=dedup_keys),
            dedup_keys,
            options.remember,
        )
        counts = events.groupBy("login").agg(count("*").alias("event_count"))
        return RunningStream(counts, lambda batch: self.upsert(batch.rows), options)
