"""Event schema, and transformations that flatten raw archive lines into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, isnotnull, posexplode, when
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tallyworks.functions.numbers import to_utc_time
from tallyworks.functions.text import is_blank
from tallyworks.operators.ranking import first_per_key
from tallyworks.plans.lineage import cached
from tallyworks.sinks.tables import append_missing
from tallyworks.sources.json_lines import records, with_fields

_TEXT = StringType()
ACTOR_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("login", _TEXT)
    .add("gravatar_id", _TEXT)
    .add("url", _TEXT)
    .add("avatar_url", _TEXT)
)
COMMIT_SCHEMA = (
    StructType()
    .add("sha", _TEXT)
    .add("author", StructType().add("name", _TEXT))
    .add("message", _TEXT)
)
EVENT_SCHEMA = (
    StructType()
    .add("id", _TEXT)
    .add("type", _TEXT)
    .add("actor", ACTOR_SCHEMA)
    .add("repo", StructType().add("name", _TEXT))
    .add("created_at", _TEXT)
    .add("payload", StructType().add("commits", ArrayType(COMMIT_SCHEMA)))
)

# Maps each flattened column used by the jobs to its field path in the event.
FIELD_PATHS = {
    "event_id": "id",
    "event_type": "type",
    "login": "actor.login",
    "repo_name": "repo.name",
    "created_at": "created_at",
    "commits": "payload.commits",
}
SUMMARY_COLUMNS = ["event_type", "event_id", "login", "repo_name", "created_at"]

PUSH_EVENT = "PushEvent"
CREATE_EVENT = "CreateEvent"


def _with_event_fields(lines: DataFrame, *columns: str) -> DataFrame:
    return with_fields(
        lines, EVENT_SCHEMA, {name: FIELD_PATHS[name] for name in columns}
    )


def flatten_events(lines: DataFrame, *columns: str) -> DataFrame:
    """Replace each non-blank `line` with the requested `FIELD_PATHS` columns, parsing only those fields."""
    return _with_event_fields(lines.filter(~is_blank(col("line"))), *columns).drop(
        "line"
    )


def get_distinct_actors(lines: DataFrame) -> DataFrame:
    """Return the distinct accounts that appear as an event's actor."""
    actors = records(lines, StructType([EVENT_SCHEMA["actor"]])).filter(
        col("actor").isNotNull()
    )
    return actors.select("actor.*").withColumnRenamed("id", "actor_id").distinct()


def get_first_event_per_type(lines: DataFrame) -> DataFrame:
    """Return the first event of each type in arrival order (`line_id`)."""
    return first_per_key(
        flatten_events(lines, *SUMMARY_COLUMNS), ["event_type"], ["line_id"]
    ).select(*SUMMARY_COLUMNS)


def explode_commits(lines: DataFrame) -> DataFrame:
    """Explode push events into one row per commit, numbered from 1 within each line."""
    pushes = flatten_events(lines, "event_type", "repo_name", "commits").filter(
        col("event_type") == PUSH_EVENT
    )
    commits = pushes.filter(forall("commits", isnotnull)).select(
        "line_id", "repo_name", posexplode("commits").alias("index", "commit")
    )
    return commits.select(
        "line_id",
        (col("index") + 1).alias("commit_no"),
        "repo_name",
        "commit.sha",
        col("commit.author.name").alias("author_name"),
        "commit.message",
    )


def load_daily_table(lines: DataFrame, target: str, rejects_path: str) -> DataFrame:
    """Load events, deduplicated by id, into a table partitioned by `event_date` and return the stored table.

    The first valid line is kept for each id. Lines without an id or a valid timestamp are written to
    `rejects_path`. Only new keys are appended, so the load is idempotent and can be run incrementally.
    """
    parsed = _with_event_fields(lines, *SUMMARY_COLUMNS).withColumn(
        "created_at", to_utc_time(col("created_at"))
    )
    is_valid = col("event_id").isNotNull() & col("created_at").isNotNull()
    # Cache so the input is parsed once for both tables. The raw text is cached only for invalid lines.
    with cached(
        parsed.select(
            "line_id", *SUMMARY_COLUMNS, when(~is_valid, col("line")).alias("line")
        )
    ) as events:
        append_missing(
            events.filter(~is_valid).select("line_id", "line"),
            rejects_path,
            ["line_id"],
        )
        deduplicated = first_per_key(
            events.filter(is_valid).drop("line"), ["event_id"], ["line_id"]
        )
        event_date = col("created_at").cast("date").alias("event_date")
        daily_events = deduplicated.select(
            "event_id", event_date, "created_at", "event_type", "login", "repo_name"
        )
        return append_missing(
            daily_events, target, ["event_id"], partition_by=["event_date"]
        )
