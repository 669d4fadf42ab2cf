"""Activity summaries and rankings for repositories and their contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, split, struct, when

from tallyworks.activity.events import PUSH_EVENT, flatten_events
from tallyworks.operators.graph import page_rank


def summarize_repos(lines: DataFrame) -> DataFrame:
    """Count `entries`, `pushes` and distinct `logins` per repository, and find its most active login.

    Ties are broken by login in ascending order.
    """
    events = flatten_events(lines, "repo_name", "login", "event_type").filter(
        col("repo_name").isNotNull()
    )
    login_counts = events.groupBy("repo_name", "login").agg(
        count("*").alias("entries"),
        count_if(col("event_type") == PUSH_EVENT).alias("pushes"),
    )
    sort_key = when(col("login").isNotNull(), struct(-col("entries"), "login"))
    return login_counts.groupBy("repo_name").agg(
        F.sum("entries").alias("entries"),
        F.sum("pushes").alias("pushes"),
        count("login").alias("logins"),
        F.min(sort_key)["login"].alias("top_login"),
    )


def compute_contribution_rank(
    lines: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each node (`kind`, `name`) in the bipartite login-repository graph."""
    events = flatten_events(lines, "login", "repo_name")
    edges = events.select(
        concat(lit("login "), "login").alias("a"),
        concat(lit("repo "), "repo_name").alias("b"),
    )
    node_parts = split("node", " ", 2)
    scores = page_rank(edges.dropna().distinct(), iterations, damping)
    return scores.select(
        node_parts[0].alias("kind"), node_parts[1].alias("name"), "score"
    )
