"""Audience analysis: watchlist reach, related meetups, similar members and communities.

Visits with a null member or meetup create no links, and duplicate visits count once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, when

from tallyworks.operators.graph import connected_components
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.similarity import find_nearest_neighbours, find_similar_pairs
from tallyworks.operators.skew import lookup_join, salted_join
from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import create_dataframe


def build_audiences(visits: DataFrame) -> DataFrame:
    """Convert visits to list entries with the meetup as `owner` and the member as `item`."""
    return visits.select(col("meetup").alias("owner"), col("member_id").alias("item"))


def compute_watchlist_reach(
    visits: DataFrame, watchlists: Mapping[str, Collection[str]]
) -> DataFrame:
    """For each watchlist, count the members who attend any of its meetups and those who attend all of them."""
    spark = visits.sparkSession
    meetup_sets = {name: set(meetups) for name, meetups in watchlists.items()}
    entries = [
        (name, len(meetups), meetup)
        for name, meetups in meetup_sets.items()
        for meetup in meetups
    ]
    lookup = LookupTable(
        create_dataframe(
            spark, entries, "list_name string, length long, meetup string"
        ),
        ["meetup"],
    )

    matched = visits.filter(
        col("member_id").isNotNull()
        & col("meetup").isin(set().union(*meetup_sets.values()))
    )
    attendance_counts = (
        lookup.attach(matched, "inner")
        .groupBy("list_name", "length", "member_id")
        .agg(count_distinct("meetup").alias("attended"))
    )
    reach = attendance_counts.groupBy("list_name").agg(
        count("*").alias("members_any"),
        count_if(col("attended") == col("length")).alias("members_all"),
    )
    return (
        create_dataframe(spark, zip(meetup_sets), "list_name string")
        .join(reach, "list_name", "left")
        .fillna(0)
    )


def find_related_meetups(
    visits: DataFrame, k: int = 5, min_common: int = 2
) -> DataFrame:
    """Return each meetup's exact `k` nearest neighbours by Jaccard similarity of their audiences."""
    return find_nearest_neighbours(build_audiences(visits), k, min_common).select(
        col("owner").alias("meetup"),
        "place",
        col("neighbour").alias("related"),
        col("common").alias("common_members"),
        "overlap",
    )


def find_similar_members(
    visits: DataFrame, threshold: float = 0.75, min_meetups: int = 6
) -> DataFrame:
    """Return all member pairs whose meetup sets have a Jaccard similarity of at least `threshold`."""
    lists = visits.select(col("member_id").alias("owner"), col("meetup").alias("item"))
    return find_similar_pairs(lists, threshold, min_meetups).toDF(
        "member_a", "member_b", "overlap"
    )


def find_communities(visits: DataFrame) -> DataFrame:
    """Assign each member to a community: a connected component of members linked by shared meetups.

    Each member's meetups are linked to one of them, the anchor. The resulting graph has only meetup nodes and
    at most one edge per visit, regardless of meetup size. Members inherit the component of their anchor.
    """
    attended = (
        visits.filter(col("member_id").isNotNull())
        .select("member_id", "meetup")
        .distinct()
    )
    anchors = materialize(
        attended.groupBy("member_id").agg(F.min("meetup").alias("node"))
    )
    edges = lookup_join(attended, anchors, ["member_id"]).select(
        col("meetup").alias("a"), col("node").alias("b")
    )
    labelled = lookup_join(anchors, connected_components(edges), ["node"], "left")

    isolated_id = when(col("node").isNull(), col("member_id"))
    keys = ["component", "loner"]
    members = materialize(
        labelled.select(
            "member_id",
            coalesce("component", "node").alias("component"),
            isolated_id.alias("loner"),
        )
    )
    communities = members.groupBy(*keys).agg(
        F.min("member_id").alias("community_id"), count("*").alias("size")
    )
    joined = salted_join(members, communities, keys, sizes=communities)
    return joined.select(
        "member_id", "community_id", col("size").alias("community_size")
    )
