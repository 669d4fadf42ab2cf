"""Set operations on the meetups of each trio's members (`trio_id` and the member columns `u1`, `u2`, `u3`).

A member's list has one meetup entry per visit, including duplicates. Comparisons between `u1` and `u2`
are null-safe: a null meetup is treated like any other value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tallyworks.operators.lists import (
    join_list_items,
    filter_not_in_list,
    repeat_rows,
    find_shared_items,
    with_lengths,
)

MEMBER_COLUMNS = ("u1", "u2", "u3")


def _to_list_entries(visits: DataFrame) -> DataFrame:
    entries = visits.select(
        col("member_id").alias("owner"), col("meetup").alias("item")
    )
    return entries.filter(col("owner").isNotNull())


def _count_visits(visits: DataFrame) -> DataFrame:
    """Pre-aggregate visits into a count per member and meetup before any joins."""
    return (
        _to_list_entries(visits)
        .groupBy("owner", "item")
        .agg(count("*").alias("visits"))
    )


def _deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Return one entry per member and meetup, for comparisons that do not need visit counts."""
    return _to_list_entries(visits).distinct()


def _meetup_column() -> Column:
    return col("item").alias("meetup")


def _unpivot_member_pairs(trios: DataFrame) -> DataFrame:
    """Unpivot `u1` and `u2` into two rows per trio, each with its `seat`, `member_id` and the `other` member."""

    def build_pair(member_col: str, peer_col: str) -> Column:
        return struct(
            lit(member_col).alias("seat"),
            col(member_col).alias("member_id"),
            col(peer_col).alias("other"),
        )

    return trios.select(
        "trio_id", inline(array(build_pair("u1", "u2"), build_pair("u2", "u1")))
    )


def common(trios: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct meetups that both `u1` and `u2` attend (INTERSECT)."""
    lists = _deduplicate_visits(visits)
    pairs = with_lengths(trios.drop("u3"), lists, "u1", "u2")
    shared = find_shared_items(
        pairs, lists, col("u1"), col("u2"), col("u1_length") <= col("u2_length")
    )
    return shared.select("trio_id", _meetup_column())


def combined(trios: DataFrame, visits: DataFrame) -> DataFrame:
    """Concatenate the lists of `u1` and `u2`, preserving duplicates (UNION ALL)."""
    members = _unpivot_member_pairs(trios).drop("other")
    return repeat_rows(
        join_list_items(members, _count_visits(visits), col("member_id")), "visits"
    ).select("trio_id", _meetup_column())


def either(trios: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct meetups that at least one of `u1` and `u2` attends (UNION)."""
    members = _unpivot_member_pairs(trios).drop("other")
    return (
        join_list_items(members, _deduplicate_visits(visits), col("member_id"))
        .select("trio_id", _meetup_column())
        .distinct()
    )


def subtract(trios: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the list of `u1` without any meetup that `u2` attended, preserving duplicates (anti join)."""
    lists = _count_visits(visits)
    pairs = trios.drop("u3").filter(col("u1") != col("u2"))
    unmatched = filter_not_in_list(
        join_list_items(pairs, lists, col("u1")), lists, col("u2")
    )
    return repeat_rows(unmatched, "visits").select("trio_id", _meetup_column())


def exclusive(trios: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the symmetric difference of the meetups of `u1` and `u2`, with the attendee's `seat` and `visits`."""
    lists = _count_visits(visits)
    members = _unpivot_member_pairs(trios.filter(col("u1") != col("u2")))
    unmatched = filter_not_in_list(
        join_list_items(members, lists, col("member_id")), lists, col("other")
    )
    return unmatched.select("trio_id", _meetup_column(), "seat", "visits")


def recommend(trios: DataFrame, visits: DataFrame) -> DataFrame:
    """Recommend to each trio member the unvisited meetups that both other members attend."""
    lists = _deduplicate_visits(visits.filter(col("meetup").isNotNull()))

    def build_request(member_col: str) -> Column:
        peer_a, peer_b = (name for name in MEMBER_COLUMNS if name != member_col)
        return struct(
            lit(member_col).alias("seat"),
            col(member_col).alias("member_id"),
            col(peer_a).alias("one"),
            col(peer_b).alias("other"),
            (col(f"{peer_a}_length") <= col(f"{peer_b}_length")).alias(
                "one_is_shorter"
            ),
        )

    member = col("member_id")
    peer_a = col("one")
    peer_b = col("other")
    requests = with_lengths(trios, lists, *MEMBER_COLUMNS).select(
        "trio_id", inline(array(*map(build_request, MEMBER_COLUMNS)))
    )
    requests = requests.filter((member != peer_a) & (member != peer_b))
    shared = find_shared_items(requests, lists, peer_a, peer_b, col("one_is_shorter"))
    return filter_not_in_list(shared, lists, member).select(
        "trio_id", "seat", member, _meetup_column()
    )
