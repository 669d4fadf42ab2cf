"""Meetup recommendations using collaborative filtering on co-attendance.

The model is item-based nearest neighbours. Each attended meetup contributes its neighbours as candidates,
weighted by the share of its audience that also attends them. A candidate's score is the mean of these shares
plus a small popularity term. Meetups that are neither neighbours nor among the most popular cannot
reach a member's top k, so they are not scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    pmod,
    struct,
)

from tallyworks.meetups.audiences import build_audiences
from tallyworks.operators.lists import repeat_rows
from tallyworks.operators.numbering import numbered
from tallyworks.operators.ranking import top_per_key
from tallyworks.operators.similarity import find_nearest_neighbours
from tallyworks.operators.skew import (
    ROWS_PER_SHARD,
    lookup_join,
    salted_join,
    estimate_task_count,
)
from tallyworks.plans.lineage import materialize

# Model size: the number of exact nearest neighbours kept per meetup.
NEIGHBOURS = 20
# Added to the audience size to down-weight shares estimated from very small audiences.
SHRINKAGE = 2.0
POPULARITY_WEIGHT = 0.3


def recommend(
    visits: DataFrame, k: int = 5, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each member's top `k` unvisited meetups, or all of them if fewer remain.

    Until the final join, meetups are keyed by popularity `rank`, an integer that is cheaper to join, group
    and sort than the name. Score ties are broken in favour of the more popular meetup.
    """
    pairs = materialize(visits.select("member_id", "meetup").dropna().distinct())
    members = materialize(pairs.groupBy("member_id").agg(count("*").alias("attends")))
    meetups = pairs.groupBy("meetup").agg(count("*").alias("size"))
    popularity = numbered(meetups, [desc("size"), "meetup"]).withColumnRenamed(
        "place", "rank"
    )
    ranked = lookup_join(pairs, popularity, ["meetup"]).select("member_id", "rank")
    attended = materialize(lookup_join(ranked, members, ["member_id"]))

    # Each attended meetup yields a row per neighbour, one for an extra popular candidate and one for itself.
    rows_per_meetup = num_neighbours + 2
    member_count = members.count()
    num_partitions = estimate_task_count(
        visits.sparkSession, attended.count() * rows_per_meetup + member_count * k
    )
    signals = (
        _generate_neighbour_candidates(
            attended, popularity, num_neighbours, num_partitions
        )
        .unionByName(
            _generate_popular_candidates(members, popularity, k),
            allowMissingColumns=True,
        )
        .unionByName(attended.withColumn("is_own", lit(True)), allowMissingColumns=True)
    )
    # Co-locate a member's candidates so the task emits only the top k. Only very active members are sharded.
    shard = pmod("rank", ceil(col("attends") * rows_per_meetup / ROWS_PER_SHARD))
    mean_share = coalesce(F.sum("share"), lit(0)) / F.max("attends")
    score = mean_share + POPULARITY_WEIGHT * F.max("size") / max(member_count, 1)
    candidates = (
        signals.withColumn("shard", shard)
        .repartition(num_partitions, "member_id", "shard")
        .groupBy("member_id", "shard", "rank")
        .agg(score.alias("score"), F.max("is_own").alias("is_own"))
        .filter(col("is_own").isNull())
    )
    # Round to single precision to mask summation-order differences and keep ties deterministic across runs.
    scored = candidates.select(
        "member_id", "rank", col("score").cast("float").cast("double")
    )
    top_k = top_per_key(scored, ["member_id"], [desc("score"), "rank"], k)
    return lookup_join(top_k, popularity, ["rank"]).select(
        "member_id", "place", "meetup", "score"
    )


def _generate_neighbour_candidates(
    attended: DataFrame, popularity: DataFrame, num_neighbours: int, num_partitions: int
) -> DataFrame:
    """Return the `rank`, `size` and `share` of every neighbour of each attended meetup.

    Neighbours are joined as a single array and exploded only after repartitioning into `num_partitions`.
    """
    nearest = find_nearest_neighbours(
        build_audiences(attended.withColumnRenamed("rank", "meetup")), num_neighbours
    )
    share = col("common") / (col("size") + SHRINKAGE)
    candidate = struct(
        col("neighbour").alias("rank"),
        col("neighbour_size").alias("size"),
        share.alias("share"),
    )
    model = (
        nearest.groupBy("owner")
        .agg(collect_list(candidate).alias("proposed"))
        .withColumnRenamed("owner", "rank")
    )
    joined = salted_join(attended, model, ["rank"], sizes=popularity).repartition(
        num_partitions, "member_id", "rank"
    )
    return joined.select("member_id", "attends", inline("proposed"))


def _generate_popular_candidates(
    members: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return each member's `attends + k` most popular meetups, enough to include `k` unvisited ones."""
    depths = members.withColumn("depth", col("attends") + k)
    num_partitions = estimate_task_count(
        members.sparkSession, depths.agg(F.sum("depth")).first()[0] or 0
    )
    ranks = repeat_rows(
        depths.repartition(num_partitions, "member_id"), "depth"
    ).withColumnRenamed("copy", "rank")
    return lookup_join(ranks, popularity, ["rank"]).select(
        "member_id", "attends", "rank", "size"
    )
