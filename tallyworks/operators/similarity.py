"""Exact set similarity joins over (`owner`, `item`) rows, without comparing all pairs.

The `overlap` of two owners is the Jaccard similarity of their item sets: intersection size over union size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.bits import bit_mask
from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.lists import find_shared_items
from tallyworks.operators.ranking import top_per_key
from tallyworks.operators.skew import (
    fan_out_join,
    estimate_fan_out_size,
    lookup_join,
    salted_join,
    estimate_task_count,
)
from tallyworks.plans.lineage import materialize

# An item is rare if it has at most this many owners, and widespread otherwise.
MAX_RARE_ITEM_OWNERS = 64
# Maximum number of items per owner to sort in a single task.
MAX_SORTABLE_ITEMS = 1_000_000


def find_nearest_neighbours(
    owner_items: DataFrame,
    k: int,
    min_common: int = 1,
    rare_owners: int = MAX_RARE_ITEM_OWNERS,
) -> DataFrame:
    """Return each owner's `k` most similar neighbours among those sharing at least `min_common` items.

    Returns `owner`, `place`, `size`, `neighbour`, `neighbour_size`, `common` and `overlap`; ties are broken by
    ascending `neighbour`. The self-join uses only rare items, which yields fewer than `rare_owners` pairs
    per entry. Widespread items add only candidates that could still reach the top `k`, and are then
    counted in full for every pair, so the result is exact for any `rare_owners`.
    """
    is_rare = col("owners") <= rare_owners
    profile_aggs = count_if(~is_rare).alias("widespread"), _parity_mask(~is_rare)
    entries = _materialize_profiled_entries(
        owner_items, *profile_aggs, min_size=min_common
    )
    rare = entries.filter(is_rare & (col("owners") > 1))
    widespread = entries.filter(~is_rare)

    max_pairs = (rare.agg(F.sum(col("owners") - 1)).first()[0] or 0) // 2
    item_profiles = rare.select("item", "profile").repartition(
        estimate_task_count(owner_items.sparkSession, max_pairs), "item"
    )
    rare_matches = (
        item_profiles.toDF("item", "a")
        .join(item_profiles.toDF("item", "b").hint("merge"), "item")
        .filter(col("a.owner") < col("b.owner"))
        .select("a", "b", lit(1).alias("common"))
    )
    scored_pairs = materialize(
        _score_pairs(_sum_common(rare_matches, max_pairs), widespread, min_common)
    )
    thresholds = (
        _top_k_per_owner(scored_pairs, k)
        .filter(col("place") == k)
        .select("owner", col("overlap").alias("bar"))
    )
    candidates = (
        _widespread_contenders(widespread, thresholds, k, min_common)
        .distinct()
        .join(scored_pairs, ["a", "b"], "left_anti")
    )
    return _top_k_per_owner(
        scored_pairs.union(
            _score_pairs(
                candidates.withColumn("common", lit(0)), widespread, min_common
            )
        ),
        k,
    )


def _score_pairs(pairs: DataFrame, widespread: DataFrame, min_common: int) -> DataFrame:
    """Add shared widespread items to each pair's `common` count and keep pairs with at least `min_common`."""
    max_widespread_matches = least("a.widespread", "b.widespread")
    pairs = materialize(
        pairs.filter(col("common") + max_widespread_matches >= min_common)
    )
    widespread_matches = _find_common_entries(
        pairs.filter(max_widespread_matches > 0), widespread, "widespread"
    )
    return _sum_common(pairs.union(widespread_matches), pairs.count()).filter(
        col("common") >= min_common
    )


def _top_k_per_owner(scored_pairs: DataFrame, k: int) -> DataFrame:
    def orient_pair(source: str, target: str) -> Column:
        neighbour_cols = col(f"{target}.owner").alias("neighbour"), col(
            f"{target}.size"
        ).alias("neighbour_size")
        return struct(f"{source}.owner", f"{source}.size", *neighbour_cols)

    directed_pairs = scored_pairs.select(
        inline(array(orient_pair("a", "b"), orient_pair("b", "a"))),
        "common",
        _jaccard_similarity(),
    )
    return top_per_key(directed_pairs, ["owner"], [desc("overlap"), "neighbour"], k)


def _widespread_contenders(
    widespread: DataFrame, bars: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Generate candidate pairs (`a`, `b`) covering every top-`k` pair with no rare item in common.

    Items are grouped into tiers by frequency. Consider the lowest tier in which a pair shares an item.
    All owners with the same items as `b` from that tier upwards share at least as many items with `a` as
    `b` does, so only the `k` + 1 smallest of those sets can be in `a`'s top `k` (one may be `a` itself).
    This avoids a near-Cartesian product on items that almost every owner has.

    `bars` holds a similarity threshold (`bar`) for each owner that already has `k` neighbours through rare items.
    A pair's intersection is bounded by each side's suffix length (`left`), counted from their rarest shared item,
    so most such owners are pruned before the join. For the rest, parity masks prune pairs within the join.
    """
    tier = floor(log(4.0, "owners")).alias("tier")
    widespread_count = col("profile.widespread")
    suffix_length = (
        widespread_count - _rank_by_rarity(widespread_count, MAX_SORTABLE_ITEMS) + 1
    ).alias("left")
    tiered = materialize(
        widespread.select("owner", "profile", "item", tier, suffix_length)
    )
    tier_window = Window.partitionBy("profile").orderBy(desc("tier"))
    fingerprint = [
        bit_xor(bit_xor(xxhash64(lit(seed), "item"))).over(tier_window)
        for seed in (1, 2)
    ]
    tier_summaries = (
        tiered.groupBy("profile", "tier")
        .agg(
            F.sum(count("*")).over(tier_window).alias("held"),
            array(*fingerprint).alias("fingerprint"),
        )
        .filter(col("held") >= min_common)
    )
    smallest_sets = top_per_key(
        tier_summaries,
        ["tier", "fingerprint"],
        ["profile.size", "profile.owner"],
        k + 1,
    )

    probes, targets = (
        lookup_join(tiered, selection, ["profile", "tier"], "left_semi")
        for selection in (tier_summaries, smallest_sets)
    )
    # The target's rare items are not shared, so they only increase the union size.
    min_rare_counts = targets.groupBy("item").agg(
        F.min(col("profile.size") - widespread_count).alias("ballast")
    )
    probes = lookup_join(
        lookup_join(probes, bars, ["owner"], "left").fillna(0, ["bar"]),
        min_rare_counts,
        ["item"],
    )
    probes = probes.filter(
        col("left") / (col("profile.size") + col("ballast")) >= col("bar")
    )

    def prepare_join_side(entries: DataFrame, name: str, *extra_cols: str) -> DataFrame:
        return materialize(
            entries.select("item", "profile", "left", *extra_cols).toDF(
                "item", name, f"{name}_left", *extra_cols
            )
        )

    joined = _join_on_item(
        prepare_join_side(probes, "a", "bar"), prepare_join_side(targets, "b")
    )
    mask_bound = floor(
        (col("a.widespread") + col("b.widespread") - _mask_distance()) / 2
    )
    candidates = joined.withColumn(
        "common", least("a_left", "b_left", mask_bound)
    ).filter(_jaccard_similarity() >= col("bar"))
    return candidates.filter(
        (col("a.owner") != col("b.owner")) & (col("common") >= min_common)
    ).select(*_canonical_pair())


def _rank_by_rarity(length: Column, max_sortable_items: int) -> Column:
    """Rank each owner's items from 1, rarest first. In a set too large to sort, every item gets rank 1."""
    owner_window = Window.partitionBy(
        "owner", when(length > max_sortable_items, col("item"))
    )
    return row_number().over(owner_window.orderBy("owners", "item"))


def find_similar_pairs(
    owner_items: DataFrame,
    threshold: float,
    min_size: int = 1,
    max_sortable_items: int = MAX_SORTABLE_ITEMS,
) -> DataFrame:
    """Return all pairs `owner_a` < `owner_b` with at least `min_size` items each and `overlap` >= `threshold`.

    Two such sets must share one of their few rarest items (prefix filtering: Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008), so frequent items rarely generate candidate
    pairs. Pairs whose sizes or 64-bit parity masks differ too much are pruned within the join; only
    the rest have their items compared. A set too large to sort uses all of its items as its prefix.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    entries = _materialize_profiled_entries(
        owner_items, _parity_mask(lit(True)), min_size=min_size
    )

    size = col("profile.size")
    ranked = entries.withColumn("rank", _rank_by_rarity(size, max_sortable_items))

    def is_in_prefix(min_fraction: Fraction) -> Column:
        min_common = integer_divide(
            size * min_fraction.numerator + min_fraction.denominator - 1,
            min_fraction.denominator,
        )
        return col("rank") <= size - min_common + 1

    prefixes = materialize(
        ranked.filter(is_in_prefix(min_jaccard) & (col("owners") > 1))
    )
    larger = prefixes.select("item", col("profile").alias("a"))
    smaller = prefixes.filter(is_in_prefix(2 * min_jaccard / (1 + min_jaccard))).select(
        "item", col("profile").alias("b")
    )

    size_sum = col("a.size") + col("b.size")
    min_distance = greatest(col("a.size") - col("b.size"), _mask_distance())
    candidates = materialize(
        _join_on_item(larger, smaller)
        .filter(struct("a.size", "a.owner") > struct("b.size", "b.owner"))
        .filter(
            (size_sum - min_distance) * min_jaccard.denominator
            >= (size_sum + min_distance) * min_jaccard.numerator
        )
        .select(*_canonical_pair())
        .distinct()
    )
    common = col("common")
    return (
        _sum_common(
            _find_common_entries(candidates, entries, "size"), candidates.count()
        )
        .filter(
            common * min_jaccard.denominator
            >= (size_sum - common) * min_jaccard.numerator
        )
        .select(
            col("a.owner").alias("owner_a"),
            col("b.owner").alias("owner_b"),
            _jaccard_similarity(),
        )
    )


def _materialize_profiled_entries(
    owner_items: DataFrame, *profile_aggs: Column, min_size: int
) -> DataFrame:
    """Deduplicate and materialize the entries with each item's frequency (`owners`) and each owner's `profile`.

    A profile is a struct of `owner`, `size` and the `profile_aggs` results. It is carried through all
    downstream joins to avoid per-pair lookups.
    """
    entries = materialize(owner_items.select("owner", "item").dropna().distinct())
    item_counts = entries.groupBy("item").agg(count("*").alias("size"))
    entries = salted_join(
        entries,
        item_counts.withColumnRenamed("size", "owners"),
        ["item"],
        sizes=item_counts,
    )
    profiles = (
        entries.groupBy("owner")
        .agg(struct("owner", count("*").alias("size"), *profile_aggs).alias("profile"))
        .filter(col("profile.size") >= min_size)
    )
    return materialize(lookup_join(entries, profiles, ["owner"]))


def _find_common_entries(
    pairs: DataFrame, entries: DataFrame, length: str
) -> DataFrame:
    """Return one row with `common` = 1 for each item in `entries` that a pair shares."""
    a_is_shorter = col(f"a.{length}") <= col(f"b.{length}")
    owner_items = entries.select("owner", "item")
    shared = find_shared_items(
        pairs.select("a", "b"),
        owner_items,
        col("a.owner"),
        col("b.owner"),
        a_is_shorter,
    )
    return shared.select("a", "b", lit(1).alias("common"))


def _parity_mask(condition: Column) -> Column:
    """Hash each item matching `condition` to one of 64 bits and XOR the bits into a mask."""
    return bit_xor(when(condition, bit_mask(F.hash("item"))).otherwise(0)).alias("mask")


def _mask_distance() -> Column:
    """Return the masks' Hamming distance, a lower bound on the masked items' symmetric difference size."""
    return bit_count(col("a.mask").bitwiseXOR(col("b.mask")))


def _join_on_item(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on `item`, choosing the partition count from the estimated output size."""
    return fan_out_join(
        left,
        right,
        ["item"],
        estimate_task_count(
            left.sparkSession, estimate_fan_out_size(left, right, ["item"])
        ),
    )


def _sum_common(pairs: DataFrame, max_pairs: int) -> DataFrame:
    """Sum `common` per pair, repartitioning for up to `max_pairs` distinct pairs to bound the pairs per task."""
    repartitioned = pairs.repartition(
        estimate_task_count(pairs.sparkSession, max_pairs), "a", "b"
    )
    return repartitioned.groupBy("a", "b").agg(F.sum("common").alias("common"))


def _canonical_pair() -> tuple[Column, Column]:
    return least("a", "b").alias("a"), greatest("a", "b").alias("b")


def _jaccard_similarity() -> Column:
    return (col("common") / (col("a.size") + col("b.size") - col("common"))).alias(
        "overlap"
    )
