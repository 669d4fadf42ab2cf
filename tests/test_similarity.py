"""Check the similarity searches against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tallyworks.operators import similarity, skew
from tallyworks.operators.similarity import find_nearest_neighbours, find_similar_pairs
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal


def group_items_by_owner(entries):
    item_sets = defaultdict(set)
    for owner, item in entries:
        if owner is not None and item is not None:
            item_sets[owner].add(item)
    return item_sets


def overlap(left, right):
    return len(left & right) / len(left | right)


def make_skewed_entries(seed):
    """Generate (owner, item) rows with skewed item frequencies.

    The data includes near-duplicate sets, very large sets, duplicate rows and nulls.
    """
    rng = random.Random(seed)
    probabilities = [1.0, 0.95, 0.5, 0.4, 0.2, 0.15, 0.1, 0.1] + [0.03] * 60
    entries = [
        (owner, item)
        for owner in range(90)
        for item, p in enumerate(probabilities)
        if rng.random() < p
    ]
    entries += [
        (owner + 100, item)
        for owner, item in entries
        if owner < 30 and rng.random() < 0.9
    ]
    entries += [
        (owner, item) for owner in (200, 201) for item in range(owner - 200, 150)
    ]
    return entries + entries[:20] + [(None, 1), (1, None), (300, 0), (301, 999)]


@pytest.mark.parametrize(
    "k, min_common, rare_owners", [(3, 2, 1), (3, 2, 8), (2, 1, 8), (5, 3, 1000)]
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, k, min_common, rare_owners
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 50)
    assert_exact_neighbours(
        spark, make_skewed_entries(seed=rare_owners + k), k, min_common, rare_owners
    )


def assert_exact_neighbours(spark, entries, k, min_common, rare_owners):
    item_sets = group_items_by_owner(entries)
    expected = []
    for owner, items in item_sets.items():
        candidates = [
            other
            for other in item_sets
            if other != owner and len(items & item_sets[other]) >= min_common
        ]
        top_k = sorted(
            candidates, key=lambda other: (-overlap(items, item_sets[other]), other)
        )[:k]
        expected += [
            (
                owner,
                rank,
                other,
                len(items & item_sets[other]),
                overlap(items, item_sets[other]),
            )
            for rank, other in enumerate(top_k, 1)
        ]

    neighbours_df = find_nearest_neighbours(
        create_dataframe(spark, entries, "owner long, item long"),
        k,
        min_common,
        rare_owners,
    )
    assert_rows_equal(
        neighbours_df.select("owner", "place", "neighbour", "common", "overlap"),
        expected,
    )


@pytest.fixture
def met(monkeypatch):
    """Record the output row count of each fan-out join that pairs owners by item."""
    join_row_counts = []

    def counting_join(*args):
        joined_df = skew.fan_out_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similarity, "fan_out_join", counting_join)
    return join_row_counts


def test_candidate_count_stays_linear_with_frequent_and_rare_items(
    spark, met, monkeypatch
):
    find_candidates = similarity._widespread_contenders
    candidate_counts = []

    def find_and_count_candidates(*args):
        candidate_counts.append((pairs_df := find_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(similarity, "_widespread_contenders", find_and_count_candidates)
    for num_owners in (500, 1000):
        rng = random.Random(num_owners)
        rare_entries = [
            (owner, owner // 10 * 30 + item)
            for owner in range(num_owners)
            for item in rng.sample(range(30), 15)
        ]
        frequent_entries = [
            (owner, -item)
            for item in range(1, 31)
            for owner in rng.sample(range(num_owners), num_owners // 3)
        ]
        assert_exact_neighbours(
            spark, rare_entries + frequent_entries, k=5, min_common=2, rare_owners=64
        )
        assert (
            candidate_counts[-1] <= num_owners
            and met[-1] <= 0.1 * 30 * (num_owners // 3) ** 2
        )


def test_items_shared_by_all_owners_do_not_cause_quadratic_join(spark, met):
    num_owners = 3000
    entries_df = spark.range(num_owners).selectExpr(
        "id AS owner", "explode(array(-1, -2, -3, id)) AS item"
    )
    neighbours_df = find_nearest_neighbours(entries_df, k=2, min_common=2).filter(
        "owner IN (0, 2999)"
    )
    assert_rows_equal(
        neighbours_df.select("owner", "neighbour", "common"),
        [(0, 1, 3), (0, 2, 3), (2999, 0, 3), (2999, 1, 3)],
    )
    assert find_similar_pairs(entries_df, 0.75).isEmpty()
    assert max(met) <= 10 * num_owners


@pytest.mark.parametrize(
    "threshold, min_size, sortable", [(0.75, 6, 1000), (0.6, 1, 7), (1.0, 2, 1000)]
)
def test_similar_pairs_match_brute_force(
    spark, monkeypatch, threshold, min_size, sortable
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 50)
    entries = make_skewed_entries(seed=min_size)
    item_sets = {
        owner: items
        for owner, items in group_items_by_owner(entries).items()
        if len(items) >= min_size
    }
    scored_pairs = [
        (a, b, overlap(item_sets[a], item_sets[b]))
        for a, b in combinations(sorted(item_sets), 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert len(expected) > 5

    entries_df = create_dataframe(spark, entries, "owner long, item long")
    assert_rows_equal(
        find_similar_pairs(entries_df, threshold, min_size, sortable), expected
    )
