import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from tallyworks.llm import arrays, hash_counts
from tallyworks.llm.hash_counts import (
    HashCounts,
    AggregationTier,
    count_duplicate_hashes,
    lookup_totals,
)
from tallyworks.sources.tables import create_dataframe


def compute_totals_by_block(spark, rows, buckets):
    def count_hashes(block):
        return HashCounts(
            *np.unique(arrays.mix64(np.asarray(block["value"])), return_counts=True)
        )

    return count_duplicate_hashes(
        create_dataframe(spark, rows, "block long, value long"), count_hashes, buckets
    ).toArrow()


@pytest.mark.parametrize(
    "fan_in", [3, 6, 100], ids=["three tiers", "two tiers", "one tier"]
)
def test_totals_are_exact_for_any_number_of_tiers(spark, monkeypatch, fan_in):
    monkeypatch.setattr(hash_counts, "FAN_IN", fan_in)
    rng = random.Random(0)
    blocks = {
        block << 33: [0, *rng.choices(range(3000), k=rng.randrange(100))]
        for block in range(40)
    }
    blocks[7] = [-1]
    rows = [(block, value) for block, values in blocks.items() for value in values]
    expected = Counter(arrays.mix64(np.array([value for _, value in rows])).tolist())

    totals = compute_totals_by_block(spark, rows, buckets=25)
    for block, values in blocks.items():
        hashes = np.unique(arrays.mix64(np.array(values)))
        actual = lookup_totals(hashes, totals.filter(pc.field("block") == block))
        assert actual.tolist() == [
            expected[hash_value] for hash_value in hashes.tolist()
        ]
    assert 7 not in totals["block"].to_pylist()
    assert not len(compute_totals_by_block(spark, [], buckets=25))


def test_hot_hash_does_not_cause_bucket_skew(spark, monkeypatch):
    max_bucket_sizes = []
    original_fn = hash_counts._answered

    def record_max_bucket_size(partial_counts, tier):
        max_bucket_sizes.append(
            partial_counts.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return original_fn(partial_counts, tier)

    monkeypatch.setattr(hash_counts, "FAN_IN", 32)
    monkeypatch.setattr(hash_counts, "_answered", record_max_bucket_size)
    totals = compute_totals_by_block(
        spark, [(block, 5) for block in range(1000)], buckets=1000
    )
    assert arrays.from_binary(totals["counts"], np.int64)[0].tolist() == [1000] * 1000
    assert len(max_bucket_sizes) == 2 and max(max_bucket_sizes) <= 2 * 32


def test_two_tiers_scale_to_tens_of_millions_of_buckets():
    first_tier = AggregationTier(20_000_000, 1).above()
    assert (
        first_tier.buckets <= hash_counts.FAN_IN and first_tier.above().districts == 1
    )
    assert 20_000_000 <= first_tier.above().buckets < 20_100_000
