import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import arrays, near_dedup, shingles
from tallyworks.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_clusters,
)
from tallyworks.llm.weighted_minhash import WeightedMinHash
from tests.llm.support import (
    assert_keeps_clashing_columns,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def brute_force_clusters(texts, idf_power):
    shingle_counts = []
    for words in (text.lower().split() for text in texts):
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + doc_freq))
        for shingle, doc_freq in doc_freqs.items()
    }
    weights = [
        Counter(
            {shingle: tf * idf[shingle] ** idf_power for shingle, tf in counts.items()}
        )
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (weights[a] & weights[b]).total() >= 0.8 * (weights[a] | weights[b]).total():
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, words, num_edits):
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(pos, word) for pos, word in enumerate(words)]


@pytest.mark.parametrize("size", [3, 100, 5000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    left_weights, right_weights = np.random.default_rng(size).lognormal(
        1, 0.7, (2, size)
    )
    elements = arrays.mix64(np.arange(size))
    minhash = WeightedMinHash(bands=300, band_size=5)
    collision_rate = np.mean(
        minhash.samples(elements, left_weights)
        == minhash.samples(elements[::-1].copy(), right_weights[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.04,
    )


@pytest.mark.parametrize("idf_power", [0.5, 1])
def test_clusters_match_brute_force_across_blocks_buckets_and_tiles(
    spark, monkeypatch, idf_power
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 30_000)
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_TILE_SIDE", 1_000)
    rng, texts = random.Random(1), []
    for length in (60, 100, 150):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(25)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passages = [random_words(rng, 40) for _ in range(5)]
    texts += [sum(rng.choices(passages, k=5), []) for _ in range(40)]
    texts += [passages[0] + random_words(rng, 30) for _ in range(20)]
    texts = list(map(" ".join, texts)) + ["two words", "Two\nWORDS", "words two"]
    rng.shuffle(texts)

    cluster_ids = brute_force_clusters(texts, idf_power)
    assert 30 < len(set(cluster_ids)) < len(set(texts)) - 30
    actual = assign_duplicate_clusters(
        documents(spark, enumerate(texts)), SimilarityConfig(idf_power=idf_power)
    ).drop("text")
    assert_rows_equal(
        actual,
        [
            (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
            for doc_id, cluster_id in enumerate(cluster_ids)
        ],
    )


def test_large_near_duplicate_group_forms_single_cluster(spark):
    rng = random.Random(3)
    original = random_words(rng, 200)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1000)] + [
        random_words(rng, 20) for _ in range(2000)
    ]
    actual = assign_duplicate_clusters(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(actual.groupBy("class_size").count(), [(1000, 1000), (1, 2000)])


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    long_doc_words = random_words(rng, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (4, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (4, "c"),
    ]
    rows += [
        (8, " ".join(long_doc_words)),
        (7, " ".join(apply_random_edits(rng, long_doc_words, 100))),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    expected_clusters = [
        (1, 2),
        (1, 2),
        (3, 1),
        *[(4, 4)] * 4,
        (None, 2),
        (None, 2),
        (4, 1),
        (7, 2),
        (7, 2),
    ]
    actual = assign_duplicate_clusters(docs).select(
        "doc_id", "text", "class_id", "class_size"
    )
    assert_rows_equal(
        actual, [row + cluster for row, cluster in zip(rows, expected_clusters)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), zip([1, 3, 4, None, 4, 7]))
    assert_keeps_clashing_columns(deduplicated.collect())
