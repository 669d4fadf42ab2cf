import numpy as np
import pytest

from tallyworks.llm import embedding_dedup
from tallyworks.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_vectors,
)
from tallyworks.llm.embedding_dedup import link_near_duplicates
from tests.llm.support import (
    assert_keeps_clashing_columns,
    embeddings,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def make_vectors_with_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).standard_normal((16, 5))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize("count", [100, 10**5, 10**9])
def test_pairs_at_threshold_share_a_bucket_at_any_table_size(count):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash.sized_for(count, 64, 0.9, 0.999, 4)
    vectors = normalize_vectors(rng.standard_normal((1000, 64)))
    left_buckets = lsh.buckets(vectors)
    right_buckets = lsh.buckets(make_vectors_with_cosine(rng, vectors, 0.9))
    assert (
        (left_buckets == right_buckets[:, :, :1])
        | (right_buckets == left_buckets[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.99


def test_high_recall_against_brute_force_without_false_positives(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.standard_normal((500, 100)))
    vectors = np.vstack(
        [
            vectors,
            make_vectors_with_cosine(rng, vectors, 0.9000001),
            make_vectors_with_cosine(rng, vectors, 0.8999999),
        ]
    )
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    rows = (
        link_near_duplicates(embeddings(spark, enumerate(vectors.tolist())))
        .orderBy("vec_id")
        .collect()
    )
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 900


def test_tiled_link_counts_are_exact_for_skewed_bucket_and_chain(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_TILE_SIDE", 16)
    monkeypatch.setattr(embedding_dedup, "PAIRS_PER_STEP", 500)
    rng = np.random.default_rng(3)
    chain = [normalize_vectors(rng.standard_normal((1, 48)))]
    for _ in range(40):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.93))
    dense_cluster = make_vectors_with_cosine(
        rng, np.repeat(chain[0], 150, axis=0), 0.96
    )
    vectors = rng.permutation(
        np.vstack([*chain, dense_cluster, dense_cluster[:20], dense_cluster[:5]])
    )
    link_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = link_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), recall=1 - 1e-7
    )
    assert_rows_equal(
        actual.drop("embedding"),
        [
            (vec_id, count, 0, vec_id == 0)
            for vec_id, count in enumerate(link_counts.tolist())
        ],
    )


def test_leaves_invalid_vectors_unlinked_and_handles_null_or_duplicate_ids(spark):
    invalid_rows = list(
        enumerate(
            [
                None,
                [],
                [0.0, -0.0],
                [1.0, None],
                [float("nan"), 1.0],
                [float("inf"), 1.0],
            ]
            * 2
        )
    )
    similar_rows = [
        (20, [1e-200, 0.0]),
        (20, [1e-200, 0.0]),
        (21, [1e200]),
        (None, [3.0, 0.1]),
    ]
    df = with_clashing_columns(
        embeddings(spark, [*invalid_rows, *similar_rows, (None, [0.0, 1.0])])
    )
    actual = link_near_duplicates(df).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows
    ]
    assert_rows_equal(
        [(row.vec_id, *row[-3:]) for row in actual], [*expected, (None, 0, None, True)]
    )
    assert_keeps_clashing_columns(actual)
