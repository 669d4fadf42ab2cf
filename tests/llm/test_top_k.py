import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm import top_k
from tallyworks.llm.top_k import SortedListIndex, quantize_vector, top_inner_products
from tests.llm.support import embeddings, with_clashing_columns
from tests.support import assert_rows_equal


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        ]
        yield from (
            (query_id, rank, row_id, -neg_score)
            for rank, (neg_score, row_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    "width, largest", [(1, 5), (2, 1), (3, 200), (20, 3), (4, 2**29)]
)
def test_index_search_is_exact_with_ties(monkeypatch, width, largest):
    monkeypatch.setattr(top_k, "ROWS_PER_STEP", 8)
    rng = np.random.default_rng(width)
    ids = rng.permutation(400)
    vectors = rng.integers(-largest, largest + 1, (400, width))
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for num_queries in (1, 40):
        hits = SortedListIndex(ids, vectors).top(
            ids[:num_queries], vectors[:num_queries], 5
        )
        expected = [
            (query_id, row_id, score)
            for query_id, _, row_id, score in brute_force_top_k(
                rows[:num_queries], rows, 5
            )
        ]
        assert_rows_equal(zip(ids[hits.query], hits.row_id, hits.score), expected)


def test_index_search_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (100_000, 3)).astype(np.int64)
    index = SortedListIndex(np.arange(len(vectors)), vectors)
    index.top(np.arange(10), vectors[:10], 5)
    assert index.scored < 0.1 * 10 * len(vectors)


def test_sharded_search_with_query_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_SHARD", 300)
    monkeypatch.setattr(top_k, "COMPONENTS_PER_QUERY_BLOCK", 40)
    rows = list(enumerate(np.random.default_rng(1).integers(-4, 5, (200, 6)).tolist()))
    rows += (
        [(200 + i, rows[0][1]) for i in range(100)]
        + [(301, [9] * 6)] * 3
        + [(310, [7]), (320, [])]
    )
    df = with_clashing_columns(
        embeddings(spark, [*rows, (330, None), (340, [1, None]), (None, [99] * 6)])
    )
    actual = top_inner_products(df.filter("vec_id % 10 = 0"), df, 5)
    assert_rows_equal(
        actual, brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 5)
    )


def test_returns_all_rows_when_fewer_than_k_and_clamps_score_overflow(spark):
    df = embeddings(spark, [(0, [2.0**40]), (1, [2.0**40]), (2, [-3.0])])
    assert_rows_equal(
        top_inner_products(df.filter("vec_id = 0"), df, 5),
        [(0, 1, 1, 2**63 - 1), (0, 2, 2, -3 * 2**40)],
    )


def test_quantize_vector_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0039],
        None,
        [1.0, None],
        [float("nan")],
        [1.0, -float("inf")],
    ]
    actual = embeddings(spark, enumerate(vectors)).select(
        quantize_vector(col("embedding"), 256)
    )
    assert_rows_equal(actual, zip([[128, -1, 0], None, None, None, None]))
