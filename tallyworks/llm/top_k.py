"""Exact top-k search by inner product, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Rows are hash-partitioned into shards and queries into blocks, and each block is searched against each shard in one
task. The per-shard top-k results are then merged. Nothing is broadcast, so both sides can be arbitrarily large.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.frames import OutputSchema, quoted_col, is_finite_vector
from tallyworks.operators.ranking import top_per_key
from tallyworks.plans.lineage import materialize

COMPONENTS_PER_SHARD = 2**20
COMPONENTS_PER_QUERY_BLOCK = 2**20
QUERIES_PER_TRAVERSAL = 512
ROWS_PER_STEP = 1024
INT64_INFO = np.iinfo(np.int64)


class SearchResults(NamedTuple):
    """Search hits as parallel arrays of query index, row id and score."""

    query: np.ndarray
    row_id: np.ndarray
    score: np.ndarray


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer `floor(scale * x)`. Return null if any is null or non-finite."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the `k` rows with the largest inner product for each query, or all rows if there are fewer.

    Both tables have integer ids and integer vectors. A query never matches a row with its own id, and ties go to
    the smaller id. Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded.
    Duplicate rows can match once per occurrence, duplicate queries are deduplicated, and different queries
    that share an id are evaluated separately. Scores are clamped to the range of a long.

    Returns:
        `query_id`, the one-based `rank`, the matched id and its `score`. Empty if either table is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _assign_partitions(
        queries, id_column, vector_column, "block", COMPONENTS_PER_QUERY_BLOCK
    )
    rows, num_shards = _assign_partitions(
        rows, id_column, vector_column, "shard", COMPONENTS_PER_SHARD
    )
    output_schema = OutputSchema("query long, query_id long, id long, score long")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return output_schema.arrow.empty_table()
        num_dims = max(
            1, *(arrays.lengths(side["vector"]).max() for side in (block, shard))
        )
        repeated = shard.take(
            np.repeat(np.arange(len(shard)), np.minimum(shard["copies"], k))
        )
        index = SortedListIndex(
            np.asarray(repeated["id"]),
            arrays.from_vectors(repeated["vector"], num_dims, np.int64),
        )
        results = []
        for batch in block.combine_chunks().to_batches(QUERIES_PER_TRAVERSAL):
            hits = index.top(
                np.asarray(batch["id"]),
                arrays.from_vectors(batch["vector"], num_dims, np.int64),
                k,
            )
            results.append(
                output_schema.batch(
                    [
                        batch["number"].take(hits.query),
                        batch["id"].take(hits.query),
                        *hits[1:],
                    ]
                )
            )
        return pa.Table.from_batches(results)

    def replicate_and_group(
        df: DataFrame, part: str, num_partitions: int
    ) -> GroupedData:
        return df.withColumn(
            part, explode(sequence(lit(0), lit(num_partitions - 1)))
        ).groupBy("block", "shard")

    cogrouped = replicate_and_group(queries, "shard", num_shards).cogroup(
        replicate_and_group(rows, "block", num_blocks)
    )
    top_hits = top_per_key(
        cogrouped.applyInArrow(search, output_schema.spark),
        ["query"],
        [col("score").desc(), "id"],
        k,
    )
    return top_hits.select(
        "query_id", col("place").alias("rank"), col("id").alias(id_column), "score"
    )


def _assign_partitions(
    table: DataFrame, id_column: str, vector_column: str, part: str, limit: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows, with a unique `number` and a partition id in `part`, and the partition count."""
    valid_df = table.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).cast("array<long>").alias("vector"),
    ).filter(col("id").isNotNull() & is_finite_vector(col("vector")))
    distinct_df = valid_df.groupBy("id", "vector").agg(count("*").alias("copies"))
    numbered_df = materialize(
        distinct_df.withColumn("number", monotonically_increasing_id())
    )
    num_rows, num_dims = numbered_df.agg(count("*"), F.max(size("vector"))).first()
    num_partitions = max(math.ceil(num_rows * (num_dims or 1) / limit), 1)
    return (
        numbered_df.withColumn(
            part, pmod(xxhash64("number"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


class SortedListIndex:
    """An index of a shard's rows, with one sorted list per dimension.

    Attributes:
        scored: the number of query-row inner products computed across all searches so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.ascending = np.argsort(vectors, axis=0)
        self.descending = self.ascending[::-1]
        self.scored = 0

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> SearchResults:
        """Return the top `k` rows for each query.

        Lists are scanned in descending order for positive query components and in ascending order for negative
        ones, and each row encountered is fully scored. The values at the current depth give an upper bound on
        the score of any unseen row, so a query stops once its kth score exceeds that bound. All queries advance
        together, so scoring takes one matrix multiplication per step.
        """
        num_rows, num_dims = self.vectors.shape
        dtype = _select_exact_dtype(queries, self.vectors)
        top_hits = SearchResults(*np.empty((3, 0), np.int64))
        kth_score = np.full(len(queries), INT64_INFO.min)
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active):
            active_queries = queries[active]
            # Increase the step size as fewer rows remain unseen, so each step finds a similar number of new rows.
            step = slice(
                depth,
                depth
                + math.ceil(
                    ROWS_PER_STEP * num_rows / (2 * num_dims * (num_rows - seen.sum()))
                ),
            )
            is_candidate = np.zeros(num_rows, bool)
            is_candidate[self.descending[step, (active_queries >= 0).any(axis=0)]] = (
                True
            )
            is_candidate[self.ascending[step, (active_queries < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            for start in range(0, len(new_rows), ROWS_PER_STEP):
                batch = new_rows[start : start + ROWS_PER_STEP]
                scores = _compute_inner_products(
                    active_queries, self.vectors[batch], dtype
                )
                self.scored += scores.size
                allowed = query_ids[active, None] != self.ids[batch]
                query, row = np.nonzero(
                    allowed
                    & (
                        scores
                        >= _get_score_thresholds(scores, allowed, kth_score[active], k)
                    )
                )
                top_hits = _merge_top_k(
                    top_hits,
                    SearchResults(
                        active[query], self.ids[batch[row]], scores[query, row]
                    ),
                    k,
                    kth_score,
                )
            seen[new_rows], depth = True, step.stop
            if seen.all():
                break
            frontier = self.vectors[
                [self.descending[depth], self.ascending[depth]], np.arange(num_dims)
            ]
            by_sign = np.hstack(
                [np.maximum(active_queries, 0), np.minimum(active_queries, 0)]
            )
            # Continue on equality: an unseen row that ties the kth score could still have a smaller id.
            active = active[
                _compute_inner_products(by_sign, frontier.reshape(1, -1), dtype)[:, 0]
                >= kth_score[active]
            ]
        return top_hits


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every inner product exactly."""
    upper_bound = np.abs(queries.astype(float)).sum(axis=1).max() * max(
        float(vectors.max()), -float(vectors.min())
    )
    return (
        np.float64
        if upper_bound < 2**52
        else np.int64 if upper_bound < 2**62 else object
    )


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, dtype: type
) -> np.ndarray:
    scores = queries.astype(dtype) @ vectors.astype(dtype).T
    return (
        scores.clip(INT64_INFO.min, INT64_INFO.max) if dtype is object else scores
    ).astype(np.int64)


def _get_score_thresholds(
    scores: np.ndarray, allowed: np.ndarray, kth_score: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's minimum qualifying score, using the batch's kth score if the query has none yet."""
    if scores.shape[1] > k and (kth_score == INT64_INFO.min).any():
        kth_score = np.maximum(
            kth_score,
            np.partition(np.where(allowed, scores, INT64_INFO.min), -k)[:, -k],
        )
    return kth_score[:, None]


def _merge_top_k(
    current_hits: SearchResults, new_hits: SearchResults, k: int, kth_score: np.ndarray
) -> SearchResults:
    """Merge two result sets, keeping the top `k` per query, and update `kth_score` in place."""
    hits = SearchResults(*map(np.concatenate, zip(current_hits, new_hits)))
    order = np.lexsort((hits.row_id, ~hits.score, hits.query))
    rank = np.arange(len(order)) - np.searchsorted(hits.query[order], hits.query[order])
    kth = order[rank == k - 1]
    kth_score[hits.query[kth]] = hits.score[kth]
    return SearchResults(*(field[order[rank < k]] for field in hits))
