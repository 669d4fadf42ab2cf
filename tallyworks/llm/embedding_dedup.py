"""Find near-duplicate embeddings: generate candidates with cross-polytope LSH, then verify cosine similarity.

Identical vectors are deduplicated first. Each vector is indexed in one primary bucket per table and probes a few
more. Within a bucket, every probing vector (query) is compared with every indexed vector (candidate), in tiles.
A pair that collides in several buckets is counted in only one, which each task can determine from the pair's bucket
lists. Tasks therefore return link counts and a spanning forest, and the pairs themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.cross_polytope import (
    CrossPolytopeHash,
    probes_hit_bucket,
    normalize_vectors,
)
from tallyworks.llm.frames import (
    Arrays,
    quoted_col,
    compute_columns,
    is_finite_vector,
    join_lookup,
)
from tallyworks.llm.tiles import compare_in_tiles
from tallyworks.operators.graph import connected_components, merge_components
from tallyworks.operators.skew import lookup_join
from tallyworks.plans.lineage import materialize

VECTORS_PER_TILE_SIDE = 512
COMPONENTS_PER_SLICE = 2**16
PAIRS_PER_STEP = 100_000


def link_near_duplicates(
    rows: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Shorter
    vectors are zero-padded. Each row counts as a separate vector regardless of id, so duplicate rows are linked.

    Args:
        recall: probability of finding a pair exactly at the threshold, at any table size. More similar pairs
            are found with higher probability, and identical vectors are always found.
        probes: number of buckets each vector probes per hash table. More probes require fewer tables.

    Returns:
        Every input row, with `n_links` (number of other rows directly linked), `component_id` (minimum id in its
        connected component, null only if all ids are null) and `kept` (whether that is the row's own id).
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and probes at least 1"
        )
    row_id = quoted_col(id_column)
    vector = quoted_col(vector_column)
    valid_rows = rows.filter(
        is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    # Join results back on a 128-bit digest to avoid shuffling the vectors as a join key.
    digest = {
        f"digest_{seed}": xxhash64(lit(seed), size(vector), vector) for seed in (1, 2)
    }
    keyed_vectors = valid_rows.select(vector, row_id, *digest.values()).toDF(
        "vector", "id", *digest
    )
    deduplicated = keyed_vectors.groupBy(*digest, "vector").agg(
        count("*").alias("copies"), F.min("id").alias("id")
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
    num_nodes, dimensions = nodes.agg(count("*"), F.max(size("vector"))).first()

    hashing = CrossPolytopeHash.sized_for(
        num_nodes, dimensions or 1, threshold, recall, probes
    )
    edges = materialize(_build_similarity_edges(nodes, hashing, threshold))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(
        edges.select(col("node").alias("a"), col("root").alias("b"))
    )
    members = nodes.join(degrees, "node", "left").join(labels, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    min_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    results = lookup_join(members, min_ids, ["component"]).select(
        *digest, n_links, "component_id"
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        component = coalesce(matched["component_id"], row_id)
        n_links = coalesce(matched["n_links"], lit(0))
        return {
            "n_links": n_links,
            "component_id": component,
            "kept": row_id.eqNullSafe(component),
        }

    return join_lookup(rows, digest, results, build_output_columns)


def _build_similarity_edges(
    nodes: DataFrame, hashing: CrossPolytopeHash, threshold: float
) -> DataFrame:
    """Return edges from each `node` to a connected `root`, with a partial count of the node's `links`."""

    def hash_vectors(vectors: pa.Array) -> Arrays:
        buckets = hashing.buckets(
            normalize_vectors(arrays.from_vectors(vectors, hashing.width, np.float64))
        )
        return [arrays.to_vectors(buckets.reshape(len(vectors), -1))]

    buckets = compute_columns(
        hash_vectors, "buckets array<long>", col("vector"), limit=COMPONENTS_PER_SLICE
    )
    index = materialize(nodes.select("node", "copies", "vector").withColumns(buckets))
    is_primary = col("probe") % hashing.probes == 0
    probe_rows = index.select(
        "node", posexplode("buckets").alias("probe", "group")
    ).select(
        "group",
        "node",
        lit(True).alias("is_left"),
        is_primary.alias("is_right"),
        lit(1).alias("load"),
    )
    # Most probed buckets contain no indexed vectors, so filter them out.
    primary_buckets = probe_rows.filter("is_right").select("group").distinct()
    probe_rows = materialize(
        lookup_join(probe_rows, primary_buckets, ["group"], "left_semi")
    )
    verify = partial(_verify_tiles, hashing, threshold)
    return compare_in_tiles(
        probe_rows,
        index,
        VECTORS_PER_TILE_SIDE,
        verify,
        "node long, root long, links long",
    )


def _verify_tiles(
    hashing: CrossPolytopeHash, threshold: float, table: pa.Table, offsets: np.ndarray
) -> Iterator[Arrays]:
    nodes, node_indices = np.unique(table["node"], return_inverse=True)
    copies = np.asarray(table["copies"])
    table_ids = hashing.table_of(np.asarray(table["group"]))
    buckets = arrays.from_lists(table["buckets"])[0].reshape(
        len(table), hashing.tables, hashing.probes
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for query_rows, candidate_rows in _find_similar_pairs(
        table, offsets, hashing.width, threshold
    ):
        is_first = _is_first_collision(
            buckets, table_ids, node_indices, query_rows, candidate_rows
        )
        query_rows = query_rows[is_first]
        candidate_rows = candidate_rows[is_first]
        np.add.at(link_counts, node_indices[query_rows], copies[candidate_rows])
        np.add.at(link_counts, node_indices[candidate_rows], copies[query_rows])
        roots = merge_components(
            roots, node_indices[query_rows], node_indices[candidate_rows]
        )
    linked = np.flatnonzero(link_counts)
    yield nodes[linked], nodes[roots[linked]], link_counts[linked]


def _find_similar_pairs(
    table: pa.Table, offsets: np.ndarray, width: int, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (query, candidate) row indices that share a tile and meet the cosine threshold."""
    vectors = arrays.from_vectors(table["vector"], width, np.float64)
    # Scaling by a power of two is exact and keeps the squared norms within floating-point range.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    queries = np.flatnonzero(table["is_left"])
    candidates = np.flatnonzero(table["is_right"])
    buffer, num_buffered = [], 0
    for left, right in zip(
        *(
            pairwise(np.searchsorted(side, offsets).tolist())
            for side in (queries, candidates)
        )
    ):
        left_rows = queries[slice(*left)]
        right_rows = candidates[slice(*right)]
        cosines = (
            vectors[left_rows]
            @ vectors[right_rows].T
            / np.sqrt(sq_norms[left_rows, None] * sq_norms[right_rows])
        )
        left_matches, right_matches = np.nonzero(
            (cosines >= threshold) & (left_rows[:, None] != right_rows)
        )
        if len(left_matches):
            buffer.append([left_rows[left_matches], right_rows[right_matches]])
            num_buffered += len(left_matches)
        if num_buffered >= PAIRS_PER_STEP:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _is_first_collision(
    buckets: np.ndarray,
    table_ids: np.ndarray,
    order: np.ndarray,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
) -> np.ndarray:
    """Return a mask that keeps each pair only in the first hash table where it collides.

    If both vectors probe each other's primary bucket in that table, keep the probe from the one first in `order`.
    """
    is_first = np.zeros(len(query_rows), bool)
    pending = np.arange(len(query_rows))
    for table in range(buckets.shape[1]):
        query = query_rows[pending]
        candidate = candidate_rows[pending]
        query_buckets = buckets[query, table]
        candidate_buckets = buckets[candidate, table]
        reverse_hit = probes_hit_bucket(candidate_buckets, query_buckets)
        is_first[pending] = (table_ids[query] == table) & (
            ~reverse_hit | (order[query] < order[candidate])
        )
        pending = pending[
            ~(reverse_hit | probes_hit_bucket(query_buckets, candidate_buckets))
        ]
    return is_first
