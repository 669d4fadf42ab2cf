"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. Texts that share a band of their MinHash signatures are candidates, and a
candidate pair is linked if its exact weighted Jaccard similarity meets the threshold.

Candidate pairs are never materialized. Each bucket is first compared against one of its members, which clusters
even a very large group of near duplicates in linear time. If a bucket still spans several clusters, texts outside
its largest cluster are compared with all its members. This gives the same clusters as verifying every candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from tallyworks.llm import arrays
from tallyworks.llm.frames import (
    Arrays,
    quoted_col,
    utf8_col,
    unique_column_name,
    join_lookup,
)
from tallyworks.llm.shingles import (
    WeightedShingles,
    map_weighted_shingles,
    materialize_blocks,
)
from tallyworks.llm.tiles import compare_in_tiles
from tallyworks.llm.weighted_minhash import WeightedMinHash
from tallyworks.operators.graph import connected_components
from tallyworks.operators.skew import lookup_join
from tallyworks.plans.lineage import materialize

PROFILE_SCHEMA = "node long, load long, total double, shared double, bands array<long>, shingles binary, weights binary"
SHINGLES_PER_TILE_SIDE = 500_000
TEXTS_PER_TILE_SIDE = 100
DIGEST_BYTES = 16
# Prevents floating-point summation order from rejecting a pair whose similarity equals the threshold.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    A pair with similarity s is missed with probability `(1 - s**band_size)**bands`: by default 7 in 100,000
    at 0.8, and less than one in a billion at 0.9.

    The inverse document frequency is raised to `idf_power`. At the standard value of 1, the shingles of a text with
    a thousand near duplicates get such low weights that one changed word can push a copy below the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 24
    band_size: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes at least 1"
            )


def assign_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a cluster: its connected component in the near-duplicate graph.

    Case and whitespace are ignored, and a text shorter than a shingle counts as one shingle. A text without words
    matches only exact duplicates; null is treated as empty. Every row counts as a document, regardless of its id.

    Returns:
        All input rows, with `class_id` (the cluster's minimum id, null only if all its ids are), `class_size` (its
        row count) and `kept`, which is true for the row with that id and for duplicates of that row.
    """
    doc_id = quoted_col(id_column)
    text = _text(text_column)

    def build_cluster_columns(cluster: Column) -> dict[str, Column]:
        is_representative = cluster["leads"] & doc_id.eqNullSafe(cluster["class_id"])
        return {
            "class_id": cluster["class_id"],
            "class_size": cluster["class_size"],
            "kept": is_representative,
        }

    return join_lookup(
        docs,
        {"digest": _digest(text)},
        _cluster_distinct_texts(docs, doc_id, text, similarity),
        build_cluster_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the minimum-id row of each cluster from `assign_duplicate_clusters`, exactly once even if it is repeated."""
    doc_id = quoted_col(id_column)
    text = _text(text_column)
    digest_column = unique_column_name(docs, "digest")
    rank_column = unique_column_name(docs, "place")
    tiebreakers = [
        quoted_col(name).cast("string")
        for name in docs.columns
        if name not in (id_column, text_column)
    ]
    # Catalyst keeps one row per text in each task before the shuffle, so heavily duplicated texts do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(digest_column).orderBy(doc_id.asc_nulls_last(), *tiebreakers)
    )
    distinct_docs = (
        docs.withColumn(digest_column, _digest(text))
        .withColumn(rank_column, row_number)
        .filter(col(rank_column) == 1)
    )
    near_duplicates = _cluster_distinct_texts(docs, doc_id, text, similarity).filter(
        ~col("leads")
    )
    return distinct_docs.join(
        near_duplicates.select(col("digest").alias(digest_column)),
        digest_column,
        "left_anti",
    ).drop(digest_column, rank_column)


def _text(name: str) -> Column:
    return coalesce(utf8_col(name), lit(""))


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, DIGEST_BYTES)


def _cluster_distinct_texts(
    docs: DataFrame, doc_id: Column, text: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return `digest`, `class_id` and `class_size` per distinct text, with `leads` marking cluster representatives."""
    grouped_by_text = docs.select(text.alias("text"), doc_id.alias("id")).groupBy(
        "text"
    )
    texts = grouped_by_text.agg(count("*").alias("copies"), F.min("id").alias("id"))
    texts = materialize_blocks(texts.withColumn("digest", _digest(col("text"))))

    threshold = similarity.threshold - ROUNDING_TOLERANCE
    build_profiles = partial(
        _build_profiles,
        WeightedMinHash(similarity.bands, similarity.band_size),
        threshold,
    )
    profiles = map_weighted_shingles(
        texts,
        similarity.shingle_words,
        similarity.idf_power,
        build_profiles,
        PROFILE_SCHEMA,
    )

    members = lookup_join(
        texts, _label_components(materialize(profiles), threshold), ["node"], "left"
    )
    members = members.select(
        "digest", "id", "copies", coalesce("label", "node").alias("label")
    )
    representative = F.min(struct(isnull("id"), "id", "digest")).alias("first")
    clusters = members.groupBy("label").agg(
        representative, F.sum("copies").alias("class_size")
    )
    is_representative = col("digest") == col("first.digest")
    joined = lookup_join(members, clusters, ["label"])
    return joined.select(
        "digest",
        col("first.id").alias("class_id"),
        "class_size",
        is_representative.alias("leads"),
    )


def _build_profiles(
    sampler: WeightedMinHash,
    threshold: float,
    block: pa.Table,
    shingles: WeightedShingles,
) -> Arrays:
    """Compute the band keys and shared shingles of each text that could have a near duplicate.

    The fraction of a text's weight shared with other texts is an upper bound on similarity, which prunes most texts.
    """
    total_weight = np.bincount(shingles.row, shingles.weight, len(block))
    shared_weight = np.bincount(
        shingles.row, shingles.weight * shingles.is_shared, len(block)
    )
    can_match = (total_weight > 0) & (shared_weight >= threshold * total_weight)
    rows = np.flatnonzero(can_match)

    def group_by_text(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)
        indices = indices[np.argsort(shingles.row[indices], kind="stable")]
        return (
            shingles.shingle[indices],
            shingles.weight[indices],
            arrays.run_offsets(shingles.row[indices]),
        )

    bands = arrays.to_vectors(
        sampler.band_keys(*group_by_text(can_match[shingles.row]))
    )
    hashes, weights, offsets = group_by_text(
        can_match[shingles.row] & shingles.is_shared
    )
    packed = arrays.to_binary(hashes, offsets), arrays.to_binary(weights, offsets)
    return (
        np.asarray(block["node"])[rows],
        np.diff(offsets),
        total_weight[rows],
        shared_weight[rows],
        bands,
        *packed,
    )


def _label_components(profiles: DataFrame, threshold: float) -> DataFrame:
    """Assign each profiled `node` the `label` of its connected component in the graph of verified matches."""
    nodes = profiles.select(
        "node", "load", "bands", col("node").alias("label"), "shared", "total"
    )
    # The text with the highest fraction of shared weight is the most likely source of the other copies.
    with_centrality = nodes.withColumn("merit", col("shared") / col("total"))
    nodes = _merge_labels(
        nodes,
        _build_label_edges(
            with_centrality, profiles, threshold, col("node") == col("leader.node")
        ),
    )

    with_cluster_size = lookup_join(
        nodes, nodes.groupBy("label").agg(count("*").alias("merit")), ["label"]
    )
    outside_leader_cluster = col("label") != col("leader.label")
    return _merge_labels(
        nodes.select("node", "label"),
        _build_label_edges(
            with_cluster_size, profiles, threshold, outside_leader_cluster
        ),
    )


def _merge_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    merged = lookup_join(
        nodes, connected_components(edges).toDF("label", "component"), ["label"], "left"
    )
    return materialize(
        merged.withColumn("label", coalesce("component", "label")).drop("component")
    )


def _build_label_edges(
    nodes: DataFrame, profiles: DataFrame, threshold: float, is_probe: Column
) -> DataFrame:
    """Build edges (`a`, `b`) between labels by comparing each bucket's probes with all its members.

    Single-label buckets are skipped. A bucket's `leader` is the member with the highest `merit`. Buckets with the
    same leader have mostly the same members, so they are combined into one group that receives each text once.
    """
    bucket_entries = nodes.select(
        "node", "load", "label", "merit", explode("bands").alias("bucket")
    )
    leader = F.max(struct("merit", "label", "node")).alias("leader")
    buckets = bucket_entries.groupBy("bucket").agg(
        leader, (F.min("label") < F.max("label")).alias("mixed")
    )
    members = lookup_join(bucket_entries, buckets.filter("mixed"), ["bucket"]).select(
        col("leader.node").alias("group"),
        "node",
        "load",
        "label",
        is_probe.alias("is_left"),
    )
    members = materialize(members.distinct()).withColumns(
        {
            "is_right": lit(True),
            "load": greatest(
                "load", lit(SHINGLES_PER_TILE_SIDE // TEXTS_PER_TILE_SIDE)
            ),
        }
    )
    verify = partial(_verify_tiles, threshold)
    return compare_in_tiles(
        members, profiles.drop("load"), SHINGLES_PER_TILE_SIDE, verify, "a long, b long"
    )


def _verify_tiles(
    threshold: float, table: pa.Table, tile_offsets: np.ndarray
) -> Iterator[Arrays]:
    """Verify the candidate pairs in each tile and yield enough edges to connect the labels of all matching pairs."""
    column_names = ("label", "total", "shared", "is_left", "is_right")
    labels, total_weight, shared_weight, is_left, is_right = (
        np.array(table[name]) for name in column_names
    )
    bands = arrays.from_lists(table["bands"])[0].reshape(len(table), -1)
    shingles, offsets = arrays.from_binary(table["shingles"], np.uint64)
    weights, _ = arrays.from_binary(table["weights"], np.float64)

    def meets_threshold(
        overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= threshold * (
            total_weight[probe] + total_weight[candidates] - overlap
        )

    def compute_overlaps(probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_indices = arrays.ranges(offsets[candidates], sizes)
        probe_indices = offsets[probe] + np.searchsorted(
            shingles[offsets[probe] : offsets[probe + 1] - 1],
            shingles[candidate_indices],
        )
        overlap_weights = np.minimum(
            weights[probe_indices], weights[candidate_indices]
        ) * (shingles[probe_indices] == shingles[candidate_indices])
        return arrays.row_sums(overlap_weights, arrays.counts_to_offsets(sizes))

    merged_labels = labels.copy()
    for start, end in pairwise(tile_offsets):
        tile = slice(start, end)
        for probe in start + np.flatnonzero(is_left[tile]):
            candidates = start + np.flatnonzero(
                is_right[tile] & (merged_labels[tile] != merged_labels[probe])
            )
            candidates = candidates[
                meets_threshold(
                    np.minimum(shared_weight[probe], shared_weight[candidates]),
                    probe,
                    candidates,
                )
            ]
            candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
            if len(candidates):
                matches = candidates[
                    meets_threshold(
                        compute_overlaps(probe, candidates), probe, candidates
                    )
                ]
                merged_labels[tile][
                    np.isin(merged_labels[tile], merged_labels[matches])
                ] = merged_labels[probe]
    changed = merged_labels != labels
    yield labels[changed], merged_labels[changed]
