"""Graph algorithms on undirected edges (`a`, `b`), implemented with joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallyworks.operators.skew import (
    find_hot_keys,
    lookup_join,
    replicate_per_salt,
    add_salt,
)
from tallyworks.plans.lineage import materialize

# Maximum number of edges a task buffers in memory; may be exceeded by up to one Arrow batch.
EDGES_PER_CHUNK = 500_000
ITERATIONS_PER_PLAN = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def build_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("node"), col(dst).alias("neighbour"))

    return edges.select(inline(array(build_edge("a", "b"), build_edge("b", "a"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the ID of a representative node.

    Uses randomized contraction: each iteration merges every node into a nearby one, chosen by a new pseudo-random
    order. A constant fraction of the nodes is removed each time, so even a long path needs only a logarithmic
    number of iterations (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = _materialize_simple_graph(edges)
    while not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = lookup_join(edges, mapping.toDF(endpoint, "merged"), [endpoint])
            edges = edges.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = _materialize_simple_graph(edges)

    components = edges.toDF("node", "target")
    for mapping in reversed(mappings):
        components = _compose_mappings(mapping, components)
    return components.withColumnRenamed("target", "component")


def _materialize_simple_graph(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return materialize(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` it is merged into.

    Each node points to the node with the lowest seeded hash across its task-local components. One round of
    pointer jumping then replaces that target with the target's own target.
    """

    def hash_node(name: str) -> Column:
        return xxhash64(lit(seed), name).alias(f"{name}_lot")

    local_components = _find_local_components(
        edges.select("a", "b", hash_node("a"), hash_node("b")), EDGES_PER_CHUNK
    )
    mapping = local_components.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )
    return _compose_mappings(mapping, mapping)


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return updated `roots`, the minimum node in each node's component, after adding edges from `a` to `b`.

    Vectorized union-find on 0-based nodes: hook each root under its smallest adjacent root, then compress paths.
    """
    roots = roots.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Within each chunk of edges, map every `node` to the `target` with the lowest hash in its component."""

    def label_components(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([chunk["a_lot"], chunk["b_lot"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        roots = merge_components(np.arange(len(hashes)), a, b)
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch([nodes, nodes.take(roots)], names=["node", "target"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield label_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield label_components(pa.Table.from_batches(buffer))

    return edges.mapInArrow(
        process_partition, edges.select("a", "b").toDF("node", "target").schema
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two mappings from `node` to `target`; targets missing from `second` are left unchanged."""
    joined = lookup_join(first, second.toDF("target", "onward"), ["target"], "left")
    return joined.select("node", coalesce("onward", "target").alias("target"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank `score` of each `node` after a fixed number of iterations; edges must be distinct.

    Scores sum to 1. Edges are salted once, so a high-degree node's edges are spread across tasks and its
    score is replicated to each. Within a plan, edges are shuffled once and reused by every iteration.
    """
    directed_edges = _symmetrize_edges(materialize(edges))
    degrees = materialize(directed_edges.groupBy("node").agg(count("*").alias("size")))
    uniform_score = 1 / max(degrees.count(), 1)
    hot_keys = materialize(find_hot_keys(degrees, ["node"]))
    directed_edges = add_salt(directed_edges, ["node"], hot_keys)

    contribution = (col("score") / col("size")).alias("offer")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("offer")).alias(
        "score"
    )
    # A node receives one contribution per edge, so counting them recovers its degree without another join.
    degree = count("*").alias("size")

    scores = degrees.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = replicate_per_salt(
            scores.select("node", contribution), ["node"], hot_keys
        )
        incoming = directed_edges.join(contributions, ["node", "_salt"]).groupBy(
            "neighbour"
        )
        scores = incoming.agg(degree, new_score).withColumnRenamed("neighbour", "node")
    return scores.select("node", "score")
