import random
from collections import defaultdict

import pytest

from tallyworks.operators import graph, skew
from tallyworks.operators.graph import connected_components, page_rank
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe


@pytest.mark.parametrize("chunk_size", [1, 10_000])
def test_connected_components_handles_long_chain_star_and_degenerate_edges(
    spark, monkeypatch, chunk_size
):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", chunk_size)
    chain = random.Random(3).sample(range(1500), 1500)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(2001, 2400))]
    edges += [(3000, 3001), (3001, 3000), (3000, 3000), (4000, 4000), (5000, None)]
    merge_calls = []
    original_merge = graph._merge_targets
    monkeypatch.setattr(
        graph,
        "_merge_targets",
        lambda *args, **kwargs: merge_calls.append(1)
        or original_merge(*args, **kwargs),
    )

    nodes_by_component = defaultdict(list)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        for node, component in connected_components(
            create_dataframe(spark, edges, "a long, b long")
        ).collect():
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(1500)),
        list(range(2000, 2400)),
        [3000, 3001],
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
    assert len(merge_calls) <= 12


def test_empty_graph_has_no_components_or_scores(spark):
    edges_df = create_dataframe(spark, [], "a string, b string")
    assert connected_components(edges_df).isEmpty()
    assert page_rank(edges_df, 2, 0.85).isEmpty()


def test_page_rank_with_salted_hub_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 5)
    edges = (
        [("hub", f"n{i}") for i in range(40)]
        + [(f"n{i}", f"n{i + 7}") for i in range(45)]
        + [("x", "y")]
    )
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        scores = {
            node: 0.2 / len(adjacency)
            + 0.8
            * sum(scores[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for node, neighbors in adjacency.items()
        }

    actual = dict(
        page_rank(
            create_dataframe(spark, edges, "a string, b string"), 7, 0.8
        ).collect()
    )
    assert actual == pytest.approx(scores, rel=1e-12)
    assert sum(actual.values()) == pytest.approx(1)
