import random

import numpy as np
import pytest
from tests.compare import assert_same_rows
from textkin.operators import graph
from textkin.operators.graph import connected_components, trace_to_roots
from textkin.sources.literals import create_literal_df


def group_nodes_by_label(labels) -> set[frozenset]:
    labels = dict(labels)
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


@pytest.mark.parametrize("edges_at_once", [20, 3000])
def test_connected_components_of_long_chain_star_and_isolated_edge(
    spark, many_partitions, monkeypatch, edges_at_once
):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", edges_at_once)
    chain = random.Random(1).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(5001, 5500)),
        (9000, 9001),
        (9001, 9000),
        (7, 7),
    ]
    component_labels = connected_components(
        create_literal_df(spark, edges, "src int, dst int")
    ).collect()
    assert group_nodes_by_label(component_labels) == {
        frozenset(chain),
        frozenset(range(5000, 5500)),
        frozenset({9000, 9001}),
    }


def test_traces_long_chain_to_root(spark):
    forest_df = spark.range(300).selectExpr(
        "id AS node", "if(id % 299 = 0, NULL, id - 1) AS parent"
    )
    expected = [(node, 0, node) for node in range(299)] + [(299, 299, 0)]
    assert_same_rows(trace_to_roots(forest_df).drop("parent"), expected)
