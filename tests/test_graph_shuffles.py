"""Test which data the graph algorithms shuffle in each iteration."""

from itertools import permutations
from unittest.mock import Mock

from tests.compare import assert_same_rows
from textkin.operators import graph
from textkin.sources.literals import create_literal_df


def test_bfs_shuffles_only_outgoing_edges_of_frontier(spark, monkeypatch):
    monkeypatch.setattr(graph, "join_many", join_spy := Mock(wraps=graph.join_many))
    edges = [(0, 1), (1, 2), *((n, n + 1) for n in range(10, 60))]
    edges_df = create_literal_df(
        spark, edges + [edge[::-1] for edge in edges], "src long, dst long"
    )
    visited_df = graph.breadth_first_search(
        create_literal_df(spark, [("s", 0, 0)], "search string, node int, origin int"),
        edges_df,
    )
    assert_same_rows(
        visited_df.filter("node > 0").select("node", "hops"), [(1, 1), (2, 2)]
    )
    assert max(call.args[0].count() for call in join_spy.call_args_list) == 2


def test_label_propagation_joins_on_numeric_ids_instead_of_string_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "lookup", lookup_spy := Mock(wraps=graph.lookup))
    cliques = [[letter * 40 + str(n) for n in range(3)] for letter in "xy"]
    edges = [
        (*endpoints, 1.0) for clique in cliques for endpoints in permutations(clique, 2)
    ]
    edges_df = create_literal_df(
        spark, edges, "src string, dst string, out_weight double"
    )
    labels = dict(graph.propagate_labels(edges_df).collect())
    assert [len({labels[node] for node in clique}) for clique in cliques] == [
        1,
        1,
    ] and len(set(labels.values())) == 2
    join_inputs = [
        df
        for call in lookup_spy.call_args_list
        if "offer" in call.args[1].columns
        for df in call.args[:2]
    ]
    assert {dtype for df in join_inputs for _, dtype in df.dtypes} == {
        "bigint",
        "double",
    }
