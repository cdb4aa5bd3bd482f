"""Iterative algorithms on the similarity graph, checkpointed to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkin.functions.scores import round_score
from textkin.operators import joins
from textkin.operators.joins import fits_broadcast, join_many, lookup
from textkin.operators.ranking import add_row_index
from textkin.sources.scratch import IterationCheckpointer, materialize

EDGES_AT_ONCE = 1_000_000

_STEPS_PER_CHECK = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected to another by an undirected edge (``src``, ``dst``).

    Each iteration finds the local components of every partition and assigns each node the candidate label with the
    lowest random priority. Edges between different labels form the contracted graph for the next iteration. The
    number of iterations is logarithmic regardless of graph diameter. Once at most ``EDGES_AT_ONCE`` edges remain
    (the batch size of one task), a single final iteration is enough.
    """
    checkpointer = IterationCheckpointer()
    label_mappings = []
    edges = checkpointer.advance(
        edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    )
    while edges.count() > EDGES_AT_ONCE:
        candidates = _contract_within_partitions(
            edges.hint("rebalance", "src"), seed=len(label_mappings)
        )
        labels = materialize(
            candidates.groupBy("node").agg(
                F.min_by("component", "priority").alias("component")
            )
        )
        label_mappings.append(labels)
        for endpoint in ("src", "dst"):
            edges = lookup(edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        cross_edges = edges.filter(F.col("new_src") != F.col("new_dst"))
        endpoints = F.least("new_src", "new_dst").alias("src"), F.greatest(
            "new_src", "new_dst"
        ).alias("dst")
        edges = checkpointer.advance(cross_edges.select(*endpoints).distinct())
    label_mappings.append(
        materialize(
            _contract_within_partitions(
                edges.coalesce(1), seed=len(label_mappings)
            ).drop("priority")
        )
    )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup(
            earlier, later.toDF("component", "final"), ["component"], "left"
        )
        return checkpointer.advance(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )

    return reduce(compose_mappings, reversed(label_mappings))


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edges without a shuffle by eliminating cycles within each partition, preserving connectivity."""
    contracted = _contract_within_partitions(edges, seed=-1).selectExpr(
        "node AS src", "component AS dst"
    )
    return contracted.filter(F.col("src") != F.col("dst"))


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-``priority`` node of its connected component within a partition's edges."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < EDGES_AT_ONCE
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
            chunk = pa.concat_batches(buffered)
            endpoints = chunk["ends"].flatten().dictionary_encode()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[endpoints.indices.to_numpy()] = chunk["priorities"].flatten()
            priority_order = np.argsort(priority)
            pairs = np.argsort(priority_order)[endpoints.indices.to_numpy()].reshape(
                -1, 2
            )

            root = np.arange(len(priority))
            while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
                np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                pairs = root[pairs]
            nodes = endpoints.dictionary.take(priority_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "component": nodes.take(root),
                    "priority": np.sort(priority)[root],
                }
            )

    priorities = F.array(
        *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("src", "dst")]
    ).alias("priorities")
    prioritized = edges.select(F.array("src", "dst").alias("ends"), priorities)
    node_type = edges.schema["src"].dataType.simpleString()
    return prioritized.mapInArrow(
        find_local_components, f"node {node_type}, component {node_type}, priority long"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s ``strength`` and PageRank ``centrality`` (mean 1, accurate to within ``tolerance``).

    A node represents a group of duplicate documents. ``edges`` must contain both directions of each edge:
    ``out_weight`` is the total weight from one document of ``src`` to all of ``dst``, and ``in_weight`` is the total
    weight from one document of ``dst`` to all of ``src``.

    The graph is undirected, so the transition matrix has real eigenvalues and Chebyshev acceleration needs about a
    third as many steps as power iteration. The residual divided by ``1 - damping`` bounds every node's relative error.
    """
    n_salts = F.ceil(F.count("*") / joins.ROWS_PER_SALT).cast("int").alias("n_salts")
    nodes = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("out_weight").alias("strength"), n_salts
    )
    nodes = materialize(nodes.withColumn("number", F.monotonically_increasing_id()))
    edges = lookup(
        edges, nodes.selectExpr("node AS dst", "number AS dst_number"), ["dst"]
    )
    transitions = lookup(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    ).selectExpr(
        "number",
        "pmod(hash(dst), n_salts) AS salt",
        "dst_number",
        f"{damping}D * in_weight / strength AS share",
    )
    # Self-loops with a null share carry each node's own values forward, so an iteration reads the state only once.
    transitions = transitions.union(nodes.selectExpr("number", "0", "number", "NULL"))
    # Adjacency lists let each iteration join one row per node instead of one per edge. Salting bounds their length.
    adjacency = materialize(
        transitions.groupBy("number", "salt").agg(
            F.expr("collect_list(struct(dst_number, share)) AS moves")
        )
    )

    def update_ranks(ranks: DataFrame, momentum: float) -> DataFrame:
        state_cols = [
            F.expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
            for name in ("n_salts", "rank", "previous")
        ]
        return (
            ranks.selectExpr("*", "explode(sequence(0, n_salts - 1)) AS salt")
            .join(adjacency, ["number", "salt"])
            .selectExpr("n_salts", "rank", "previous", "inline(moves)")
            .groupBy("dst_number")
            .agg(F.expr(f"{1 - damping}D + sum(share * rank) AS walked"), *state_cols)
            .selectExpr(
                "dst_number AS number",
                "n_salts",
                "walked",
                f"previous + {momentum}D * (walked - previous) AS rank",
                "rank AS previous",
            )
        )

    checkpointer, momentum = IterationCheckpointer(), 2.0
    ranks = update_ranks(
        nodes.selectExpr("number", "n_salts", "1D AS rank", "1D AS previous"),
        momentum=1.0,
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            momentum = 1 / (1 - damping**2 * momentum / 4)
            ranks = update_ranks(ranks, momentum)
        ranks = checkpointer.advance(ranks)
        if ranks.filter(
            F.abs(F.col("walked") - F.col("previous")) > tolerance * (1 - damping)
        ).isEmpty():
            return nodes.join(ranks, "number").selectExpr(
                "node", "strength", "walked AS centrality"
            )


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes reachable from each ``search``'s start nodes, with the minimum ``hops`` (at least 1).

    ``start_nodes`` has columns ``search``, ``node`` and ``origin``. Each reached node gets the smallest origin at its
    distance. ``edges`` (``src``, ``dst``) must contain both directions of each edge, so only the last two levels can
    be revisited. When the frontier is small enough to broadcast, only its outgoing edges are shuffled.
    """
    levels, frontier = [], start_nodes
    for hops in count(1):
        sources = frontier.select("search", F.col("node").alias("src"), "origin")
        out_edges = edges.select("src", "dst")
        frontier_hashes = frontier.select(F.expr("xxhash64(string(node)) AS mark"))
        if fits_broadcast(frontier_hashes):
            out_edges = out_edges.join(
                F.broadcast(frontier_hashes),
                F.expr("xxhash64(string(src)) = mark"),
                "semi",
            )
        reached = join_many(out_edges, sources, ["src"])
        reached = reached.select(
            "search", F.col("dst").alias("node"), "origin", F.lit(hops).alias("hops")
        )
        nearest = reduce(DataFrame.union, levels[-2:], reached).groupBy(
            "search", "node"
        )
        nearest = nearest.agg(
            F.min("origin").alias("origin"), F.min("hops").alias("hops")
        )
        levels.append(frontier := materialize(nearest.filter(F.col("hops") == hops)))
        if frontier.isEmpty():
            return reduce(DataFrame.union, levels)


def trace_to_roots(forest: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` by following ``parent``, which is null for roots.

    Uses pointer jumping, so the number of iterations is logarithmic in the tree depth.
    """
    checkpointer = IterationCheckpointer()
    initial_cols = (
        "nvl(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    nodes = checkpointer.advance(forest.selectExpr("*", *initial_cols))
    while not (unresolved := nodes.filter("NOT arrived")).isEmpty():
        ancestors = nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("next"),
        )
        updated = lookup(unresolved, ancestors, ["root"])
        updated = updated.selectExpr(
            *forest.columns, "next.root", "depth + next.depth", "next.arrived"
        )
        nodes = checkpointer.advance(nodes.filter("arrived").union(updated))
    return nodes.drop("arrived")


def propagate_labels(edges: DataFrame, unsettled_share: float = 0.002) -> DataFrame:
    """Assign a numeric community ``label`` to each ``node`` using weighted label propagation.

    Stops when the fraction of nodes whose label differs from their highest-weighted neighbour label is at most
    ``unsettled_share``. ``edges`` (``src``, ``dst``, ``out_weight``) must contain both directions of each edge. Each
    iteration skips a random fifth of the nodes to prevent labels from oscillating between neighbours.

    Iterations use numeric ids instead of long keys. The ids are assigned in hash order, so ties break randomly.
    """
    strongest_neighbour = F.max_by(
        "dst", F.struct(round_score("out_weight"), F.xxhash64("dst"))
    )
    nodes = materialize(
        edges.groupBy(F.col("src").alias("node")).agg(
            strongest_neighbour.alias("strongest")
        )
    )
    nodes = add_row_index(nodes, [F.xxhash64("node"), "node"], "number")

    def encode_node_ids(df: DataFrame, col_name: str) -> DataFrame:
        joined = lookup(
            df, nodes.select(F.col("node").alias(col_name), "number"), [col_name]
        )
        return joined.withColumn(col_name, F.col("number")).drop("number")

    label_checkpointer = IterationCheckpointer()
    edge_checkpointer = IterationCheckpointer()
    for endpoint in ("src", "dst"):
        edges = edge_checkpointer.advance(
            encode_node_ids(edges.select("src", "dst", "out_weight"), endpoint)
        )
    labels = nodes.selectExpr(
        "node", "number AS src", "least(node, strongest) AS label"
    )
    labels = label_checkpointer.advance(encode_node_ids(labels, "label"))
    for iteration in count():
        candidates = lookup(
            edges,
            labels.select(F.col("src").alias("dst"), F.col("label").alias("offer")),
            ["dst"],
        )
        votes = candidates.groupBy("src", "offer").agg(
            round_score("sum(out_weight)").alias("vote")
        )
        sort_key = F.struct("vote", F.col("offer") == F.col("label"), "offer")
        best_labels = votes.join(labels, "src").groupBy("src", "node", "label")
        best_labels = best_labels.agg(F.max_by("offer", sort_key).alias("choice"))
        skip_update = F.pmod(F.xxhash64(F.lit(iteration), "node"), F.lit(5)) == 0
        label = (
            F.when(skip_update, F.col("label"))
            .otherwise(F.col("choice"))
            .alias("label")
        )
        labels = label_checkpointer.advance(
            best_labels.select(
                "node", "src", label, F.expr("choice != label AS unsettled")
            )
        )
        if (
            labels.agg(F.avg(F.col("unsettled").cast("int"))).first()[0] or 0
        ) <= unsettled_share:
            return labels.select("node", "label")
