"""Iterative join-based graph algorithms that materialize each iteration and handle degree skew."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from doselake.operators.joins import Lookup
from doselake.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the edge list (``node``, ``other``).

    The graph is contracted until no edges remain: each node merges into the node with the lowest
    hash among itself and its neighbours. This takes a logarithmic number of iterations, even on
    long chains (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("other")
    )
    active_edges = edges.select("node", "other").union(reversed_edges)
    contractions: list[Lookup] = []
    for iteration in itertools.count():
        non_loop_edges = active_edges.where(col("node") != col("other")).distinct()
        active_edges, metrics = materialize_with_metrics(
            non_loop_edges, n_links=count("*")
        )
        if contractions and metrics["n_links"] == 0:
            break
        # Reuse each seed for two iterations, which is enough to contract a star of any size.
        seed = iteration // 2
        min_key = F.min(
            least(_hash_order_key("node", seed), _hash_order_key("other", seed))
        )
        parents = active_edges.groupBy("node").agg(
            min_key["id"].alias("component"), count("*").alias("degree")
        )
        contractions.append(Lookup.of(parents, ["node"], "degree"))
        active_edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(active_edges, contractions[-1]), contractions[-1]
        )

    labels = contractions[-1].table.select("node", "component")
    for later, earlier in itertools.pairwise(reversed(contractions)):
        members = earlier.table.select("node", "component").toDF("member", "node")
        joined = later.holding(labels).attach(members, "left")
        labels = joined.select("member", coalesce("component", "node")).toDF(
            *labels.columns
        )
    return labels


def _hash_order_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
    )


def _relabel_and_reverse_edges(edges: DataFrame, parents: Lookup) -> DataFrame:
    return parents.attach(edges).select("other", "component").toDF("node", "other")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over edges (``node``, ``target``, ``weight``).

    Returns ``node``, ``score`` and ``weight_in``. Dangling nodes distribute their score uniformly.
    Since scores sum to 1, the teleport and dangling mass is whatever was not propagated along an
    edge, so each iteration needs only one pass over the edges.
    """
    edges = materialize(edges)
    outgoing = edges.select("node", col("weight").alias("weight_out"))
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("weight_in")
    )
    degrees = (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count("weight_out").alias("n_edges"),
            F.sum("weight_out").alias("weight_out"),
            coalesce(F.sum("weight_in"), lit(0)).alias("weight_in"),
        )
    )
    nodes = Lookup.of(degrees, ["node"], "n_edges")
    damped_weight = damping * col("weight") / col("weight_out")
    transitions = materialize(
        nodes.attach(edges).select("node", "target", damped_weight.alias("share"))
    )

    n_nodes = max(nodes.n_keys, 1)
    inflows = nodes.table.select("node", lit(0.0).alias("inflow"))
    score = lit(1 / n_nodes)
    for _ in range(iterations):
        flows = nodes.holding(inflows).attach(transitions, "left")
        by_target = flows.groupBy(col("target").alias("node"))
        next_inflows = by_target.agg(F.sum(score * col("share")).alias("inflow"))
        inflows, metrics = materialize_with_metrics(next_inflows, total=F.sum("inflow"))
        score = zeroifnull("inflow") + (1 - (metrics["total"] or 0)) / n_nodes
    ranked = nodes.table.join(inflows, "node", "left")
    return ranked.select("node", score.alias("score"), "weight_in")
