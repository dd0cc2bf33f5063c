"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import LookupTable, fits_broadcast, lookup, lookup_all
from tallymart.runtime import materialize, materialize_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another in ``edges`` (integer columns ``a`` and ``b``).

    Uses iterative graph contraction. Each node's candidate is the lowest-hashed of itself and its neighbours.
    Reseeding the hash in each iteration eliminates a constant fraction of any graph's nodes on average, so even a long
    chain takes a logarithmic number of progressively cheaper iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A node's leader is the candidate of its lowest-hashed neighbour, so a star,
    the typical shape of a duplicate cluster, contracts in one iteration. Edges between leaders form the next graph.
    """
    iterations: list[tuple[DataFrame, bool]] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders, can_broadcast = _choose_leaders(edges, seed=len(iterations))
        iterations.append((leaders, can_broadcast))
        with_leaders = lookup_all(
            edges,
            [
                LookupTable(leaders.toDF(end, f"leader_{end}"), [end], can_broadcast)
                for end in ("a", "b")
            ],
        )
        edges = _deduplicate_edges(
            with_leaders.select("leader_a", "leader_b").toDF("a", "b")
        )

    # Propagate labels from leaders to nodes in reverse order. Labels have one row per node of their iteration.
    labels = edges.toDF("node", "component").limit(0)
    can_broadcast_labels = True
    for leaders, can_broadcast in reversed(iterations):
        joined = lookup(
            leaders,
            labels.toDF("leader", "component"),
            ["leader"],
            small=can_broadcast_labels,
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
        can_broadcast_labels = can_broadcast
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(F.col("a") != F.col("b"))
    return materialize_step(
        non_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, bool]:
    """Return the ``leader`` of each ``node``, and whether a table of that size fits the broadcast limit."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = materialize(
        symmetric_edges.groupBy("node").agg(
            F.min_by("neighbour", hash_node("neighbour")).alias("neighbour")
        )
    )
    can_broadcast = fits_broadcast(min_neighbours)
    candidate = F.when(
        hash_node("node") < hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    candidates = min_neighbours.select("node", candidate).toDF("neighbour", "leader")
    return (
        materialize(
            lookup(
                min_neighbours, candidates, ["neighbour"], "inner", small=can_broadcast
            ).drop("neighbour")
        ),
        can_broadcast,
    )
