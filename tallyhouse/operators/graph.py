"""Connected components and PageRank as iterative joins. Each iteration is materialized and the previous one discarded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.skew import over_groups, spread_join
from tallyhouse.scratch import discard, materialize, materialize_with
from tallyhouse.session import is_small, persisted, shuffle_partitions

LINKS_PER_SHARD = 10_000


def link_by_shared_key(members: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build edges (`node`, `parent`) that connect all nodes with the same `keys`.

    Each node is linked to the smallest node in its group, giving n - 1 edges instead of O(n^2) for all pairs.
    """
    grouped = over_groups(members, keys, parent=F.min(node))
    return grouped.select(col(node).alias("node"), "parent").filter("node != parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `parent`), return each non-root node with its component's root (smallest node) as `parent`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each iteration halves the length of a path, however long it is.
    """
    oriented = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = materialize(oriented.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        discard(edges)
        edges = materialize(_small_star(large_star_edges))
        discard(large_star_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy(expr("node AS parent")).agg(
        F.min("parent").alias("lowest")
    )
    return spread_join(edges, grandparents, ["parent"]).select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined = spread_join(
        edges,
        edges.groupBy("node").agg(F.min("parent").alias("lowest")),
        ["node"],
        "inner",
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), bool_or(col("side") == 0).alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank (`node`, `score`) over unique `edges` (`source`, `target`, `weight`).

    Scores start uniform and always sum to 1: a dangling node's score is distributed evenly over
    all nodes. The edges of a high-degree node are sharded, and its score is replicated to each shard.
    """
    outgoing = edges.groupBy("source").agg(
        expr("sum(weight) AS out_weight"),
        expr(f"ceil(count(*) / {LINKS_PER_SHARD}) AS shards"),
    )
    nodes, counts = materialize_with(
        nodes.join(outgoing.selectExpr("source AS node", "shards"), "node", "left"),
        nodes="count(*)",
    )
    # Give every node a zero contribution so that nodes without incoming edges stay in the result.
    state = baseline = nodes.selectExpr("node", "shards", "0D AS received")
    if counts["nodes"] == 0:
        return state.selectExpr("node", "received AS score")

    transitions = spread_join(edges, outgoing, ["source"]).selectExpr(
        "source AS node",
        "pmod(xxhash64(target), shards) AS shard",
        "target",
        f"{damping}D * weight / out_weight AS portion",
    )
    if not is_small(nodes):
        # Partition and sort by the join keys once to avoid shuffling the transitions in every iteration.
        num_partitions = shuffle_partitions(edges.sparkSession)
        transitions = transitions.repartition(
            num_partitions, "node", "shard"
        ).sortWithinPartitions("node", "shard")
    base_score = 1.0 / counts["nodes"]
    with persisted(transitions):
        for _ in range(iterations):
            source_scores = state.selectExpr(
                "node",
                "explode(sequence(0, shards - 1)) AS shard",
                f"received + {base_score}D AS score",
            )
            contributions = transitions.join(
                source_scores, ["node", "shard"]
            ).selectExpr("target", "NULL", "score * portion")
            previous_state, incoming = state, baseline.union(contributions).groupBy(
                "node"
            )
            state, sums = materialize_with(
                incoming.agg(
                    expr("max(shards) AS shards"), expr("sum(received) AS received")
                ),
                along_links="sum(received)",
            )
            base_score = (1.0 - sums["along_links"]) / counts["nodes"]
            if previous_state is not baseline:
                discard(previous_state)
    return state.selectExpr("node", f"received + {base_score}D AS score")
