"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Vectors are deduplicated by a 64-bit hash, then partitioned into shards of bounded size. For each
shard pair, one task queries each shard's graph with the other shard's vectors. It first doubles the
beam width until a recall check against brute force passes, and verifies every hit in double precision.
A query whose hits fill half the beam may have more neighbours than any beam can hold, so it falls back
to a brute-force scan of the shard. Tasks return neighbour counts and a spanning forest, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
)

from tallyhouse.llm.hnsw import Graph
from tallyhouse.llm.linking import with_components
from tallyhouse.llm.tasks import (
    list_array_to_matrix,
    lists,
    lengths_to_offsets,
    prepare_workers,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize, materialize_with
from tallyhouse.session import shuffle_partitions

# Graph search uses single precision, so candidates are selected with a slightly lower threshold.
_TOLERANCE = 1e-4
_CELLS_PER_BATCH = 1 << 20

_IS_VALID_EMBEDDING = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the HNSW graphs.

    The recall check samples `audit_queries` real queries and generates as many synthetic ones just within
    the similarity threshold of a node, which is the hardest case. Both sets must reach `min_recall`.
    """

    vectors_per_shard: int = 50_000
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 32
    audit_queries: int = 256
    min_recall: float = 0.97

    def __post_init__(self):
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError(
                "the degree must be at least 2 and at most the beam that graphs are built with"
            )


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows linked to it),
    `component_id` (the minimum id in its connected component, null only if all ids are null) and `kept`
    (whether `vec_id` equals `component_id`). Null, empty and zero vectors are never linked, nor are vectors
    with null or non-finite elements or with different dimensions. Duplicate rows are linked like any other
    identical vectors. Other columns are ignored.
    """
    prepare_workers(embeddings_df.sparkSession)
    hashed_df = embeddings_df.selectExpr(
        "vec_id",
        "embedding",
        f"if({_IS_VALID_EMBEDDING}, xxhash64(embedding), NULL) AS node",
    )
    by_node = hashed_df.filter("node IS NOT NULL").groupBy("node")
    nodes_df, metrics = materialize_with(
        by_node.agg(
            *map(
                expr,
                [
                    "count(*) AS copies",
                    "min(vec_id) AS first_id",
                    "first(embedding) AS embedding",
                ],
            )
        ),
        nodes="count(*)",
    )
    num_shards = max(
        math.ceil(metrics["nodes"] / config.vectors_per_shard), config.min_shards
    )
    matches_df = materialize(
        _link_shard_pairs(
            materialize(_build_graphs(nodes_df, num_shards, config)),
            num_shards,
            threshold,
            config,
        )
    )

    match_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    components_df = with_components(
        nodes_df.drop("embedding"), connected_components(matches_df)
    ).join(match_counts_df, "node", "left")
    components_df = materialize(components_df)
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    node_results_df = spread_join(components_df, min_ids_df, ["component"]).selectExpr(
        "node", "coalesce(partners, 0) + copies - 1 AS n_links", "smallest"
    )
    result_df = spread_join(
        hashed_df.drop("embedding"), node_results_df, ["node"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
    )
    return result_df.withColumn("kept", expr("vec_id <=> component_id"))


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, config: IndexConfig
) -> int | None:
    """Return the smallest beam width that passes the recall check, or None if even a shard-sized beam fails."""
    rng = np.random.default_rng(0)
    sample_size = config.audit_queries
    centres = rng.choice(graph.vectors, sample_size)
    orthogonal = rng.standard_normal(centres.shape, np.float32)
    orthogonal -= np.vecdot(orthogonal, centres)[:, None] * centres
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cosine = min(threshold + _TOLERANCE, 1.0)
    probe_sets = [
        rng.choice(queries, sample_size),
        cosine * centres + math.sqrt(1 - cosine**2) * orthogonal,
    ]
    ground_truth = [
        np.count_nonzero(probes @ graph.vectors.T >= threshold, axis=1)
        for probes in probe_sets
    ]

    def meets_min_recall(
        probes: np.ndarray, true_counts: np.ndarray, beam: int
    ) -> bool:
        if not true_counts.any():
            return True
        hit_counts = np.count_nonzero(
            graph.search(probes[true_counts > 0], beam)[1] >= threshold - _TOLERANCE,
            axis=1,
        )
        recall = np.where(
            _is_beam_saturated(hit_counts, beam),
            1,
            np.minimum(hit_counts / true_counts[true_counts > 0], 1),
        )
        return recall.mean() >= config.min_recall

    beam = config.first_beam
    while not all(
        meets_min_recall(probes, true_counts, beam)
        for probes, true_counts in zip(probe_sets, ground_truth)
    ):
        if beam >= len(graph.vectors):
            return None
        beam *= 2
    return beam


def _build_graphs(
    nodes_df: DataFrame, num_shards: int, config: IndexConfig
) -> DataFrame:
    """Build one graph per shard, adding each node's `shard` and `links` (adjacency lists, bottom layer first)."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        layers = Graph.build(
            _l2_normalize(_scale_vectors(shard)), config.degree, config.build_beam
        ).layers[::-1]
        node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.concatenate(layers)[np.argsort(node_indices, kind="stable")]
        return shard.append_column(
            "links",
            lists(
                links.ravel(),
                lengths_to_offsets(np.bincount(node_indices)) * links.shape[1],
            ),
        )

    sharded_df = nodes_df.selectExpr(
        "node",
        "copies",
        "embedding",
        "size(embedding) AS length",
        f"int(pmod(node, {num_shards})) AS shard",
    ).repartitionById(
        min(num_shards, shuffle_partitions(nodes_df.sparkSession)), "shard"
    )
    schema = sharded_df.selectExpr("*", "CAST(NULL AS array<int>) AS links").schema
    return sharded_df.groupBy("shard", "length").applyInArrow(build_shard_graph, schema)


def _link_shard_pairs(
    graphs_df: DataFrame, num_shards: int, threshold: float, config: IndexConfig
) -> DataFrame:
    """For each shard pair, return every linked `node` with its match count (`partners`) and spanning-forest `parent`."""

    def link_shard_pair(shard_pair: pa.Table) -> pa.Table:
        shard_pair = shard_pair.sort_by([("shard", "ascending"), ("node", "ascending")])
        nodes = shard_pair["node"].to_numpy()
        copies = shard_pair["copies"].to_numpy()
        match_counts = np.zeros(len(shard_pair), np.int64)
        roots = np.arange(len(shard_pair))
        for left, right in _linked_pairs(shard_pair, threshold, config):
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            _union_pairs(roots, left, right)
        return pa.table(
            {"node": nodes, "partners": match_counts, "parent": nodes[roots]}
        ).filter(match_counts > 0)

    paired_df = graphs_df.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    low = least("shard", "other")
    high = greatest("shard", "other").cast("long")
    num_partitions = min(
        num_shards * (num_shards + 1) // 2, shuffle_partitions(graphs_df.sparkSession)
    )
    pair_id = shiftright(high * (high + 1), 1) + low
    keyed_df = paired_df.withColumns(
        {"meeting": pair_id, "task": (pair_id % num_partitions).cast("int")}
    )
    by_shard_pair = keyed_df.repartitionById(num_partitions, "task").groupBy(
        "task", "meeting", "length"
    )
    return by_shard_pair.applyInArrow(
        link_shard_pair, "node bigint, partners bigint, parent bigint"
    )


def _linked_pairs(
    shard_pair: pa.Table, threshold: float, config: IndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching pair across two shards, or within a single shard, exactly once in bounded batches."""
    shard = shard_pair["shard"].to_numpy()
    other_shard = shard_pair["other"].to_numpy()
    vectors_f64 = _scale_vectors(shard_pair)
    norms = np.linalg.norm(vectors_f64, axis=1)
    unit_vectors = _l2_normalize(vectors_f64)
    searches = [
        (np.flatnonzero(other_shard == shard_id), np.flatnonzero(shard == shard_id))
        for shard_id in np.intersect1d(shard, other_shard)
    ]
    needs_full_scan = np.ones(len(shard_pair), bool)
    candidates = [np.empty((2, 0), np.int64)]
    for query_rows, graph_rows in searches:
        graph = _deserialize_graph(
            unit_vectors[graph_rows], shard_pair["links"].take(graph_rows), config
        )
        beam = tune_beam_width(graph, unit_vectors[query_rows], threshold, config)
        for batch in _iter_batches(query_rows, beam) if beam else ():
            neighbours, cosines = graph.search(unit_vectors[batch], beam)
            is_hit = cosines >= threshold - _TOLERANCE
            needs_full_scan[batch] = _is_beam_saturated(is_hit.sum(axis=1), beam)
            row, column = np.nonzero(is_hit & ~needs_full_scan[batch, None])
            candidates.append(
                np.sort([batch[row], graph_rows[neighbours[row, column]]], axis=0)
            )

    pairs = np.unique(np.hstack(candidates), axis=1)
    for batch in _iter_batches(
        pairs.T[(pairs[0] != pairs[1]) & ~needs_full_scan[pairs].any(axis=0)],
        vectors_f64.shape[1],
    ):
        left, right = batch.T
        is_match = (
            np.vecdot(vectors_f64[left], vectors_f64[right])
            / (norms[left] * norms[right])
            >= threshold
        )
        yield left[is_match], right[is_match]
    for query_rows, graph_rows in searches:
        shard_matrix = vectors_f64[graph_rows].T
        for batch in _iter_batches(
            query_rows[needs_full_scan[query_rows]], len(graph_rows)
        ):
            row, column = np.nonzero(
                vectors_f64[batch]
                @ shard_matrix
                / np.outer(norms[batch], norms[graph_rows])
                >= threshold
            )
            left, right = batch[row], graph_rows[column]
            is_canonical_pair = ~needs_full_scan[right] | (left < right)
            yield left[is_canonical_pair], right[is_canonical_pair]


def _deserialize_graph(
    vectors: np.ndarray, links: pa.ChunkedArray, config: IndexConfig
) -> Graph:
    links = links.combine_chunks()
    max_degree = 2 * config.degree
    layer_counts = links.value_lengths().to_numpy() // max_degree
    adjacency = links.flatten().to_numpy().reshape(-1, max_degree)
    offsets = lengths_to_offsets(layer_counts)[:-1]
    return Graph(
        vectors,
        [
            adjacency[offsets[layer_counts > layer] + layer]
            for layer in reversed(range(layer_counts.max()))
        ],
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply vectorized union-find to the pairs in place. `roots` is fully path-compressed before and after."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _is_beam_saturated(hit_counts: np.ndarray, beam: int) -> np.ndarray:
    return 2 * hit_counts >= beam


def _iter_batches(rows: np.ndarray, cells_per_row: int) -> Iterator[np.ndarray]:
    batch_size = max(_CELLS_PER_BATCH // cells_per_row, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _scale_vectors(nodes: pa.Table) -> np.ndarray:
    """Return the embeddings in double precision, each scaled by a power of two to avoid overflow when squared."""
    vectors = list_array_to_matrix(nodes["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
