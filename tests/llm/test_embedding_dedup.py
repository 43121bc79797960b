"""Test HNSW search for near-duplicate vectors against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np

from tallyhouse.llm.embedding_dedup import (
    IndexConfig,
    tune_beam_width,
    near_duplicate_vectors,
)
from tallyhouse.llm.hnsw import NO_NODE, Graph
from tests.llm.corpus import find_connected_components
from tests.support import collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_nearest_neighbour_recall():
    vectors = l2_normalize(
        np.random.default_rng(1).standard_normal((3200, 16), np.float32)
    )
    graph = Graph.build(vectors[200:], degree=16, beam=48)
    approx_ids = graph.search(vectors[:200], 32)[0][:, :10]
    exact_ids = np.argsort(-vectors[:200] @ graph.vectors.T, axis=1)[:, :10]
    assert [len(layer) for layer in graph.layers] == [11, 187, 3000]
    assert (
        np.mean(
            [
                len({*approx} & {*exact}) / 10
                for approx, exact in zip(approx_ids, exact_ids)
            ]
        )
        >= 0.97
    )


def test_tuning_widens_beam_for_poor_graph_and_returns_none_for_edgeless_graph():
    vectors = l2_normalize(
        np.random.default_rng(2).standard_normal((2000, 64), np.float32)
    )
    config = IndexConfig(first_beam=4)
    good_graph_beam, poor_graph_beam = (
        tune_beam_width(Graph.build(vectors, *params), vectors, 0.9, config)
        for params in [(16, 48), (5, 8)]
    )
    assert config.first_beam <= good_graph_beam < poor_graph_beam
    assert (
        tune_beam_width(
            Graph(vectors, [np.full((2000, 4), NO_NODE)]), vectors, 0.9, config
        )
        is None
    )


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((1500, 32)))
    near_threshold = base_vectors[:300] + 0.08 * rng.standard_normal((300, 32))
    dense_cluster = base_vectors[300] + 0.05 * rng.standard_normal((900, 32))
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            np.tile(near_threshold[0], (40, 1)),
            3 * base_vectors[:5],
        ]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = collect_sorted_tuples(
        near_duplicate_vectors(
            spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
        )
    )

    assert rows == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_edge_case_vectors_and_ids(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    input_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (23, [-1.0, 0.0]), (24, [5.0])],
        EMBEDDINGS_SCHEMA,
    )
    assert collect_sorted_tuples(
        near_duplicate_vectors(
            input_df.selectExpr("*", "'mine' AS node", "'mine' AS kept")
        )
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in (22, 23, 24)),
    ]


def test_empty_input(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
