"""Test connected components built from buckets against brute-force pairwise comparison within each bucket."""

from __future__ import annotations

import random
from functools import partial

from tallyhouse.llm import linking
from tests.llm.corpus import find_similar_pairs, find_connected_components


def test_large_bucket_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SIDE", 16)
    rng = random.Random(4)
    sets = [set(range(40)), set(range(20, 60))]
    # Each set is a mutation of an earlier one, so most edges connect members that are far from the pivot.
    while len(sets) < 150:
        shared_elements = rng.sample(sorted(rng.choice(sets)), rng.randint(33, 38))
        sets.append(
            {
                *shared_elements,
                *rng.sample(range(100, 10**6), 40 - len(shared_elements)),
            }
        )
    nodes_df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "node long, content array<long>"
    )
    buckets_df = nodes_df.selectExpr("node", "0L AS bucket")

    compare = partial(linking.compare_sets, elements=lambda content: content)
    components_df = linking.similar_components(
        linking.pivot_groups(buckets_df), nodes_df, compare, 0.8
    )

    expected = find_connected_components(
        range(len(sets)), find_similar_pairs(dict(enumerate(sets)))
    )
    assert 20 < len(set(expected.values())) < 130
    assert sorted(components_df.collect()) == [
        (node, root) for node, root in expected.items() if node != root
    ]
