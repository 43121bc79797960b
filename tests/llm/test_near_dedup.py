"""Test Order MinHash and banded alignment against full dynamic programming and brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tallyhouse.llm import near_dedup
from tallyhouse.llm.near_dedup import (
    OrderMinHash,
    banded_lcs_length,
    drop_near_duplicates,
    meets_lcs_threshold,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_similar_pairs,
    find_connected_components,
    split_words,
)
from tests.support import collect_sorted_tuples


def lcs_length(left: np.ndarray, right: np.ndarray) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def test_banded_lcs_matches_full_lcs():
    rng = np.random.default_rng(6)
    for _ in range(200):
        left = rng.integers(rng.choice([2, 5, 1000]), size=rng.integers(1, 500))
        right = np.roll(left, rng.integers(60))[rng.integers(len(left) // 4 + 1) :]
        right = np.where(rng.random(len(right)) < rng.random() / 8, -1, right)
        expected_length = lcs_length(left, right)
        assert (
            banded_lcs_length(left, right, 3)
            <= expected_length
            == banded_lcs_length(right, left, 500)
        )
        is_similar = expected_length / (len(left) + len(right) - expected_length) >= 0.8
        assert (
            meets_lcs_threshold(left, right, 0.8)
            == meets_lcs_threshold(right, left, 0.8)
            == is_similar
        )


def test_sketches_are_sensitive_to_order_and_multiplicity():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    texts = [
        f"{first} {second}",
        f"{first.upper()}\n {second}",
        f"{second} {first}",
        f"{first} {second} " * 3,
    ]
    original, *variants = (
        OrderMinHash(sketches=200)
        .sketch(pa.array(texts, pa.large_string()))
        .to_pylist()
    )
    reformatted_overlap, swapped_overlap, tripled_overlap = (
        len({*original} & {*variant}) for variant in variants
    )
    assert reformatted_overlap == 200 and swapped_overlap < 50 and tripled_overlap < 15


def test_duplicate_classes_match_brute_force(spark):
    rng = random.Random(7)
    shared_prefix = generate_text(0, 80)
    texts = [
        f"{shared_prefix} {generate_text(seed, rng.randint(5, 200))}"
        for seed in range(1, 60)
    ]
    for seed in range(250):
        texts.append(
            replace_random_words(rng.choice(texts[-40:]), seed, rng.randint(0, 6))
        )
    shingles = [
        {*zip(*(split_words(text)[offset:] for offset in range(5)))} for text in texts
    ]
    similar_pairs = find_similar_pairs(dict(enumerate(shingles)))

    rows = near_dedup.near_duplicate_classes(documents(spark, texts)).collect()

    expected = find_connected_components(range(len(texts)), similar_pairs)
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(
        row.class_size == [*expected.values()].count(row.class_id) for row in rows
    )
    assert {row.doc_id for row in rows if row.kept} == {*expected.values()}


def test_keeps_one_row_per_duplicate_class(spark, as_if_large):
    long_text = generate_text(1, 40_000)
    halves = (generate_text(2, 200), generate_text(3, 200))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, replace_random_words(long_text, 1, 300)),
        (21, long_text),
        (22, " ".join(halves)),
    ]
    rows += [
        (23, " ".join(halves[::-1])),
        (30, "twice"),
        (30, "twice"),
        (None, "twice"),
        (None, "no id"),
    ]
    input_df = documents(spark, rows, clashing=["node", "key", "row", "component"])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 0, 4, 5, *range(7, 15), 20, 22, 23, 30]


def test_empty_input(spark):
    assert near_dedup.near_duplicate_classes(documents(spark, [])).collect() == []
