"""Test text statistics against a Python reference, and outlier detection against injected outliers and sample labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.outliers import McdConfig, RobustEstimates, chi_squared_quantile
from tallyhouse.llm.quality import assess_quality, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import get_physical_plan, sample_folder, collect_sorted_tuples


def base_rules(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated,
        failed,
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(["a ", "a\n", "é#\t"], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    rows = assess_quality(
        documents(spark, texts, clashing=["features", "n_words", "group"])
    ).collect()
    assert {row[0]: row[1:7] for row in rows} == dict(enumerate(map(base_rules, texts)))
    assert all(
        (row.kept, row.distance) == (False, None) for row in rows if row.base_failed
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, scale):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_rules(spark, sample_folder(scale)).collect()
    }
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_sample_rows("labels", scale)
    ]
    low_quality_kept, clean_kept = (
        [
            row.kept
            for quality, row in labelled
            if quality == target and not row.base_failed
        ]
        for target in (0, 1)
    )
    assert np.mean(clean_kept) >= 0.99 and np.mean(low_quality_kept) <= 0.05


def test_detects_outliers_per_source(spark):
    rows = [(seed, generate_text(seed, 100), "north", None) for seed in range(600)]
    rows += [
        (None, generate_text(seed, 100).upper(), "north", "telegrams")
        for seed in range(150)
    ]
    rows += [
        (1000, generate_text(0, 100).upper(), "north", None),
        (1001, generate_text(0, 100), "north", "telegrams"),
    ]
    input_df = documents(
        spark,
        [*rows, *[(1002, generate_text(0, 100), None, None)] * 2],
        clashing=["kept", "document"],
    )
    filtered_df = drop_low_quality(input_df)
    assert collect_sorted_tuples(input_df.exceptAll(filtered_df), "doc_id") == [
        (1000,),
        (1001,),
    ]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_detects_outliers_in_heavily_duplicated_sources(spark):
    rows = [
        (seed, generate_text(seed, 40), "north", f"mirror {seed}") for seed in range(4)
    ] * 5_000
    input_df = documents(
        spark, [*rows, (4, generate_text(0, 40).upper(), "north", "mirror 0")]
    )
    result_counts = Counter(
        collect_sorted_tuples(assess_quality(input_df), "doc_id", "kept")
    )
    assert result_counts == {(seed, True): 5_000 for seed in range(4)} | {(4, False): 1}


def test_estimates_group_with_no_sampled_rows(spark, as_if_large):
    features = [
        *np.random.default_rng(3).uniform(-1, 1, (200, 2)).tolist(),
        [30.0, -30.0],
    ]
    df = spark.createDataFrame(
        list(enumerate(features)), "id int, features array<double>"
    )
    df = df.selectExpr("*", "0 AS family", "struct(string(NULL) AS source) AS group")
    distances_df = RobustEstimates.of(
        df, [0.01, 0.01], McdConfig(trial_rows=0)
    ).distances(df)
    threshold = chi_squared_quantile(0.999, 2)
    assert [
        row_id
        for row_id, distance in collect_sorted_tuples(distances_df, "id", "distance")
        if distance**2 > threshold
    ] == [200]


def test_recovers_correlation_with_25_percent_outliers(spark, as_if_large):
    rng = np.random.default_rng(9)
    inliers = rng.standard_normal((1500, 1)) + 0.05 * rng.standard_normal((1500, 2))
    outliers = [0.7, -0.7] + 0.3 * rng.standard_normal((500, 2))
    df = spark.createDataFrame(
        list(enumerate(np.vstack([inliers, outliers]).tolist())),
        "id int, features array<double>",
    )
    config = McdConfig(regularization=0.001, prior_rows=1)
    df = df.selectExpr("*", "0 AS family", "0 AS group")
    distances_df = RobustEstimates.of(df, [0.01, 0.01], config).distances(df)
    is_outlier = np.array(collect_sorted_tuples(distances_df, "id", "distance"))[
        :, 1
    ] ** 2 > chi_squared_quantile(0.999, 2)
    assert is_outlier[:1500].mean() < 0.01 and is_outlier[1500:].mean() > 0.97


def test_digits_repeated_words_and_repeated_lines_each_trigger_rejection(spark):
    # Each synthetic text has a single defect that is too mild to fail the base rules.
    lines = generate_text(1000, 300, words_per_line=3).split("\n")
    shuffled_lines = random.Random(0).sample(lines[:34] * 3, 100)
    digit_heavy_text = "\n".join(lines).translate(str.maketrans("eo", "30"))
    corrupted_texts = [
        digit_heavy_text,
        "\n".join(lines[:86] + lines[:14]),
        "\n".join(shuffled_lines),
    ]
    clean_texts = [generate_text(seed, 300, words_per_line=3) for seed in range(600)]
    rows = assess_quality(documents(spark, [*corrupted_texts, *clean_texts])).collect()
    assert not any(row.base_failed for row in rows)
    assert sorted(row.doc_id for row in rows if not row.kept) == [0, 1, 2]


def test_chi_squared_quantiles():
    assert [chi_squared_quantile(0.975, dof) for dof in (1, 10)] == pytest.approx(
        [5.024, 20.483], abs=0.002
    )


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
