"""Test the language model's counts (against a pure Python reference), normalization and held-out likelihood."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.maxent import (
    ModelConfig,
    HierarchicalSoftmax,
    score_texts,
    tokenize,
    train_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, sample_folder, collect_sorted_tuples


def tokens_of(text: str | None) -> list[bytes | None]:
    return [*(word.encode().lower() for word in split_words(text)), None]


def compute_unigram_scores(
    train_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    doc_counts = [
        (doc_id, [counts[token] for token in tokens_of(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(cs),
            sum(map(bool, cs)),
            sum(math.log10((c + 1) / smoothed_total) for c in cs),
        )
        for doc_id, cs in doc_counts
    ]


def test_sample_counts_match_reference_and_model_beats_unigram_baseline(spark):
    texts = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    train_texts = [
        text for doc_id, text in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = queries.language_model_scores(spark, sample_folder("sf0.01")).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows],
        compute_unigram_scores(train_texts, texts),
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_scores_edge_case_rows_when_most_words_use_rare_word_join(spark, as_if_large):
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(20))]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(50, 300)),
        (99, "a" * 4_999),
        (99, "a" * 4_999),
    ]
    model = train_model(
        documents(spark, train_texts, clashing=["token", "count"]),
        ModelConfig(max_listed=300),
    )
    scores_df = score_texts(documents(spark, rows, clashing=["row", "score"]), model)
    assert len(model.vocabulary.listed) < 300 < model.rare.count()
    assert_same_rows(
        collect_sorted_tuples(scores_df.drop("score")),
        compute_unigram_scores(train_texts, rows),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scores_df, "score")
    )


def test_skip_features_capture_long_range_context_and_probabilities_sum_to_one(spark):
    texts = [
        f"{phrase} {number}"
        for number in range(500)
        for phrase in ("if x x then", "either x x or")
    ]
    model = train_model(documents(spark, texts))
    matched, mismatched = collect_sorted_tuples(
        score_texts(documents(spark, ["if x x then 1", "if x x or 1"]), model),
        "doc_id",
        "score",
    )
    assert matched[1] > mismatched[1] + 0.5
    history = model.vocabulary.read(*tokenize(pa.array(["if x x"], pa.large_string())))[
        2
    ][:, -1:]
    slots = np.arange(len(model.vocabulary.masses))
    probabilities = 10 ** HierarchicalSoftmax(
        model.vocabulary, model.weights
    ).log_probabilities(slots, np.tile(history, len(slots)))
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_empty_training_set_and_empty_input(spark):
    model = train_model(documents(spark, []))
    assert collect_sorted_tuples(
        score_texts(documents(spark, ["a b"]), model).drop("score")
    ) == [(0, 3, 0, 0.0)]
    assert score_texts(documents(spark, []), model).collect() == []
