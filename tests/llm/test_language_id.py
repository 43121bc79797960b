"""Test the string kernel against its definition and the classifier against held-out labels."""

from __future__ import annotations

import math
import zlib

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    UNDETERMINED,
    NgramConfig,
    fit_classifier,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import sample_folder


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_kernel_equals_normalized_ngram_overlap():
    texts = ["The cat sat 🙂", "the BAT sät 🙂"]
    padded = [f" {text.lower()} " for text in texts]
    left, right = (
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text))}
        for text in padded
    )
    vectors = NgramConfig(order=3, bits=20).unit_rows(
        pa.array(texts, pa.large_string())
    )
    assert vectors[0] @ vectors[1] == pytest.approx(
        len(left & right) / math.sqrt(len(left) * len(right))
    )


def test_held_out_accuracy_on_sample(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = queries.language_id(spark, sample_folder("sf0.01")).collect()
    assert len(rows) == len(labels) and all(
        row.held_out == is_held_out(row.doc_id) for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.97 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 30),
            "leaked" if is_held_out(doc_id) else "north",
        )
        for doc_id in range(40)
    ]
    assert {
        row.lang_pred
        for row in queries.language_id(spark, write_documents(tmp_path, rows)).collect()
    } == {"north"}


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark):
    examples = [
        (None, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ] * 2
    classifier = fit_classifier(
        documents(
            spark, [*examples, (1, None, "none"), (2, "123", "none"), (3, "text", None)]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 5)} {'1' * 200_000} {generate_text(1, 20_000, 'east')}",
    ]
    rows = identify_languages(
        documents(spark, texts, clashing=["score", "lang_pred"]), classifier
    ).collect()
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score) == (UNDETERMINED, 0)
        )
    assert rows[-1].lang_pred == "east"


def test_empty_training_set_and_empty_input(spark):
    classifier = fit_classifier(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["text"]), classifier).first().lang_pred
        == UNDETERMINED
    )
    assert identify_languages(documents(spark, []), classifier).collect() == []
