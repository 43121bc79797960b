"""End-to-end tests for the five-stage corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    write_documents,
)


def test_each_stage_produces_expected_output(spark):
    texts = [
        f"{generate_text(seed, 120, words_per_line=30)}\nAll rights reserved."
        for seed in range(40)
    ]
    # The email address is synthetic.
    texts[1] = f"ann@example.org {texts[1]}"
    near_duplicate = replace_random_words(generate_text(2, 120), 1, 1)
    texts += [
        None,
        "too short",
        generate_text(50, 120).replace(" ", "### "),
        texts[3],
        near_duplicate,
    ]
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = input_df = documents(
        spark, [*rows, rows[5]], clashing=["spans", "n_lines", "kept", "others"]
    )

    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        outputs.append(docs_df.orderBy("doc_id").collect())
        assert all(
            row.n_chars == len(row.text) and row[-4:] == ("mine",) * 4
            for row in outputs[-1]
        )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()

    clean_ids = list(range(40))
    ids_with_duplicate = sorted([*range(40), 5])
    assert [[row.doc_id for row in rows] for rows in outputs] == [
        [*ids_with_duplicate, 43, 44],
        [*ids_with_duplicate, 44],
        clean_ids,
        clean_ids,
    ]
    assert [row.doc_id for row in outputs[1] if "All rights" in row.text] == [0]
    assert (
        outputs[3][1].text.startswith("<EMAIL> ") and outputs[3][2:] == outputs[2][2:]
    )
    assert sorted(chunk.doc_id for chunk in chunks) == clean_ids


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
