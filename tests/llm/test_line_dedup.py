"""Test fuzzy line deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql.functions import col

from tallyhouse.llm.line_dedup import LshConfig, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_similar_pairs,
    find_connected_components,
)


def deduplicate_lines_brute_force(texts: list[str | None]) -> list[str | None]:
    shingles = {
        (doc_id, line_no): {content[i : i + 8] for i in range(max(len(content) - 7, 1))}
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
        if (content := line.strip(" \t\r\v\f"))
    }
    components = find_connected_components(shingles, find_similar_pairs(shingles))
    removed = {line_key for line_key, root in components.items() if line_key != root}
    return [
        text
        and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in removed
        )
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(5)
    lines = [
        generate_text(seed, rng.randint(2, 60), rng.choice(["north", "east"]))
        for seed in range(60)
    ]
    for seed in range(400):
        lines.append(replace_random_words(rng.choice(lines), seed, rng.randint(0, 2)))
    lines += [
        f"{generate_text(seed, 30)}{suffix}"
        for seed in range(100, 110)
        for suffix in ("", " 🙂")
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join([*lines[i : i + 5], "", "  All rights reserved."])
        for i in range(0, len(lines), 5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        replace_random_words(generate_text(1, 30_000), 1, 50),
    ]

    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in rows] == deduplicate_lines_brute_force(texts)
    assert [(row.n_lines, row.n_removed) for row in rows[-2:]] == [(1, 0), (1, 1)]


def test_shingles_are_eight_characters_regardless_of_byte_length(spark):
    rng = random.Random(2)
    alphabets = ["abc ", "abcdefgé", "жук ", "日本語", "🙂🙃", "a\x00é\ufeff日🙂"]
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(1, 41)
    ]
    for line, hashes in (
        documents(spark, lines)
        .select("text", LshConfig().shingles(col("text")))
        .collect()
    ):
        shingles = [
            line[i : i + 8].encode("utf-16-be") for i in range(max(len(line) - 7, 1))
        ]
        assert [value % 2**64 for value in hashes] == [
            xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles
        ]


def test_high_recall_for_pairs_just_above_threshold(spark):
    pairs = [
        (
            generate_text(seed, 40),
            replace_random_words(generate_text(seed, 40), seed, 2),
        )
        for seed in range(3_000)
    ]
    similar_pairs = [
        pair for pair in pairs if deduplicate_lines_brute_force(list(pair))[1] == ""
    ]
    n_detected = (
        drop_repeated_lines(documents(spark, map("\n".join, similar_pairs)))
        .filter("n_removed = 1")
        .count()
    )
    assert len(similar_pairs) > 1_000 and n_detected >= 0.995 * len(similar_pairs)


def test_deduplicates_long_lines_with_few_distinct_shingles(spark):
    texts = [
        f"{generate_text(seed, 3) * 2_000}\n{generate_text(seed, 3) * 30}"
        for seed in range(20)
    ]
    assert [
        row.n_removed for row in drop_repeated_lines(documents(spark, texts)).collect()
    ] == [1] * 20


def test_deduplicates_templated_lines_with_few_unique_markers(spark):
    templates = [generate_text(seed, 60) for seed in range(20)]
    texts = [
        "".join(template * 25 + marker for marker in "1234") + f"\n{template * 2}"
        for template in templates
    ]
    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [1] * 20
    assert [row.text for row in rows] == deduplicate_lines_brute_force(texts)


def test_null_ids_duplicate_rows_and_column_name_collisions(spark, as_if_large):
    rows = [(None, "a\nb\nc"), (7, "b\nb\n\nd"), (7, "b\nb\n\nd"), (3, "a"), (4, None)]
    colliding_columns = [
        "node",
        "line",
        "document",
        "row",
        "removed",
        "place",
        "n_lines",
    ]
    result = (
        drop_repeated_lines(documents(spark, rows, colliding_columns))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.text, row.n_lines, row.n_removed, row.removed)
        for row in result
    ] == [
        (None, "c", 3, 2, "mine"),
        (3, "a", 1, 0, "mine"),
        (4, None, 0, 0, "mine"),
        (7, "b\n\nd", 3, 1, "mine"),
        (7, "b\n\nd", 3, 1, "mine"),
    ]


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
