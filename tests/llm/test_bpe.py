"""Test prefix-based BPE against the merge-based reference implementation in the `tokenizers` library."""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm import bpe, queries, tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import sample_folder

FRAGMENTS = [
    *" \n\u00a0\u2003'é!.,<",
    "  ",
    "\n\n",
    "'s",
    "the",
    "aa",
    "00",
    "<|endoftext|>",
]


@cache
def path() -> str:
    return tokens.tokenizer_path(queries.BYTE_TOKENIZER)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(path())


@cache
def codec() -> bpe.Codec:
    return bpe.Codec(Path(path()).read_text())


def encode_with_reference(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_texts_match_reference_ids_and_round_trip(texts):
    ids = codec().encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert codec().decode(ids).to_pylist() == texts


def test_overlapping_and_unreachable_merges():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("a", "b"),
        ("aa", "a"),
        ("ab", "a"),
        ("aa", "aa"),
        ("ba", "b"),
    ]
    vocabulary = {
        text: token_id
        for token_id, text in enumerate(["a", "b", *map("".join, merges)])
    }
    encoder = bpe.PrefixEncoder(vocabulary, merges)
    reference = models.BPE(vocabulary, merges)
    for word in map("".join, product("ab", repeat=9)):
        assert encoder(word) == [token.id for token in reference.tokenize(word)]


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 3)
    for text in ("one two three four", "four five one six", "seven one"):
        assert codec().encode(pa.array([text], pa.large_string())).to_pylist() == [
            encode_with_reference(text)
        ]


def test_edge_case_texts_round_trip(spark):
    encoded_df = bpe.encode(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "no id")], clashing=["ids", "back"]),
        path(),
    )
    rows = bpe.decode(encoded_df, path(), into="back").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    for row in rows:
        assert (row.ids, row.back) == (encode_with_reference(row.text), row.text or "")


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_ids = encode_with_reference("🙂")[:1]
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],), (partial_ids,)], "ids array<int>"
    )
    assert [row.text for row in bpe.decode(df, path()).collect()] == [
        "",
        "",
        "ab",
        library().decode(partial_ids),
    ]


def test_empty_input(spark):
    assert bpe.round_trip(documents(spark, []), path()).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), tokens.tokenizer_path(queries.WORD_TOKENIZER))


def test_sample_digests_match_reference(spark):
    def compute_digests(text: str) -> tuple:
        ids = np.array(encode_with_reference(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = {
        row[0]: row[1:]
        for row in queries.bpe_round_trip(spark, sample_folder("sf0.01")).collect()
    }
    assert actual == {
        row["doc_id"]: compute_digests(row["text"])
        for row in read_sample_rows("documents")
    }
