"""Tests for chunking documents and packing the chunks under token, document and attention limits."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.packing import Capacity
from tallyhouse.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import get_physical_plan, sample_folder


def expected_pieces(
    texts: dict[int, str | None], chunk_size: int
) -> dict[tuple[int, int], list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    chunks = {}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks |= {
            (doc_id, start // chunk_size): ids[start : start + chunk_size]
            for start in range(0, len(ids), chunk_size)
        }
    return chunks


def validate_sequences(rows: list, capacity: Capacity) -> list[list[int]]:
    """Assert that each sequence is contiguous and within capacity, and return the chunk lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    lengths = [[row.length for row in chunks] for chunks in sequences.values()]
    for chunks, sizes in zip(sequences.values(), lengths):
        assert [row.offset for row in chunks] == [0, *accumulate(sizes)][:-1]
        assert (
            [sum(sizes), len(sizes), sum(size**2 for size in sizes)] <= capacity.vector
        ).all()
    return lengths


def test_sample_packing_is_lossless_and_near_optimal(spark):
    rows = queries.best_fit_packing(spark, sample_folder("sf0.01")).collect()
    chunks = expected_pieces(
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, 2048 * key[1], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for key, ids in chunks.items()
    )
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len(validate_sequences(rows, Capacity())) <= 1.005 * min_sequences


def test_edge_case_texts_round_trip_through_packing(spark):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS, clashing=["length", "offset", "sequence_id", "ids"]
    )
    chunks_df = packing.tokenize_and_chunk(
        docs_df, tokenizer_path(queries.WORD_TOKENIZER), 64
    )
    assert get_physical_plan(chunks_df).count("ArrowEvalPython") == 1
    actual = []
    for row in packing.assemble_sequences(
        packing.pack(chunks_df, Capacity(tokens=64), pieces_per_shard=40)
    ).collect():
        actual += zip(
            row.doc_ids,
            (chunk.tolist() for chunk in np.split(row.ids, row.offsets[1:])),
        )
    expected = expected_pieces(dict(enumerate(EDGE_CASE_TEXTS)), 64)
    assert sorted(actual) == sorted(
        (doc_id, ids) for (doc_id, _), ids in expected.items()
    )


@pytest.mark.parametrize("rule", [packing.residual_norm, packing.dot_product])
def test_respects_all_capacity_limits(spark, rule):
    capacity = Capacity(
        tokens=100, documents=4, attention=0.36, weights=(1.0, 1.0, 1.0)
    )
    lengths = random.Random(1).choices(range(1, capacity.longest_piece + 1), k=600)
    chunks_df = spark.createDataFrame(
        [(length, "mine") for length in lengths], "length int, offset string"
    )
    sequences = validate_sequences(
        packing.pack(chunks_df, capacity, rule, pieces_per_shard=200).collect(),
        capacity,
    )
    assert sorted(sum(sequences, [])) == sorted(lengths)


def test_weights_determine_sequence_assignment():
    lengths = np.array([80, 35, 35, 10])
    by_tokens, _ = packing.best_fit(
        lengths, Capacity(100, 3, weights=(1, 0, 0)), packing.residual_norm
    )
    by_documents, _ = packing.best_fit(
        lengths, Capacity(100, 3, weights=(0, 1, 0)), packing.residual_norm
    )
    assert (by_tokens.tolist(), by_documents.tolist()) == ([0, 1, 1, 0], [0, 1, 1, 1])


def test_packs_documents_with_null_and_duplicate_ids(spark):
    rows = queries.packing_plan(
        documents(spark, [(None, "a"), (None, "a"), (1, "b"), (1, "b")])
    ).collect()
    assert validate_sequences(rows, Capacity()) == [[2, 2, 2, 2]]


def test_empty_input(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="from 1 to 2048"):
        packing.pack(spark.createDataFrame([(2049,)], "length int"))
