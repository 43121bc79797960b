"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
squared chunk lengths when attention is masked at document boundaries. Chunks are hash-partitioned
evenly into shards of bounded size. Each shard assigns its chunks, longest first, to the open
sequence that satisfies all three limits and would have the least remaining capacity.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import (
    lists,
    lengths_to_offsets,
    make_text_udf,
    prepare_workers,
    to_struct_array,
)
from tallyhouse.llm.tokens import TOKEN_SLICE_BYTES, WordwiseEncoder
from tallyhouse.llm.words import concat_ranges
from tallyhouse.scratch import materialize_with
from tallyhouse.session import shuffle_partitions

PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"
WORDS_PER_CALL = 2_000

# Scores candidate sequences from the weights, a chunk's demand and each candidate's remaining capacity.
# Demand and remaining capacity are fractions of the full capacity. The lowest score is selected.
PackingRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def residual_norm(
    weights: np.ndarray, demand: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Return the squared norm of the weighted capacity remaining after adding the chunk."""
    return weights**2 @ (room - demand[:, None]) ** 2


def dot_product(
    weights: np.ndarray, demand: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Return the weighted dot product of the chunk's demand and the remaining capacity."""
    return (weights * demand) @ room


@dataclass(frozen=True)
class Capacity:
    """Per-sequence token, document and attention limits, with their `weights` for scoring candidates.

    `attention` is a fraction of the cost of a single chunk that fills the sequence. Unused token
    capacity has the highest default weight because it becomes padding.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)

    def __post_init__(self):
        if self.tokens < 1 or self.documents < 1 or self.longest_piece < 1:
            raise ValueError("a sequence must have room for at least one token")

    @property
    def vector(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector[2]))


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id`, and split the result into chunks of up to `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length`, `ids_crc32` (checksum of the ids as
    little-endian 32-bit integers) and, if `with_ids` is set, `ids`. Null or empty text yields one chunk
    containing only `eos_id`. Rows with null or duplicate ids are included, and other columns are ignored.
    `tokenizer_path` must be a `tokenizers` file whose tokens respect word boundaries, as in GPT-2 or CLIP.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_texts(texts: pa.Array) -> pa.Array:
        encoded = _get_encoder(definition)(texts)
        doc_offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype(
            "<i4"
        )
        doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
        chunk_counts = -(-doc_lengths // max_length)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            np.repeat(doc_lengths, chunk_counts) - chunk_idx * max_length, max_length
        )
        offsets = lengths_to_offsets(lengths)
        checksums = np.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], np.int64
        )
        fields = {
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_length,
            "length": lengths,
            "ids_crc32": checksums,
        }
        if with_ids:
            fields["ids"] = lists(ids, offsets)
        return lists(to_struct_array(**fields), lengths_to_offsets(chunk_counts))

    return_type = (
        f"array<struct<{PIECE_SCHEMA}{', ids array<int>' if with_ids else ''}>>"
    )
    chunks = make_text_udf(
        documents.sparkSession, chunk_texts, return_type, TOKEN_SLICE_BYTES
    )("text")
    return documents.select("doc_id", inline(chunks))


def pack(
    chunks: DataFrame,
    capacity: Capacity = Capacity(),
    rule: PackingRule = residual_norm,
    pieces_per_shard: int = 16_000,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, overwriting those columns if present.

    Only `length` is read, and other columns are preserved. Chunks of equal length are packed in input
    order, and ties between sequences go to the earliest. Raises ValueError if any length is null,
    less than 1 or too large for an empty sequence.
    """
    spark = chunks.sparkSession
    prepare_workers(spark)
    # Until a chunk is packed, `offset` holds its input order and `sequence_id` its shard id.
    indexed_df, metrics = materialize_with(
        chunks.drop("sequence_id", "offset").withColumn(
            "offset", monotonically_increasing_id()
        ),
        pieces="count(*)",
        fitting=f"count_if(length BETWEEN 1 AND {capacity.longest_piece})",
    )
    if metrics["fitting"] != metrics["pieces"]:
        raise ValueError(
            f"every piece must have from 1 to {capacity.longest_piece} tokens"
        )
    n_shards = max(math.ceil(metrics["pieces"] / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("offset", "ascending")])
        local_ids, offsets = best_fit(
            shard["length"].to_numpy().astype(np.int64), capacity, rule
        )
        global_ids = local_ids * n_shards + shard["sequence_id"][0].as_py()
        payload = shard.drop_columns(["sequence_id", "offset"])
        return payload.append_column("sequence_id", pa.array(global_ids)).append_column(
            "offset", pa.array(offsets)
        )

    schema = (
        indexed_df.drop("offset")
        .selectExpr("*", "0L AS sequence_id", "0L AS offset")
        .schema
    )
    sharded_df = indexed_df.withColumn(
        "sequence_id", pmod(xxhash64("offset"), lit(n_shards)).cast("int")
    )
    sharded_df = sharded_df.repartitionById(
        min(n_shards, shuffle_partitions(spark)), "sequence_id"
    )
    return sharded_df.groupBy("sequence_id").applyInArrow(pack_shard, schema)


def best_fit(
    lengths: np.ndarray, capacity: Capacity, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return the sequence id and offset of each."""
    limits = capacity.vector
    weights = np.array(capacity.weights)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for chunk_idx, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        candidates = np.flatnonzero(remaining[0, :n_open] >= demand[0])
        candidates = candidates[
            (remaining[1][candidates] >= demand[1])
            & (remaining[2][candidates] >= demand[2])
        ]
        if len(candidates):
            best = candidates[
                rule(
                    weights,
                    demand / limits,
                    remaining.take(candidates, axis=1) / limits[:, None],
                ).argmin()
            ]
        else:
            best, n_open = n_open, n_open + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            best,
            limits[0] - remaining[0, best],
        )
        remaining[:, best] -= demand
    return sequence_ids, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated `ids` and the `doc_ids` and `offsets` of its chunks.

    The packed chunks must include the `ids` column.
    """
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordwiseEncoder:
    """Build the encoder once per Python worker and cache it for later tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = words[batch_start : batch_start + WORDS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (
                id_bytes[start:stop] for start, stop in pairwise(byte_offsets.tolist())
            )

    return WordwiseEncoder(
        encode_words,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )
