"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text. Every prefix therefore has exactly one possible last token: the suffix token that
is compatible with the last token of the preceding text. An Aho-Corasick automaton lists the suffix
tokens of each prefix, and backtracking through the last tokens from the end yields the encoding.
No merges are actually applied, so the runtime is linear in the text length regardless of word length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.tasks import (
    from_byte_buffer,
    lengths_to_offsets,
    make_text_udf,
    prepare_workers,
    to_byte_buffer,
    to_struct_array,
)
from tallyhouse.llm.tokens import TOKEN_SLICE_BYTES, WordwiseEncoder

CACHED_PAIRS = 1 << 17
CACHED_PIECES = 1 << 16
DECODE_BATCH_SIZE = 512


def encode(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "ids"
) -> DataFrame:
    """Tokenize the full text in `text_col`, adding or replacing the column `into` with the token ids.

    `tokenizer_path` points to a byte-level BPE in the JSON format of the `tokenizers` library. Null or
    empty text yields no ids. A special token that appears literally in the text is encoded as its own id.
    """
    definition = _read_definition(tokenizer_path)
    encode_udf = make_text_udf(
        df.sparkSession,
        lambda texts: _get_codec(definition).encode(texts),
        "array<int>",
        TOKEN_SLICE_BYTES,
    )
    return df.withColumn(into, encode_udf(text_col))


def decode(
    df: DataFrame, tokenizer_path: str, ids_col: str = "ids", into: str = "text"
) -> DataFrame:
    """Decode the token ids in `ids_col`, adding or replacing the column `into` with the text.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    definition = _read_definition(tokenizer_path)
    prepare_workers(df.sparkSession)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                yield _get_codec(definition).decode(
                    batch[start : start + DECODE_BATCH_SIZE]
                )

    return df.withColumn(into, decode_udf(ids_col))


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in a single pass, adding or replacing two columns.

    `packed_ids` holds the ids as little-endian unsigned 32-bit integers, the format training data
    loaders read. `decoded` holds the text decoded from those ids.
    """
    definition = _read_definition(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(definition)
        ids = codec.encode(texts)
        packed = from_byte_buffer(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
        return to_struct_array(
            packed_ids=packed.cast(pa.binary()), decoded=codec.decode(ids)
        )

    result = make_text_udf(
        df.sparkSession,
        encode_and_decode,
        "packed_ids binary, decoded string",
        TOKEN_SLICE_BYTES,
    )(text_col)
    return df.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )


class PrefixEncoder:
    """BPE encoder for individual pre-tokenized pieces, which must use the alphabet of `vocabulary`."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._rank_of_pair = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # Maps each token that BPE can produce to its (merge rank, left token, right token).
        self._made = {
            token_id: (-1, token_id, token_id)
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if all(part_id in self._made for part_id in pair) and self._stay_apart(
                *pair, rank
            ):
                self._made[vocabulary[left + right]] = (rank, *pair)
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._made:
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(CACHED_PAIRS)(
            lambda left, right: self._stay_apart(left, right, len(merges))
        )

    def __call__(self, piece: str) -> list[int]:
        last_tokens: list[tuple[int, int] | None] = [None] * len(piece)
        for end, match in self._suffixes.iter(piece):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or self._compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(piece) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two tokens.

        Undoes their merges in reverse order. On equal ranks, the left merge was applied first.
        """
        while self._rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


class Codec:
    """Encodes and decodes Arrow arrays using a JSON tokenizer `definition`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        self._encode_piece = lru_cache(CACHED_PIECES)(PrefixEncoder(vocabulary, merges))
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.encode = WordwiseEncoder(
            lambda words: map(self._encode_word, words), special_tokens
        )

        char_to_byte = _byte_alphabet()
        id_to_bytes = {
            token_id: content.encode() for content, token_id in self._special.items()
        }
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
            if token_id not in id_to_bytes
        }
        # The last entry is the placeholder for out-of-vocabulary ids.
        self._bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._bytes) - 1
        flat_ids = pc.fill_null(ids.flatten(), unknown_id).to_numpy()
        data, offsets = to_byte_buffer(
            self._bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = from_byte_buffer(
            data,
            offsets[
                lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_word(self, word: str) -> bytes:
        ids = array("i")
        for part in self._at_special.split(word):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for piece, _ in self._pieces(part):
                    ids.extend(self._encode_piece(piece))
        return ids.tobytes()


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return the codec, built once per Python worker and cached across tasks."""
    return Codec(definition)


def _read_definition(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    return definition


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to their own code. The remaining bytes are assigned in order from U+0100.
    """
    printable = {
        chr(byte): byte for byte in range(0x21, 0x100) if chr(byte).isprintable()
    }
    non_printable = [byte for byte in range(0x100) if chr(byte) not in printable]
    return printable | {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
