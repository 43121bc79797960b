"""Text tokenization that encodes each distinct word once, for tokenizers whose tokens never span word boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tasks import (
    from_byte_buffer,
    lists,
    lengths_to_offsets,
    to_byte_buffer,
)
from tallyhouse.llm.words import string_hashes

# Larger slices have a higher share of duplicate words.
TOKEN_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_SPACE, _LINE_FEED = b" \n"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


class WordwiseEncoder:
    """Splits texts into words and encodes uncached words with `encode_words`, which returns int32 token IDs as bytes.

    A word includes its leading space, but not a leading line feed or a trailing period or comma.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        special_tokens: Sequence[str],
    ):
        if any({*token} & {*" \n.,"} for token in special_tokens):
            raise ValueError(
                "special tokens with white space, full stops or commas are not supported"
            )
        self._encode_words = encode_words
        self._known = _WordCache()
        # Whitespace followed by more whitespace or a special token stays attached to the preceding text.
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[
            _WHITE_SPACE_LEADS + [token.encode()[0] for token in special_tokens]
        ] = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = (
            from_byte_buffer(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        cached_ids, cache_indices = self._ids(words.dictionary)
        ids = cached_ids.take(cache_indices[words.indices.to_numpy()])
        return lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        separators = np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == _LINE_FEED))
        is_boundary[separators] = self._begins_word[data[separators + 1]]
        is_boundary[text_offsets - 1] = False
        line_feeds = np.flatnonzero(data == _LINE_FEED)
        is_boundary[line_feeds + 1] |= is_boundary[line_feeds]
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punctuation] |= _IS_LETTER[data[punctuation - 1]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Encode cache misses, then return the cached token ID lists and the index of each of the distinct `words`."""
        hashes = string_hashes(words)
        cache_indices = self._known.find(words, hashes)
        if self._known.size > MAX_CACHE_BYTES:
            self._known = self._known.only(cache_indices[cache_indices >= 0])
            cache_indices = self._known.find(words, hashes)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known.words) + np.arange(len(misses))
        new_words = words.take(misses)
        encoded = list(
            self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        )
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        self._known.add(
            new_words,
            hashes[misses],
            lists(
                np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(lengths)
            ),
        )
        return self._known.ids, cache_indices


class _WordCache:
    """Cache of token IDs by word, stored in flat arrays that use far less memory than a dict."""

    def __init__(self):
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self._sorted_hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    @property
    def size(self) -> int:
        return self.words.nbytes + self.ids.nbytes

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, or -1 for a miss."""
        if not len(self.words):
            return np.full(len(words), -1)
        cache_indices = self._entries.take(
            np.searchsorted(self._sorted_hashes, hashes), mode="clip"
        )
        return np.where(
            pc.equal(self.words.take(cache_indices), words), cache_indices, -1
        )

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.ListArray) -> None:
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._entries = np.insert(
            self._entries, insert_positions, len(self.words) + order
        )
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            [self.ids, ids]
        )

    def only(self, cache_indices: np.ndarray) -> _WordCache:
        pruned_cache = _WordCache()
        words = self.words.take(cache_indices)
        pruned_cache.add(words, string_hashes(words), self.ids.take(cache_indices))
        return pruned_cache
