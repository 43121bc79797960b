"""64-bit word hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.tasks import lengths_to_offsets, to_byte_buffer

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, where word `i` is `data[starts[i]:ends[i]]`.

    Text `t` spans words `first[t]:first[t + 1]` and bytes `bounds[t]:bounds[t + 1]`.
    `Words.of` appends a line feed to each text.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        empty = pa.scalar("", texts.type)
        line_feed = pa.scalar("\n", texts.type)
        data, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts, empty, line_feed)
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each range (`starts`, `lengths`) into a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(self.packed(self.starts, lengths)) + lengths.astype(np.uint64)
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            longer = np.flatnonzero(lengths > offset)
            hashes[longer] = mix64(
                hashes[longer]
                ^ self.packed(self.starts[longer] + offset, lengths[longer] - offset)
            )
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's word n-grams, and the offsets that group them by text.

        A text with fewer than `ngram_size` words, including an empty one, yields a single zero-padded n-gram.
        """
        padded_offsets = lengths_to_offsets(np.maximum(self.counts, ngram_size))
        padded = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(ngram_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 1)
        return mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], ngram_counts)]
        ), lengths_to_offsets(ngram_counts)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each value of a `large_string` array, including any whitespace."""
    data, offsets = to_byte_buffer(strings)
    return Words(
        data, offsets, offsets[:-1], offsets[1:], np.arange(len(offsets))
    ).hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_repeated_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `hashes` duplicated within their text, and the number of earlier occurrences of each."""
    keys = hashes + np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64) * GOLDEN_GAMMA, np.diff(offsets)
    )
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicates = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
    indices = np.flatnonzero(is_repeated)
    indices = indices[np.argsort(keys[indices], kind="stable")]
    return indices, np.arange(len(indices)) - np.searchsorted(
        keys[indices], keys[indices]
    )
