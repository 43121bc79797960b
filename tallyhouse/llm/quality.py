"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tallyhouse.llm.outliers import McdConfig, RobustEstimates, chi_squared_quantile
from tallyhouse.llm.tasks import matrix_to_list_array, make_text_udf, to_struct_array
from tallyhouse.llm.words import Words, find_repeated_hashes
from tallyhouse.scratch import materialize

LEVEL = 0.9999
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum scale per feature, needed because many features are zero in nearly all clean texts.
# The first feature is log-transformed. The rest are arcsine-square-root transformed proportions,
# which stabilizes their variance. Document length is excluded because long texts are acceptable.
# In a source that normally has none, about 15% digits, 25% repeated words or 53% repeated lines
# is enough on its own to reject a document.
FEATURE_FLOORS = {
    "word_length": 0.12,
    "symbols": 0.04,
    "capitals": 0.08,
    "digits": 0.12,
    "punctuation": 0.06,
    "short_words": 0.10,
    "echoed_words": 0.12,
    "repeated_words": 0.16,
    "line_ends": 0.10,
    "repeated_lines": 0.25,
}

_SHORT_WORD_BYTES = 3
_REPEAT_LOOKBACK = 3


def assess_quality(
    documents: DataFrame, confidence: float = LEVEL, config: McdConfig = McdConfig()
) -> DataFrame:
    """Return each document's `doc_id`, full-text `COUNTS`, `base_failed`, `kept` and `distance`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null or empty text) or
    more than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams. These texts get a null
    distance and are excluded from the fit. The rest are kept unless their robust Mahalanobis distance
    within their `lang` and `source` exceeds the `confidence` quantile for normally distributed data.

    A null language or source is treated as a regular group key. Every row is included and scored
    regardless of its id, and other columns are ignored.
    """
    stats_df = materialize(_with_text_statistics(documents, col("doc_id")))
    scored_df = RobustEstimates.of(
        stats_df, list(FEATURE_FLOORS.values()), config
    ).distances(stats_df)
    return scored_df.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        _passes_quality_filter(confidence).alias("kept"),
        "distance",
    )


def drop_low_quality(
    documents: DataFrame, confidence: float = LEVEL, config: McdConfig = McdConfig()
) -> DataFrame:
    """Return the `documents` that pass `assess_quality`, with exactly their original columns.

    Statistics are computed twice, once to fit and once to filter, so texts are never materialized or joined by id.
    """
    stats_df = materialize(_with_text_statistics(documents).drop(*COUNTS))
    estimates = RobustEstimates.of(stats_df, list(FEATURE_FLOORS.values()), config)
    scored_df = estimates.distances(
        _with_text_statistics(documents, struct("*").alias("document")),
        keys_like=stats_df,
    )
    return scored_df.filter(_passes_quality_filter(confidence)).select("document.*")


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the `COUNTS` and the `features` vector for each text."""
    words = Words.of(texts)
    text_indices, n_words = words.owners, words.counts
    byte_keys = (
        np.repeat(np.arange(len(texts)) << 8, np.diff(words.bounds)) + words.data
    )
    byte_counts = np.bincount(byte_keys, minlength=len(texts) << 8).reshape(-1, 256)

    def count_chars(charset: str) -> np.ndarray:
        return byte_counts[:, list(charset.encode())].sum(axis=1)

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    def arcsine_word_ratio(mask: np.ndarray) -> np.ndarray:
        return arcsine_ratio(
            np.bincount(text_indices[mask], minlength=len(texts)), n_words
        )

    n_continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    word_chars = (
        np.diff(words.bounds) - n_continuation_bytes - count_chars(string.whitespace)
    )
    n_symbols = count_chars(SYMBOLS)
    n_repeat_words = _words_in_repeats(words)
    n_lines, n_dup_lines = np.array(
        [_line_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    ).T
    features = {
        "word_length": np.log((word_chars + 1) / (n_words + 1)),
        "symbols": arcsine_ratio(n_symbols, word_chars),
        "capitals": arcsine_ratio(count_chars(string.ascii_uppercase), word_chars),
        "digits": arcsine_ratio(count_chars(string.digits), word_chars),
        "punctuation": arcsine_ratio(
            count_chars(string.punctuation) - n_symbols, word_chars
        ),
        "short_words": arcsine_word_ratio(
            words.ends - words.starts <= _SHORT_WORD_BYTES
        ),
        "echoed_words": arcsine_word_ratio(
            _is_recent_repeat(words.hashes + text_indices.astype(np.uint64))
        ),
        "repeated_words": arcsine_ratio(n_repeat_words, n_words),
        "line_ends": arcsine_ratio(n_lines, n_words),
        "repeated_lines": arcsine_ratio(n_dup_lines, n_lines),
    }
    counts = dict(
        zip(COUNTS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words))
    )
    return to_struct_array(
        **counts,
        features=matrix_to_list_array(
            np.column_stack([features[name] for name in FEATURE_FLOORS])
        ),
    )


def _with_text_statistics(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    return_type = (
        ", ".join(f"{name} bigint" for name in COUNTS) + ", features array<double>"
    )
    stats_df = documents.select(
        *passthrough_cols,
        struct("lang").alias("family"),
        struct("lang", "source").alias("group"),
        make_text_udf(documents.sparkSession, text_statistics, return_type)(
            "text"
        ).alias("statistics"),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    base_rule_cols = {
        "base_failed": base_failed,
        "features": when(~base_failed, col("features")),
    }
    return (
        stats_df.select("*", "statistics.*")
        .drop("statistics")
        .withColumns(base_rule_cols)
    )


def _passes_quality_filter(confidence: float) -> Column:
    max_distance = math.sqrt(chi_squared_quantile(confidence, len(FEATURE_FLOORS)))
    return coalesce("distance", lit(math.inf)) <= max_distance


def _line_counts(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _words_in_repeats(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_hashes, offsets = words.windows(REPEAT_WINDOW)
    repeat_indices = np.sort(find_repeated_hashes(ngram_hashes, offsets)[0])
    text_indices = np.searchsorted(offsets, repeat_indices, "right") - 1
    ngram_starts = repeat_indices - offsets[text_indices] + words.first[text_indices]
    newly_covered = np.minimum(
        np.diff(ngram_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(text_indices, newly_covered, len(words.counts)).astype(np.int64)


def _is_recent_repeat(keys: np.ndarray) -> np.ndarray:
    """Flag each key that equals one of the previous `_REPEAT_LOOKBACK` keys."""
    is_repeat = np.zeros(len(keys), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    return is_repeat
