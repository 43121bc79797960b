"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum order, that two
texts share, normalized to 1 for identical texts. The Nystroem approximation restricts the classifier
to a few landmark texts, and kernel ridge regression fits a one-vs-rest output per language. Its normal
equations are sums over the training examples, computed on the executors. The landmarks and their
coefficients are then multiplied into a weight matrix, so scoring a batch is a single matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, pmod, when, xxhash64

from tallyhouse.llm.tasks import (
    lengths_to_offsets,
    make_text_udf,
    to_byte_buffer,
    slice_texts,
    to_struct_array,
    sum_over_partitions,
)
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize, materialize_with

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_HAS_LETTER = r"\p{L}"
_SLICE_BYTES = 1 << 18
_EXAMPLES_PER_TASK = 1_000
# The 32-bit multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramConfig:
    """Feature settings for n-grams of up to `order` characters, hashed to `bits` bits."""

    order: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a binary n-gram presence matrix with one row per full text, lowercased and padded with spaces."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        texts = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
        code_points = np.frombuffer(
            to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(texts).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        row_offsets = np.repeat(np.arange(len(texts)) << self.bits, lengths)
        features = np.zeros(len(texts) << self.bits, np.float32)
        hashes = np.zeros(len(code_points), np.uint32)
        for _ in range(self.order):
            hashes = np.roll(hashes ^ (hashes >> 15), 1)
            hashes[starts] = 0
            hashes = (hashes + code_points) * _MULTIPLIER
            features[row_offsets + (hashes >> 32 - self.bits)] = 1
        return features.reshape(len(texts), -1)

    def unit_rows(self, texts: pa.Array) -> np.ndarray:
        """Return `presence` with L2-normalized rows, so the dot product of two rows is their kernel value."""
        features = self.presence(texts)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features


@dataclass(frozen=True)
class Classifier:
    """A linear language classifier. `weights` has one row per n-gram in `spectrum` and one column per language."""

    spectrum: NgramConfig
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        features = self.spectrum.presence(texts)
        scores = (
            features @ self.weights / np.sqrt(np.vecdot(features, features))[:, None]
        )
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(scores.argmax(axis=1)),
            score=np.clip(scores.max(axis=1), 0, 1).astype(np.float64),
        )


def fit_classifier(
    documents_df: DataFrame,
    examples_per_language: int = 1_000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
    ngram_config: NgramConfig = NgramConfig(),
) -> Classifier:
    """Train a classifier to predict `lang` from the full `text`, on up to `examples_per_language` documents each.

    Examples and landmarks are sampled by text hash, evenly across languages and with at least one per
    language. Texts are deduplicated, and rows with no language or no letters are dropped. With no examples,
    the classifier always predicts `UNDETERMINED`. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    labelled_df = documents_df.filter(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    )
    labelled_df = labelled_df.select("lang", xxhash64("text").alias("draw"), "text")
    sample_keys_df = _sample_per_language(
        materialize(labelled_df.drop("text").distinct()), examples_per_language
    )
    sample_keys_df, metrics = materialize_with(
        sample_keys_df, examples="count(*)", languages="count_if(place = 1)"
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(
            f"{metrics['languages']} languages are more than {MAX_LANGUAGES}"
        )
    if not metrics["languages"]:
        return Classifier(
            ngram_config,
            (UNDETERMINED,),
            np.zeros((1 << ngram_config.bits, 1), np.float32),
        )
    train_df = materialize(
        labelled_df.join(broadcast(sample_keys_df), ["lang", "draw"]).dropDuplicates(
            ["lang", "draw"]
        )
    )
    languages, landmarks = _build_landmarks(
        train_df.filter(col("place") <= max(num_landmarks // metrics["languages"], 1)),
        ngram_config,
    )

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        basis = _unpack_landmarks(landmarks).T
        sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for batch in batches:
            kernel = np.vstack(
                [
                    ngram_config.unit_rows(texts) @ basis
                    for texts in slice_texts(batch["text"], _SLICE_BYTES)
                ]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        return sums

    num_partitions = math.ceil(metrics["examples"] / _EXAMPLES_PER_TASK)
    template = np.empty((len(landmarks), len(landmarks) + len(languages)))
    sums = sum_over_partitions(
        train_df.select("lang", "text").repartition(num_partitions),
        num_partitions,
        accumulate_normal_equations,
        like=template,
    )
    (gram, moments), basis = np.hsplit(sums, [len(landmarks)]), _unpack_landmarks(
        landmarks
    )
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), moments, rcond=1e-10
    )[0]
    return Classifier(
        ngram_config, languages, basis.T @ coefficients.astype(np.float32)
    )


def identify_languages(
    df: DataFrame, classifier: Classifier, text_col: str = "text"
) -> DataFrame:
    """Predict the language of each full text, adding or replacing the columns `lang_pred` and `score` (0 to 1).

    Text that is null or has no letters is labelled `UNDETERMINED` with score 0. Ties between
    languages are broken alphabetically.
    """
    prediction = make_text_udf(
        df.sparkSession,
        classifier.predict,
        "lang_pred string, score double",
        _SLICE_BYTES,
    )(text_col)
    has_letter = col(text_col).rlike(_HAS_LETTER)
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0}
    return df.withColumns(
        {
            name: when(has_letter, prediction[name]).otherwise(defaults[name])
            for name in defaults
        }
    )


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows per language, with their rank in `place`. Shuffles only about twice that many."""
    with_counts_df = spread_join(
        df, materialize(df.groupBy("lang").agg(count("*").alias("texts"))), ["lang"]
    )
    return top_n_per_group(
        with_counts_df.filter(pmod("draw", "texts") < 2 * sample_size),
        ["lang"],
        ["draw"],
        sample_size,
        "place",
    )


def _build_landmarks(
    landmarks_df: DataFrame, ngram_config: NgramConfig
) -> tuple[tuple[str, ...], np.ndarray]:
    """Collect the landmarks' languages and bit-packed n-gram features, whose size is independent of text length."""

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(ngram_config.presence(texts) > 0, axis=1)),
            pa.binary(),
        )

    bits = make_text_udf(
        landmarks_df.sparkSession, pack_features, "binary", _SLICE_BYTES
    )("text")
    rows = sorted(landmarks_df.select("lang", "place", bits.alias("bits")).collect())
    return tuple(sorted({row.lang for row in rows})), np.array(
        [np.frombuffer(row.bits, np.uint8) for row in rows]
    )


def _unpack_landmarks(packed_landmarks: np.ndarray) -> np.ndarray:
    features = np.unpackbits(packed_landmarks, axis=1).astype(np.float32)
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features
