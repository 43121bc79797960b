"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | slot)

The most frequent words each have a dedicated slot. The rest share slots by suffix, in proportion to
their add-one counts, and each shared slot reserves mass for one unknown word. Both softmaxes sum
the weight rows indexed by the history's hashed n-gram and skip-gram features. Slot frequencies
serve as priors, so a model with zero weights is the unigram model.

Words are counted exactly, keyed by hash, in a table that is never collected in full. Training uses iterative
parameter mixing: in each step, tasks run gradient descent from the current weights on their partition of
one corpus shard, and their updates are averaged. Every training token is used once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.llm.tasks import (
    lists,
    lengths_to_offsets,
    make_text_udf,
    prepare_workers,
    slice_texts,
    to_struct_array,
    sum_over_partitions,
)
from tallyhouse.llm.words import GOLDEN_GAMMA, Words, mix64, concat_ranges
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize, materialize_with

# A token is a word's hash, with its suffix hash in the low bits. These two are sentinels rather than words.
END, START = np.uint64(0), np.uint64(1)

_ENDING, _ENDING_BYTES = np.uint64(255), 3
_BATCH = 2048
_COUNTED_BYTES = 4 << 20
# The pseudo-count in a weight row's learning rate decay, and the maximum change to a weight per batch.
_PRIOR_USES, _MAX_MOVE = 30, 2.0


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    The model has `width` classes of `width` slots, and 2 ** `bits` rows of `width` weights. Each entry in
    `features` lists the distances back to the context tokens it uses. A context word seen fewer
    than `min_context_count` times is replaced by its suffix. Tasks hold the counts of words that make up
    at least 1 / `max_listed` of the corpus, so at most `max_listed` words; the rest are looked up with a join.
    """

    width: int = 32
    bits: int = 16
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    min_context_count: int = 200
    max_listed: int = 1 << 22
    steps: int = 3
    tokens_per_task: int = 3_500_000
    learning_rate: float = 0.4


@dataclass(frozen=True)
class Vocabulary:
    """The `listed` tokens in descending frequency order, their `counts`, and each slot's add-one smoothed mass."""

    design: ModelConfig
    listed: np.ndarray
    counts: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls,
        config: ModelConfig,
        tokens: np.ndarray,
        counts: np.ndarray,
        mass_by_suffix: np.ndarray,
    ) -> Vocabulary:
        num_dedicated, num_shared = _slot_counts(config)
        masses = np.zeros(num_dedicated + num_shared)
        masses[: min(num_dedicated, len(tokens))] = counts[:num_dedicated] + 1
        np.add.at(
            masses,
            num_dedicated + np.arange(len(mass_by_suffix)) % num_shared,
            mass_by_suffix,
        )
        np.subtract.at(
            masses,
            num_dedicated
            + (tokens[:num_dedicated] & _ENDING).astype(np.int64) % num_shared,
            counts[:num_dedicated] + 1,
        )
        masses[num_dedicated:] += 1
        return cls(config, tokens, counts, masses)

    def read(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's count (0 if it is not listed), slot and hashed context features."""
        num_dedicated, num_shared = _slot_counts(self.design)
        ranks = pc.fill_null(
            pc.index_in(tokens, pa.array(self.listed)), len(self.listed)
        ).to_numpy()
        counts = np.append(self.counts, 0)[ranks]
        suffixes = tokens & _ENDING
        slots = np.where(
            ranks < min(num_dedicated, len(self.listed)),
            ranks,
            num_dedicated + suffixes.astype(np.int64) % num_shared,
        )
        symbols = np.where(counts >= self.design.min_context_count, tokens, ~suffixes)
        features = np.empty((len(self.design.features), len(tokens)), np.uint64)
        for feature_index, distances in enumerate(self.design.features):
            features[feature_index] = mix64(np.array([feature_index + 1], np.uint64))
            for distance in distances:
                context = np.roll(symbols, distance)
                context[
                    concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), distance))
                ] = START
                features[feature_index] = mix64(features[feature_index] + context)
        return counts, slots, features


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare` holds the `token` and `count` of each training word not listed in `vocabulary`."""

    vocabulary: Vocabulary
    weights: np.ndarray
    rare: DataFrame
    tokens: int
    distinct: int


class HierarchicalSoftmax:
    """A two-level softmax (class, then slot) over batches of tokens."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self._design = vocabulary.design
        self.weights = weights
        masses = np.maximum(vocabulary.masses, 1e-30).reshape(self._design.width, -1)
        totals = masses.sum(axis=1)
        # Log priors: one row for the slots of each class, plus a final row for the classes.
        self._priors = np.log(
            np.vstack([masses / totals[:, None], totals / totals.sum()])
        ).astype(np.float32)

    def log_probabilities(self, slots: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each slot given its history."""
        log_probs = np.zeros(len(slots))
        for start in range(0, len(slots), _BATCH):
            batch = slice(start, start + _BATCH)
            for _, probs, targets in self._choices(slots[batch], features[:, batch]):
                log_probs[batch] += np.log10(probs[np.arange(len(targets)), targets])
        return log_probs

    def learn(
        self, slots: np.ndarray, features: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Take one gradient step per mini-batch, incrementing each weight row's `update_counts` in place."""
        # Strided batches draw tokens from the whole slice rather than from a single text.
        num_batches = math.ceil(len(slots) / _BATCH)
        pairs_per_row = self._design.width // 2
        for start in range(num_batches):
            for row_indices, gradients, targets in self._choices(
                slots[start::num_batches], features[:, start::num_batches]
            ):
                gradients[np.arange(len(targets)), targets] -= 1
                old_counts = update_counts[row_indices]
                np.add.at(update_counts, row_indices.ravel(), 1)
                new_counts = update_counts[row_indices]
                rates = self._design.learning_rate / np.sqrt(_PRIOR_USES + new_counts)
                for feature_rows, rate in zip(
                    row_indices,
                    np.minimum(
                        rates, _MAX_MOVE / (new_counts - old_counts), dtype=np.float32
                    ),
                ):
                    # View each pair of weights as one complex number to halve the number of scatter-adds.
                    flat_indices = (feature_rows * pairs_per_row)[:, None] + np.arange(
                        pairs_per_row
                    )
                    deltas = (gradients * -rate[:, None]).view(np.complex64)
                    np.add.at(
                        self.weights.view(np.complex64).ravel(),
                        flat_indices.ravel(),
                        deltas.ravel(),
                    )

    def _choices(
        self, slots: np.ndarray, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the weight row indices, probabilities and targets for the class softmax, then for the slot softmax."""
        classes, slots_in_class = np.divmod(slots, self._design.width)
        for prior_rows, targets in (
            np.full_like(classes, self._design.width),
            classes,
        ), (classes, slots_in_class):
            row_indices = (
                (features + prior_rows.astype(np.uint64)) * GOLDEN_GAMMA
                >> 64 - self._design.bits
            ).astype(np.int64)
            probs = self._priors.take(prior_rows, axis=0)
            for feature_rows in row_indices:
                probs += self.weights.take(feature_rows, axis=0)
            np.exp(np.clip(probs, -40, 40, out=probs), out=probs)
            probs /= (probs @ np.ones(self._design.width, np.float32))[:, None]
            yield row_indices, probs, targets


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word tokens and per-text offsets. Only ASCII letters are lowercased, and each text ends with `END`."""
    words = Words.of(pc.ascii_lower(texts))
    suffix_lengths = np.minimum(words.ends - words.starts, _ENDING_BYTES)
    tokens = (
        words.hashes & ~_ENDING
        | mix64(words.packed(words.ends - suffix_lengths, suffix_lengths)) & _ENDING
    )
    return np.insert(tokens, words.first[1:], END), lengths_to_offsets(words.counts + 1)


def train_model(
    documents: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train on the full `text` of every row. Null text is treated as empty; with no rows, slots are uniform."""
    if config.width < 2 or config.width % 2:
        raise ValueError("the width must be even")
    prepare_workers(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        _count_tokens, "token bigint, count bigint"
    )
    counts, stats = materialize_with(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens="coalesce(sum(count), 0)",
        words="count(*)",
    )
    is_frequent = col("count") >= stats["tokens"] / config.max_listed
    vocab_table = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    mass_by_suffix = np.zeros(int(_ENDING) + 1)
    for suffix, mass in (
        counts.groupBy(expr(f"token & {_ENDING}")).agg(expr("sum(count + 1)")).collect()
    ):
        mass_by_suffix[suffix] = mass
    tokens = vocab_table["token"].to_numpy().view(np.uint64)
    vocabulary = Vocabulary.of(
        config, tokens, vocab_table["count"].to_numpy(), mass_by_suffix
    )

    weights = np.zeros((1 << config.bits, config.width), np.float32)
    update_counts = np.zeros(1 << config.bits)
    num_tasks = math.ceil(stats["tokens"] / config.steps / config.tokens_per_task)
    for step in range(config.steps if num_tasks else 0):
        shard_df = documents.filter(
            pmod(xxhash64("text"), lit(config.steps)) == step
        ).select("text")
        weight_deltas, count_deltas = _average_weight_updates(
            shard_df, num_tasks, vocabulary, weights, update_counts
        )
        weights = weights + weight_deltas
        update_counts = update_counts + count_deltas / num_tasks
    return LanguageModel(
        vocabulary,
        weights,
        counts.filter(~is_frequent),
        stats["tokens"],
        stats["words"],
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of the full text for each row.

    `score` comes from the model and `base_score` from the add-one unigram baseline. Null or empty text
    is scored as just the end token. Every row is scored regardless of its id, and other columns are ignored.
    """
    vocabulary = model.vocabulary
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, offsets = tokenize(texts)
        counts, slots, features = vocabulary.read(tokens, offsets)
        slot_log_probs = HierarchicalSoftmax(vocabulary, weights).log_probabilities(
            slots, features
        )
        unlisted_indices = np.flatnonzero(counts == 0)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            log_counts=np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            log_per_count=np.add.reduceat(
                slot_log_probs - np.log10(vocabulary.masses[slots]), offsets[:-1]
            ),
            unlisted=lists(
                tokens[unlisted_indices].view(np.int64),
                np.searchsorted(unlisted_indices, offsets),
            ),
        )

    return_type = "n_tokens bigint, log_counts double, log_per_count double, unlisted array<bigint>"
    metrics = make_text_udf(
        documents.sparkSession, score_batch, return_type, _COUNTED_BYTES
    )("text")
    metrics_df = documents.select("doc_id", metrics.alias("measures"))
    metrics_df = materialize(
        metrics_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "measures.*"
        )
    )
    rare_tokens = spread_join(
        metrics_df.select("row", explode("unlisted").alias("token")),
        model.rare,
        ["token"],
        "inner",
    )
    rare_stats = rare_tokens.groupBy("row").agg(
        count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS log_rare")
    )
    log_counts_expr = "log_counts + coalesce(log_rare, 0)"
    joined_df = metrics_df.withColumn("unlisted", size("unlisted")).join(
        rare_stats, "row", "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - unlisted + coalesce(n_rare, 0) AS n_known",
        f"{log_counts_expr} - n_tokens * log10({model.tokens + model.distinct + 1}) AS base_score",
        f"{log_counts_expr} + log_per_count AS score",
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_texts(batch["text"], _COUNTED_BYTES):
            tokens, counts = np.unique(tokenize(texts)[0], return_counts=True)
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})


def _average_weight_updates(
    shard_df: DataFrame,
    num_tasks: int,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    update_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weight row's delta, averaged across tasks weighted by update count, and the sum of those counts."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        softmax = HierarchicalSoftmax(vocabulary, weights.copy())
        local_counts = update_counts.copy()
        for batch in batches:
            for texts in slice_texts(batch["text"], _COUNTED_BYTES):
                _, slots, features = vocabulary.read(*tokenize(texts))
                softmax.learn(slots, features, local_counts)
        count_deltas = (local_counts - update_counts).astype(np.float32)[:, None]
        return np.hstack([(softmax.weights - weights) * count_deltas, count_deltas])

    sums = sum_over_partitions(
        shard_df,
        num_tasks,
        train_partition,
        like=np.empty((len(weights), weights.shape[1] + 1), np.float32),
    )
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]


def _slot_counts(config: ModelConfig) -> tuple[int, int]:
    """Return the number of dedicated (single-word) slots and the number of shared slots."""
    num_shared = min(config.width**2 // 4, int(_ENDING) + 1)
    return config.width**2 - num_shared, num_shared
