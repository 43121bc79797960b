"""Near-duplicate document detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

A text is represented as a sequence of k-mers (k consecutive lowercased words), each labelled with its
number of earlier occurrences. A sketch holds the few smallest of these under one hash function, in
text order, so texts share a sketch only if they agree in both content and order.

The similarity of two texts is matched / (total - matched), where matched counts the aligned k-mer pairs
and total the k-mers of both texts. It equals the Jaccard similarity of their labelled k-mers
unless passages were reordered, and never exceeds it. Texts and k-mers are identified by their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    count,
    explode,
    expr,
    lit,
    struct,
)

from tallyhouse.llm.linking import (
    pivot_groups,
    similar_components,
    with_components,
    prune_unused_content,
)
from tallyhouse.llm.tasks import (
    slice_text_columns,
    matrix_to_list_array,
    make_text_udf,
    to_struct_array,
)
from tallyhouse.llm.words import Words, mix64, find_repeated_hashes
from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.operators.skew import over_groups
from tallyhouse.scratch import materialize, materialize_result

# The low bits hold the occurrence label in a labelled k-mer, and the position in a k-mer's sort key.
_LABEL_MASK = np.uint64((1 << 24) - 1)
_POSITION_MASK = np.uint64((1 << 30) - 1)
_ALIGNED_ROWS = 128
_NARROW_BAND = 32

# The labelled k-mers of a batch of texts, in order, and the per-text offsets into them.
Kmers = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `sketches` sketches per text, each holding `minima` k-mers of `words` words.

    The defaults miss 3 in 100,000 pairs at a similarity of 0.8.
    """

    words: int = 5
    minima: int = 4
    sketches: int = 20

    def kmers(self, texts: pa.Array) -> Kmers:
        kmers, offsets = Words.of(pc.utf8_lower(texts)).windows(self.words)
        kmers &= ~_LABEL_MASK
        positions, prior_occurrences = find_repeated_hashes(kmers, offsets)
        kmers[positions] += prior_occurrences.astype(np.uint64)
        return kmers, offsets

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a list of sketch hashes for each text."""
        kmers, offsets = self.kmers(texts)
        kmers, positions = mix64(kmers), np.arange(len(kmers), dtype=np.uint64)
        multipliers = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        sketches = np.tile(multipliers, (len(texts), 1))
        for sketch_index, multiplier in enumerate(multipliers):
            sort_keys = kmers * multiplier & ~_POSITION_MASK | positions
            min_positions = []
            for _ in range(self.minima):
                min_positions.append(
                    (
                        np.minimum.reduceat(sort_keys, offsets[:-1]) & _POSITION_MASK
                    ).astype(np.int64)
                )
                sort_keys[min_positions[-1]] |= ~_POSITION_MASK
            for ordered_positions in np.sort(min_positions, axis=0):
                sketches[:, sketch_index] = mix64(
                    sketches[:, sketch_index] + kmers[ordered_positions]
                )
        return matrix_to_list_array(sketches.view(np.int64))


def near_duplicate_classes(
    documents: DataFrame, threshold: float = 0.8, hashing: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` (whether the two ids are equal) for each row.

    A class is a connected component of full texts linked by a similarity of at least `threshold`. Its id is
    its smallest `doc_id`, or null if all its ids are null. A text shorter than a k-mer matches only texts with
    the same words, so null, empty and blank texts form one class. Other columns are ignored.
    """
    assignments = _assign_components(documents, threshold, hashing)
    classes = over_groups(
        assignments, ["component"], class_id=F.min("doc_id"), class_size=count("*")
    )
    return classes.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, hashing: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_classes`, and only one if that id repeats."""
    order_by = [asc_nulls_last("doc_id"), "node"]
    representatives = first_row_per_group(
        _assign_components(documents, threshold, hashing), ["component"], order_by
    )
    keyed_df = documents.select(
        struct("doc_id", _node_id()).alias("key"), struct("*").alias("row")
    )
    keys_to_keep = representatives.select(struct("doc_id", "node").alias("key"))
    return (
        first_row_per_group(keyed_df, ["key"], [lit(0)])
        .join(keys_to_keep, "key")
        .select("row.*")
    )


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band_width: int) -> int:
    """Return the length of a common subsequence no shorter than the LCS within `band_width` of the diagonal.

    Uses bit-parallel LCS (Hyyrö, 2004): each row of the alignment table is one integer whose zero bits mark
    the columns where the length increases. It covers only the band and slides forward with each block of rows.
    """
    lcs_length = row_bits = low = high = 0
    for start in range(0, min(len(left), len(right) + band_width), _ALIGNED_ROWS):
        block = left[start : start + _ALIGNED_ROWS]
        next_low = max(start - band_width, 0)
        next_high = min(start + len(block) + band_width, len(right))
        row_bits = (
            row_bits | (1 << next_high - low) - (1 << high - low)
        ) >> next_low - low
        low, high = next_low, next_high
        band_mask = (1 << high - low) - 1
        for match_mask in np.packbits(
            block[:, None] == right[low:high], axis=1, bitorder="little"
        ):
            match_bits = row_bits & int.from_bytes(match_mask, "little")
            row_sum = row_bits + match_bits
            lcs_length += row_sum > band_mask
            row_bits = (row_sum | row_bits - match_bits) & band_mask
    return lcs_length


def meets_lcs_threshold(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether the LCS similarity reaches `threshold`, trying a narrow band before the widest that could match."""
    total_length = len(left) + len(right)
    max_band_width = max(len(left), len(right)) - math.floor(
        total_length * threshold / (1 + threshold)
    )
    band_widths = sorted(
        {
            min(abs(len(left) - len(right)) + _NARROW_BAND, max_band_width),
            max_band_width,
        }
    )
    lcs_lengths = (
        banded_lcs_length(left, right, band_width) for band_width in band_widths
    )
    return any(
        lcs_length / (total_length - lcs_length) >= threshold
        for lcs_length in lcs_lengths
    )


def _assign_components(
    documents: DataFrame, threshold: float, hashing: OrderMinHash
) -> DataFrame:
    """Return each row's `doc_id`, `node` (the hash of its text) and `component`."""
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", _node_id(), expr("coalesce(text, '') AS content")
    )

    def build_assignments() -> DataFrame:
        sketches = make_text_udf(spark, hashing.sketch, "array<bigint>")("content")
        sketches_df = materialize(
            texts.select("doc_id", "node", sketches.alias("buckets"))
        )
        buckets = materialize(
            sketches_df.dropDuplicates(["node"]).select(
                "node", explode("buckets").alias("bucket")
            )
        )
        groups = materialize(pivot_groups(buckets))
        compare = partial(_compare_texts, hashing=hashing)
        components = similar_components(
            groups,
            prune_unused_content(texts, groups),
            compare,
            threshold,
            confirm=True,
        )
        return with_components(sketches_df.drop("buckets"), components)

    return materialize_result(spark, build_assignments)


def _compare_texts(
    pairs: DataFrame, threshold: float, hashing: OrderMinHash
) -> DataFrame:
    @arrow_udf(
        "size bigint, added array<bigint>, removed array<bigint>, linked boolean"
    )
    def compare_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for left_texts, right_texts in slice_text_columns(batch):
                yield _differences(
                    hashing.kmers(left_texts), hashing.kmers(right_texts), threshold
                )

    return pairs.withColumn(
        "found", compare_batches("content", "other_content")
    ).select(*pairs.columns, "found.*")


def _differences(left_kmers: Kmers, right_kmers: Kmers, threshold: float) -> pa.Array:
    """Compare text pairs for `similar_components`, aligning only those whose Jaccard similarity reaches `threshold`."""
    added, removed, linked = [], [], []
    for left, right in zip(
        *(
            np.split(kmers, offsets[1:-1])
            for kmers, offsets in (left_kmers, right_kmers)
        )
    ):
        added.append(np.setdiff1d(left, right, assume_unique=True).view(np.int64))
        removed.append(np.setdiff1d(right, left, assume_unique=True).view(np.int64))
        jaccard = (len(left) - len(added[-1])) / (len(left) + len(removed[-1]))
        linked.append(
            jaccard >= threshold
            and meets_lcs_threshold(
                left & ~_LABEL_MASK, right & ~_LABEL_MASK, threshold
            )
        )
    return to_struct_array(
        size=np.diff(left_kmers[1]),
        added=pa.array(added),
        removed=pa.array(removed),
        linked=pa.array(linked),
    )


def _node_id() -> Column:
    return expr("xxhash64(coalesce(text, ''))").alias("node")
