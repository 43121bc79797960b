"""Corpus-wide near-duplicate line removal, using only built-in Spark functions.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character shingles,
candidates that share an LSH band are verified by exact Jaccard similarity, and only the first line
of each connected component is kept. Lines and shingles are identified by their 64-bit hashes.

As in one-permutation hashing, the shingles are split into parts by hash and each part contributes
only to its own bands, which divides the cost of a signature by the number of parts.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    encode,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import slice_code_points, code_points, let
from tallyhouse.llm.linking import (
    compare_sets,
    pivot_groups,
    similar_components,
    prune_unused_content,
)
from tallyhouse.operators.skew import over_groups, spread_join
from tallyhouse.scratch import materialize, materialize_result
from tallyhouse.session import default_settings

_DOCUMENT_KEY = ("doc_id", "digest")
_HASH_RANGE = 1 << 32
_UTF16_ENCODING = "UTF-16BE"

# Size Spark's fast aggregation hash map to fit all lines of a task, and skip dictionary encoding of random hashes.
_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "parquet.enable.dictionary": "false",
}
# A 31-bit by 32-bit product cannot overflow a long, and ANSI overflow checks slow down signature computation.
_UNCHECKED_ARITHMETIC = {"spark.sql.ansi.enabled": "false"}


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters. The defaults give 99.8% candidate recall at a similarity of 0.8, and more above it."""

    shingle: int = 8
    parts: int = 4
    bands_per_part: int = 3
    hashes_per_band: int = 4

    def starts(self, encoded: Column, char_width: Column) -> Column:
        """Return the 1-based byte offset of each shingle. A line shorter than a shingle yields a single offset."""
        return sequence(
            lit(1),
            greatest(length(encoded) - char_width * self.shingle + 1, lit(1)),
            char_width,
        )

    def narrow_shingle(self, encoded: Column, start: Column) -> Column:
        """Hash one shingle of a line whose characters all fit in two bytes."""
        return xxhash64(substring(encoded, start, 2 * self.shingle))

    def wide_shingle(self, encoded: Column, start: Column) -> Column:
        """Compute the same hash as `narrow_shingle` from `code_points`. Slower, but works for any line."""
        start_index = shiftright(start, 2)
        return xxhash64(
            encode(
                slice_code_points(encoded, start_index, start_index + self.shingle),
                _UTF16_ENCODING,
            )
        )

    def shingles(self, line: Column) -> Column:
        """Return the hashes of all shingles of `line`, in order."""

        def hash_shingles(
            encoded: Column,
            char_width: int,
            hash_fn: Callable[[Column, Column], Column],
        ) -> Column:
            return transform(
                self.starts(encoded, lit(char_width)),
                lambda start: hash_fn(encoded, start),
            )

        wide_hashes = let(
            code_points(line),
            lambda encoded: hash_shingles(encoded, 4, self.wide_shingle),
        )
        return let(
            encode(line, _UTF16_ENCODING),
            lambda utf16: when(
                _is_bmp_only(line, utf16), hash_shingles(utf16, 2, self.narrow_shingle)
            ).otherwise(wide_hashes),
        )


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, and add the counts `n_lines` and `n_removed`.

    Existing columns with those two names are replaced and all others are kept. Text is split on line feeds,
    and lines are trimmed for comparison. Blank lines are neither counted nor removed, so null and empty
    texts are unchanged. The first occurrence is kept, ordered by `doc_id` (nulls last) and then by line
    position. Rows with the same id and text count as one document and all get the same result.
    """
    # Compute the key in a separate select, or the text would be rehashed for every exploded line.
    keyed_df = documents.select(*_document_key_columns(), "text")
    lines = keyed_df.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("place", "content")
    )
    lines = lines.withColumn("content", _trim_whitespace(col("content")))
    lines = lines.withColumn("node", xxhash64("content")).filter("content != ''")
    with default_settings(documents.sparkSession, _SETTINGS):
        removals = materialize_result(
            documents.sparkSession,
            partial(_find_duplicate_lines, lines, threshold, banding),
        )
    return _remove_lines(documents, removals)


def _find_duplicate_lines(
    lines: DataFrame, threshold: float, banding: LshConfig
) -> DataFrame:
    """Return one row per `document` that has lines to drop, with their positions in `removed`."""
    distinct_lines = lines.select("node", "content").dropDuplicates(["node"])
    groups = materialize_result(
        lines.sparkSession, lambda: pivot_groups(_lsh_buckets(distinct_lines, banding))
    )
    # A second pass records the position of every line and keeps the text of those that need comparing.
    occurrences = materialize(prune_unused_content(lines, groups))
    near_duplicates = similar_components(
        groups, occurrences, partial(compare_sets, elements=banding.shingles), threshold
    )

    exact_duplicates = (
        occurrences.groupBy("node")
        .count()
        .filter("count > 1")
        .selectExpr("node", "node AS parent")
    )
    edges = near_duplicates.union(near_duplicates.select("parent", "parent")).union(
        exact_duplicates
    )
    components = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("component"))
    )
    component_lines = materialize(
        spread_join(occurrences.drop("content"), components, ["node"], "inner")
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *_DOCUMENT_KEY, "place")
    duplicates = over_groups(
        component_lines, ["component"], first=F.min(sort_key)
    ).filter(col("first") != sort_key)
    removals = duplicates.groupBy(*_DOCUMENT_KEY).agg(
        collect_set("place").alias("removed")
    )
    return removals.select(struct(*_DOCUMENT_KEY).alias("document"), "removed")


def _lsh_buckets(lines: DataFrame, banding: LshConfig) -> DataFrame:
    """Return one (`node`, `bucket`) row per band of each line's MinHash signature."""
    line, utf16, is_narrow, encoded, start = map(
        col, ("content", "units", "is_narrow", "points", "start")
    )
    encoded_df = lines.withColumn("units", encode(line, _UTF16_ENCODING)).withColumn(
        "is_narrow", _is_bmp_only(line, utf16)
    )
    char_width = when(is_narrow, 2).otherwise(4)
    encoded_df = encoded_df.withColumn(
        "points", when(is_narrow, utf16).otherwise(code_points(line))
    )
    offsets = encoded_df.select(
        "node",
        is_narrow,
        encoded,
        explode(banding.starts(encoded, char_width)).alias("start"),
    )
    shingle_hash = when(is_narrow, banding.narrow_shingle(encoded, start)).otherwise(
        banding.wide_shingle(encoded, start)
    )
    shingles = offsets.select("node", shingle_hash.alias("shingle")).selectExpr(
        "node",
        f"int((shingle & 65535) % {banding.parts}) AS part",
        "shiftrightunsigned(shingle, 33) AS value",
    )
    # Multiplying by an odd number permutes the 32-bit integers.
    rng = random.Random(0)
    num_hashes = banding.bands_per_part * banding.hashes_per_band
    hash_exprs = [
        f"(value * {rng.getrandbits(32) | 1}L & {_HASH_RANGE - 1})"
        for _ in range(num_hashes)
    ]
    band_exprs = {
        f"band_{band_index}": f"xxhash64(part, {band_index}, {', '.join(f'min({expr})' for expr in band)})"
        for band_index, band in enumerate(batched(hash_exprs, banding.hashes_per_band))
    }
    with default_settings(lines.sparkSession, _UNCHECKED_ARITHMETIC):
        band_aggs = (F.expr(f"{expr} AS {name}") for name, expr in band_exprs.items())
        signatures = shingles.groupBy("node", "part").agg(*band_aggs)
    return (
        materialize(signatures.drop("part"))
        .unpivot("node", list(band_exprs), "band", "bucket")
        .drop("band")
    )


def _remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    # A struct join key makes the join null-safe on `doc_id`.
    keyed_df = documents.select(
        struct(*_document_key_columns()).alias("document"), struct("*").alias("row")
    )
    joined_df = keyed_df.join(removals.hint("shuffle_hash"), "document", "left")
    joined_df = joined_df.withColumn("lines", split("row.text", "\n"))
    updated_columns = {
        "text": when(isnull("removed"), col("row.text")).otherwise(
            rebuild_text(col("lines"))
        ),
        "n_lines": coalesce(array_size(F.filter("lines", _has_content)), lit(0)),
        "n_removed": coalesce(array_size("removed"), lit(0)),
    }
    columns = {name: col("row")[name] for name in documents.columns} | updated_columns
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("digest")]


def _trim_whitespace(line: Column) -> Column:
    """Trim whitespace from `line`. Check its ends first, as trimming non-space characters is slow and rarely needed."""
    boundary_bytes = (
        F.ascii(substring(line.cast("binary"), position, 1).cast("string"))
        for position in (1, -1)
    )
    return when(
        least(*boundary_bytes) <= ord(" "), btrim(line, lit(string.whitespace))
    ).otherwise(line)


def _is_bmp_only(line: Column, utf16: Column) -> Column:
    return length(utf16) == 2 * length(line)


def _has_content(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | (_trim_whitespace(line) != "")
