"""Detect possible duplicate keys with a Bloom filter, without shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

# Maximum number of rows in the Bloom filter, which bounds its broadcast size. Each row is a 64-bit word.
SIEVE_WORDS = 1 << 20

_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 38, 44)
)


def build_duplicate_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicated values of `keys`, including null. Only hashes are shuffled."""
    duplicate_hashes = (
        rows.groupBy(xxhash64(*keys).alias("_hash")).count().filter("count > 1")
    )
    return duplicate_hashes.groupBy(pmod("_hash", SIEVE_WORDS).alias("_word")).agg(
        expr(f"bit_or({_BITS}) AS _bits")
    )


def flag_possible_duplicates(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `keys` match a filter from `build_duplicate_filter`.

    There are no false negatives, but false positives grow as the filter fills, so flagged rows need an exact comparison.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys)).withColumn(
        "_word", pmod("_hash", SIEVE_WORDS)
    )
    might_contain = expr(f"(_bits & ({_BITS})) <=> ({_BITS})")
    return hashed.join(broadcast(bloom_filter), "_word", "left").select(
        *rows.columns, might_contain.alias(flag_col)
    )
