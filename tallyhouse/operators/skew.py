"""Hot key detection, and skew-aware joins and window aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.session import estimated_bytes, is_small, shuffle_partitions

# A key is hot when it would fill a quarter of a shuffle partition, subject to these limits.
MAX_HOT_KEYS = 4_000
MIN_HOT_ROWS = 1_000
# Repetitive rows compress well, so only very small inputs can skip hot key detection.
HARMLESS_BYTES = 4 << 20
# An exact row count needs no such margin: one task can handle this many rows, even if all share a key.
HARMLESS_ROWS = 500_000
# With far fewer rows, task time is dominated by startup, code generation and opening files.
ROWS_PER_TASK = 125_000

# Per-task sketches are first merged into this many groups, so that no single task reads them all.
MERGE_GROUPS = 256


def frequent_values(rows: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Estimate the `count` most frequent values in each of `columns`, which must have the same type.

    Returns `column_name`, `value`, `estimated_rows` and `all_rows`, the column's exact non-null
    count. Only fixed-size sketches are shuffled, and the error of each estimate is less than
    1/(3 * count) of the rows.
    """
    sketch_size = 10 * count
    values = rows.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    sketches = values.groupBy(
        "column_name", (spark_partition_id() % MERGE_GROUPS).alias("_group")
    ).agg(
        F.count("*").alias("all_rows"),
        expr(f"approx_top_k_accumulate(value, {sketch_size}) AS sketch"),
    )
    merged = sketches.groupBy("column_name").agg(
        F.sum("all_rows").alias("all_rows"),
        expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
    )
    return merged.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {count})) AS (value, estimated_rows)",
        "all_rows",
    )


def is_small_row_count(row_count: int | None) -> bool:
    """Return whether `row_count` rows safely fit in one task. An unknown count (None) is not small."""
    return row_count is not None and row_count <= HARMLESS_ROWS


def coalesce_if_small(rows: DataFrame, row_count: int | None) -> DataFrame:
    """Coalesce `rows` if `row_count` is small, avoiding tiny tasks both here and when reading the output files."""
    return (
        rows.coalesce(row_count // ROWS_PER_TASK + 1)
        if is_small_row_count(row_count)
        else rows
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot values of `keys`, including null, or None if there are none.

    Scans the key columns once, unless `rows` is small enough for a single task.
    """
    if is_small(rows) and estimated_bytes(rows) <= HARMLESS_BYTES:
        return None
    max_keys = min(4 * shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
    frequent_keys = frequent_values(
        rows.select(xxhash64(*keys).alias("key")), ["key"], max_keys
    )
    hot_keys = frequent_keys.filter(
        f"estimated_rows >= greatest(all_rows / {max_keys}, {MIN_HOT_ROWS})"
    ).collect()
    return xxhash64(*keys).isin([row.value for row in hot_keys]) if hot_keys else None


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup`, which should have few rows per key.

    The lookup is broadcast if it is within the session's broadcast threshold. Otherwise, rows with
    hot keys are salted by a row hash and their lookup rows are replicated per salt, while other keys
    are joined as usual. If given, `keys_like` is used for hot key detection; it should have the same
    hot keys as `rows` and be cheaper to compute. Join keys must have the same types on both sides.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    is_hot = detect_hot_keys(rows if keys_like is None else keys_like, keys)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    salt_count = when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), salt_count).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    keys_like: DataFrame | None = None,
    row_count: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level `aggregates` to every row, like a window partitioned by `keys`.

    Ordinary keys use that window. Rows with hot keys are not shuffled and get their aggregates from
    a broadcast of at most `MAX_HOT_KEYS` rows. See `spread_join` for `keys_like`.
    Hot key detection is skipped if `row_count` is known and small.
    """
    window_exprs = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    is_hot = (
        None
        if is_small_row_count(row_count)
        else detect_hot_keys(rows if keys_like is None else keys_like, keys)
    )
    if is_hot is None:
        return rows.withColumns(window_exprs)
    hot_rows = rows.filter(is_hot).withColumn("_group", struct(*keys))
    hot_aggregates = hot_rows.groupBy("_group").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    joined = hot_rows.join(broadcast(hot_aggregates), "_group").drop("_group")
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(joined)
