"""Upserts by key and surrogate key generation for inserted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.scratch import materialize_with


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Merge `incoming` into `existing`, updating rows with matching keys and inserting the rest.

    Incoming values, including nulls, overwrite existing ones, except in the columns listed in
    `keep`. Keys must be unique on each side.
    """
    combined = existing.selectExpr("*", "0 AS _version").union(
        incoming.selectExpr(*existing.columns, "1")
    )
    value_cols = [name for name in existing.columns if name not in keys]
    merge_exprs = (
        expr(f"{'min_by' if name in keep else 'max_by'}({name}, _version) AS {name}")
        for name in value_cols
    )
    return combined.groupBy(*keys).agg(*merge_exprs).selectExpr(*existing.columns)


def with_new_ids(df: DataFrame, after: int) -> tuple[DataFrame, int]:
    """Add a unique `id` greater than `after`, and return the result with an inclusive upper bound on the ids.

    Rows are numbered within each partition and materialized so the numbers survive recomputation.
    Interleaving the partitions' row numbers then gives compact ids without a shuffle.
    """
    numbered = df.selectExpr(
        "*",
        "spark_partition_id() AS _task",
        "monotonically_increasing_id() % shiftleft(1L, 33) AS _turn",
    )
    numbered, metrics = materialize_with(
        numbered, tasks="max(_task) + 1", turns="max(_turn) + 1"
    )
    num_tasks = metrics["tasks"] or 0
    max_rows = metrics["turns"] or 0
    return (
        numbered.selectExpr(
            *df.columns, f"_turn * {num_tasks} + _task + {after + 1}L AS id"
        ),
        after + num_tasks * max_rows,
    )
