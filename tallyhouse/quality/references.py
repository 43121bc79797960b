"""Check facts and feeds against the stored dimensions for referential integrity and consistent names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallyhouse.plans.dimensions import DIMENSIONS, Dimension


@dataclass(frozen=True)
class ReferencingTable:
    """A table with foreign keys. `references` maps each foreign key column to its dimension's label."""

    table_name: str
    rows: DataFrame
    references: Mapping[str, str]


def find_orphan_keys(
    tables: Sequence[ReferencingTable], member_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys in `tables` that are missing from their dimensions, each with its row count.

    `member_ids` maps each dimension label to a single-column DataFrame of ids. Each table is scanned once
    for all its foreign keys, and aggregated before the join so that a hot key collapses to one row.
    """

    def unpivot_foreign_keys(table: ReferencingTable) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{label}', {column}"
            for column, label in table.references.items()
        )
        stack_expr = f"stack({len(table.references)}, {stack_args}) AS (column_name, dimension, missing_id)"
        return table.rows.selectExpr(f"'{table.table_name}' AS table_name", stack_expr)

    foreign_keys = reduce(DataFrame.union, map(unpivot_foreign_keys, tables)).filter(
        "missing_id IS NOT NULL"
    )
    dimension_keys = [
        ids.toDF("missing_id").withColumn("dimension", lit(label))
        for label, ids in member_ids.items()
    ]
    counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        count("*").alias("row_count")
    )
    orphans = counts.join(
        reduce(DataFrame.union, dimension_keys),
        ["dimension", "missing_id"],
        "left_anti",
    )
    return orphans.select("table_name", "column_name", "missing_id", "row_count")


def name_conflicts(orders: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return members with conflicting names across `orders` and the `stored` dimensions, which are keyed by label."""
    name_variants = [_name_variants(orders, DIMENSIONS, is_stored=False)]
    name_variants += [
        _name_variants(stored[dimension.label], [dimension], is_stored=True)
        for dimension in DIMENSIONS
    ]
    return (
        reduce(DataFrame.union, name_variants)
        .filter("member_id IS NOT NULL")
        .groupBy("dimension", "member_id", "name", "second_name")
        .agg(expr("bool_or(is_stored) AS is_stored"), expr("count(*) AS mentions"))
        .groupBy("dimension", "member_id")
        .agg(
            expr("count(*) AS spellings"),
            expr("bool_or(is_stored) AS is_stored"),
            expr("sum(IF(is_stored, 0, mentions)) AS differing_rows"),
        )
        .filter("spellings > 1")
    )


def _name_variants(
    df: DataFrame, dimensions: Sequence[Dimension], is_stored: bool
) -> DataFrame:
    stack_args = ", ".join(
        f"'{dimension.label}', {dimension.id_column}, {', '.join([*dimension.names, 'string(NULL)'][:2])}"
        for dimension in dimensions
    )
    stack_expr = f"stack({len(dimensions)}, {stack_args}) AS (dimension, member_id, name, second_name)"
    return df.selectExpr(stack_expr, f"{is_stored} AS is_stored")
