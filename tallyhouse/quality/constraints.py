"""Primary and foreign key constraints, which Parquet tables do not enforce.

Each check returns a DataFrame of violations with the columns `rule` and `value`, so that any number
of rules can be checked in one Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.picking import prefilter_ids
from tallyhouse.schemas import CALENDAR, CUSTOMERS, ITEMS, RETENTION, SALES, Table

# Cities are excluded: a sale may reference a city that is missing from the dimension.
REFERENCED_BY_SALES = (CALENDAR, CUSTOMERS, ITEMS)

ReadTable = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class ViolationSummary:
    """A violated rule, with the number of violating values and an example."""

    rule: str
    violations: int
    example: str

    def __str__(self) -> str:
        return f"{self.rule}: {self.violations}, such as {self.example}"


def find_key_violations(
    df: DataFrame, keys: Sequence[str], table_name: str
) -> DataFrame:
    """Return the values of `keys` that contain a null or are duplicated."""
    counts = df.groupBy(*keys).count()
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return counts.filter(f"count > 1 OR {has_null}").selectExpr(
        f"IF({has_null}, 'null', 'repeated') || ' key ({', '.join(keys)}) in {table_name}' AS rule",
        f"string(struct({', '.join(keys)})) AS value",
    )


def find_foreign_key_violations(
    df: DataFrame, dimensions: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    """Return the non-null ids in `df` that are missing from `dimensions`, a mapping keyed by id column.

    Foreign keys and dimension ids are matched in a single aggregation, which collapses hot keys before the shuffle.
    """
    foreign_keys = df.selectExpr(
        f"posexplode(array({', '.join(dimensions)})) AS (place, id)",
        "false AS is_known",
    )
    dimension_keys = (
        prefilter_ids(dimension, column, df).selectExpr(str(position), column, "true")
        for position, (column, dimension) in enumerate(dimensions.items())
    )
    ids = (
        reduce(DataFrame.union, dimension_keys, foreign_keys)
        .groupBy("place", "id")
        .agg(expr("bool_or(is_known) AS is_known"))
    )
    rules = ", ".join(f"'unknown {column} in {table_name}'" for column in dimensions)
    orphans = ids.filter("id IS NOT NULL AND NOT is_known")
    return orphans.selectExpr(f"array({rules})[place] AS rule", "string(id) AS value")


def find_sales_foreign_key_violations(
    sales: DataFrame, read_table: ReadTable
) -> DataFrame:
    """Return the foreign key violations in `sales`, loading the dimensions with `read_table`."""
    return find_foreign_key_violations(
        sales,
        {table.key[0]: read_table(table) for table in REFERENCED_BY_SALES},
        SALES.name,
    )


def find_mart_violations(read_table: ReadTable) -> list[DataFrame]:
    """Return the mart's primary, unique and foreign key violations, loading its tables with `read_table`."""
    sales = read_table(SALES)
    return [
        *(
            find_key_violations(read_table(table), table.key, table.name)
            for table in (*REFERENCED_BY_SALES, RETENTION)
        ),
        find_key_violations(sales, ["id"], SALES.name),
        find_key_violations(sales, SALES.key, SALES.name),
        find_sales_foreign_key_violations(sales, read_table),
        find_foreign_key_violations(
            read_table(RETENTION), {"item_id": read_table(ITEMS)}, RETENTION.name
        ),
    ]


def summarize_violations(*violations: DataFrame) -> list[ViolationSummary]:
    by_rule = (
        reduce(DataFrame.union, violations)
        .groupBy("rule")
        .agg(expr("count(*)"), expr("min(value)"))
    )
    return [ViolationSummary(*row) for row in sorted(by_rule.collect())]


def enforce_constraints(*violations: DataFrame) -> None:
    """Raise `ConstraintViolation`, listing every violated rule, unless all `violations` are empty."""
    if summaries := summarize_violations(*violations):
        raise ConstraintViolation("; ".join(map(str, summaries)))
