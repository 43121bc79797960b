"""Derive new city, customer and item dimension members from orders.

Dimensions are insert-only (SCD Type 0): the first delivery containing an id sets its attributes permanently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.picking import prefilter_ids
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    CITIES,
    CUSTOMERS,
    ITEMS,
    LINEAGE,
    LOT_PARTITION,
    Table,
    omit_columns,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the order columns that supply its members' ids and names."""

    label: str
    table: Table
    id_column: str
    names: tuple[str, ...]

    @property
    def arrivals(self) -> Table:
        """The table of inserted members and their source row lineage. `is_disputed` flags name conflicts within a load."""
        columns = {
            **self.table.columns,
            "is_disputed": "boolean",
            **LINEAGE,
            **LOT_PARTITION,
        }
        return Table("ops", f"{self.table.name}_arrivals", columns, partition="lot")


CITY = Dimension("city", CITIES, "city_id", ("city_name",))
CUSTOMER = Dimension("customer", CUSTOMERS, "customer_id", ("first_name", "last_name"))
ITEM = Dimension("item", ITEMS, "item_id", ("item_name",))
DIMENSIONS = (CITY, CUSTOMER, ITEM)


def new_members(
    orders: DataFrame, dimension: Dimension, known_ids: DataFrame
) -> DataFrame:
    """Return `dimension.arrivals` rows for the ids in staged `orders` that are not in `known_ids`.

    A dimension with a key keeps the first name variant from the first delivery; one without keeps all
    variants from that delivery. A customer's city is the maximum among the rows with the chosen variant.
    """
    id_col = dimension.id_column
    other_cols = omit_columns(dimension.table.columns, id_col, *dimension.names)
    name_variants = orders.groupBy(
        id_col, "delivery", "source", "load_order", *dimension.names
    ).agg(
        expr("min(row_no) AS row_no"),
        *(expr(f"max({name}) AS {name}") for name in ("batch_date", *other_cols)),
    )
    name_variants = name_variants.join(
        prefilter_ids(known_ids, id_col, orders), id_col, "left_anti"
    )
    sort_fields = ", ".join(
        [
            *ARRIVAL_ORDER,
            *omit_columns(LINEAGE, *ARRIVAL_ORDER),
            *dimension.names,
            *other_cols,
        ]
    )
    name_struct = f"struct({', '.join(dimension.names)})"
    first_seen = name_variants.groupBy(id_col).agg(
        expr(f"min(struct({sort_fields})) AS earliest"),
        expr(f"min({name_struct}) != max({name_struct}) AS is_disputed"),
    )
    if dimension.table.key:
        return first_seen.selectExpr(id_col, "is_disputed", "earliest.*")
    first_deliveries = first_seen.selectExpr(
        id_col, "is_disputed", "earliest.delivery", "earliest.source"
    )
    return first_deliveries.join(name_variants, [id_col, "delivery", "source"])
