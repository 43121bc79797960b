"""An SCD Type 2 customer dimension that tracks the changes the insert-only dimension ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators.ordered import (
    next_value,
    previous_non_null,
    scan,
    preceding_sum,
)
from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.schemas import Table

CUSTOMER_VERSIONS = Table(
    "mart",
    "d_customer_history",
    {
        "customer_id": "bigint",
        "version": "int",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=("customer_id", "version"),
)


def build_customer_versions(orders: DataFrame) -> DataFrame:
    """Build one version per consecutive run of a customer's deduplicated `orders` with the same name and city.

    Timestamp ties go to the last order delivered. Each version is valid until the next one
    starts, and reverting to earlier attribute values creates a new version.
    """
    observations = orders.dropna(subset=["customer_id", "date_time"]).selectExpr(
        "customer_id",
        "date_time AS valid_from",
        "load_order",
        "row_no",
        "(first_name, last_name, city_id) AS details",
    )
    deduped = first_row_per_group(
        observations,
        ["customer_id", "valid_from"],
        [desc("load_order"), desc("row_no")],
    )
    with_previous = scan(
        deduped.drop("load_order", "row_no"),
        ["customer_id"],
        ["valid_from"],
        previous=previous_non_null(col("details")),
    )
    versions = scan(
        with_previous.filter("NOT details <=> previous").drop("previous"),
        ["customer_id"],
        ["valid_from"],
        earlier=preceding_sum(lit(1)),
        valid_to=next_value(col("valid_from")),
    )
    return versions.selectExpr(
        "customer_id",
        "int(earlier + 1) AS version",
        "details.*",
        "valid_from",
        "valid_to",
    )
