"""Schemas for the four source feeds and the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

MONEY = "decimal(10,2)"
TOTAL = "decimal(38,2)"

EXPORT = "export"
INCREMENT = "increment"
STREAM = "stream"

SHIPPED = "shipped"
REFUNDED = "refunded"


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def omit_columns(columns: Columns, *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in columns.items() if name not in names}


@dataclass(frozen=True)
class Table:
    """A Parquet table in the warehouse. `key` is validated by the jobs, not by Spark."""

    layer: str
    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def location(self, root: str) -> str:
        return f"{root}/{self.layer}/{self.name}"


# Lineage columns for staged rows. `delivery` identifies the originating export, increment or
# micro-batch, and `source` is the delivery type. For feeds with row numbers, (`load_order`,
# `row_no`) is unique across the deliveries of one load and orders rows from earliest to latest.
LINEAGE = {
    "delivery": "string",
    "source": "string",
    "batch_date": "date",
    "load_order": "int",
    "row_no": "bigint",
}
ARRIVAL_ORDER = ("load_order", "row_no")

# Partition column for tables that store rows per delivery. Computed by `with_lot_partition`.
LOT_PARTITION = {"lot": "string"}

# The raw CSV line and its file name, retained so that unparseable lines can still be quarantined.
RAW_LINE = {"file_name": "string", "line_text": "string"}


@dataclass(frozen=True)
class Feed:
    """A source feed's schema, CSV layout and staging validation rules.

    `defaults` apply only to columns missing from a file; they never replace null values.
    """

    name: str
    columns: Columns
    has_header: bool = True
    has_index: bool = False
    in_increments: bool = True
    id_column: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def export_file(self) -> str:
        return f"{self.name}.csv"

    @property
    def increment_file(self) -> str:
        return f"{self.name}_inc.csv"

    @property
    def files(self) -> list[str]:
        """The input file names for this feed."""
        return (
            [self.export_file, self.increment_file]
            if self.in_increments
            else [self.export_file]
        )

    @property
    def staging(self) -> Table:
        return Table(
            "staging",
            self.name,
            {**LINEAGE, **self.columns, **LOT_PARTITION},
            partition="lot",
        )

    @property
    def quarantine(self) -> Table:
        columns = {
            **LINEAGE,
            **self.columns,
            **RAW_LINE,
            "reason": "string",
            **LOT_PARTITION,
        }
        return Table("quarantine", self.name, columns, partition="lot")

    @property
    def row_counts(self) -> Table:
        """The table of row counts per delivery and quarantine `reason`. A null `reason` denotes staged rows."""
        columns = {
            **omit_columns(LINEAGE, *ARRIVAL_ORDER),
            "reason": "string",
            "rows": "bigint",
            **LOT_PARTITION,
        }
        return Table("ops", f"{self.name}_row_counts", columns, partition="lot")


ORDERS = Feed(
    "user_order_log",
    {
        "uniq_id": "string",
        "date_time": "timestamp_ntz",
        "city_id": "bigint",
        "city_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "item_id": "bigint",
        "item_name": "string",
        "quantity": "bigint",
        "payment_amount": MONEY,
        "status": "string",
    },
    has_index=True,
    id_column="uniq_id",
    required=("uniq_id", "date_time", "city_id", "customer_id", "item_id"),
    max_lengths={
        "uniq_id": 32,
        "city_name": 100,
        "first_name": 100,
        "last_name": 100,
        "item_name": 100,
        "status": 15,
    },
    defaults={"status": SHIPPED},
)
ACTIVITY = Feed(
    "user_activity_log",
    {
        "uniq_id": "string",
        "action_id": "bigint",
        "customer_id": "bigint",
        "date_time": "timestamp_ntz",
        "quantity": "bigint",
    },
    has_index=True,
    id_column="uniq_id",
    max_lengths={"uniq_id": 100},
)
RESEARCH = Feed(
    "customer_research",
    {
        "date_id": "timestamp_ntz",
        "category_id": "bigint",
        "geo_id": "bigint",
        "sales_qty": "int",
        "sales_amt": "decimal(14,2)",
    },
)
PRICES = Feed(
    "price_log",
    {"name": "string", "price": "int"},
    has_header=False,
    in_increments=False,
    max_lengths={"name": 100},
)
FEEDS = (ORDERS, ACTIVITY, RESEARCH, PRICES)

CALENDAR = Table(
    "mart",
    "d_calendar",
    {
        "date_id": "bigint",
        "date_actual": "date",
        "week_of_year": "int",
        "first_day_of_week": "date",
        "last_day_of_week": "date",
        "year_actual": "int",
    },
    key=("date_id",),
)
# A city may be stored under several spellings, so this dimension has no unique key.
CITIES = Table("mart", "d_city", {"city_id": "bigint", "city_name": "string"})
CUSTOMERS = Table(
    "mart",
    "d_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
    },
    key=("customer_id",),
)
ITEMS = Table(
    "mart", "d_item", {"item_id": "bigint", "item_name": "string"}, key=("item_id",)
)

SALE_KEY = ("date_id", "item_id", "customer_id", "city_id")
SALE_MEASURES = ("quantity", "payment_amount")
SALES = Table(
    "mart",
    "f_sales",
    {
        "id": "bigint",
        **dict.fromkeys(SALE_KEY, "bigint"),
        "quantity": "bigint",
        "payment_amount": MONEY,
    },
    key=SALE_KEY,
    partition="date_id",
)
RETENTION = Table(
    "mart",
    "f_customer_retention",
    {
        "period_name": "string",
        "period_id": "bigint",
        "item_id": "bigint",
        "new_customers_count": "int",
        "returning_customers_count": "int",
        "refunded_customer_count": "int",
        "new_customers_revenue": "bigint",
        "returning_customers_revenue": "bigint",
        "customers_refunded": "int",
    },
    key=("period_name", "period_id", "item_id"),
    partition="period_name",
)

# Staged orders that produced no sales fact row. `delivery` and `row_no` identify their source rows.
SKIPPED_SALES = Table(
    "quarantine",
    "f_sales",
    {
        **LINEAGE,
        "sale_day": "date",
        **omit_columns(SALES.columns, "id"),
        "reason": "string",
        **LOT_PARTITION,
    },
    partition="lot",
)

# Incremental order history, retained after staging is replaced to detect orders that arrived on a different day.
INCREMENT_ORDERS = Table(
    "ops",
    "increment_orders",
    {
        **LINEAGE,
        **omit_columns(
            ORDERS.columns, "city_name", "first_name", "last_name", "item_name"
        ),
        **LOT_PARTITION,
    },
    partition="lot",
)
# Manifest of the files required in each delivery.
DELIVERY_FILES = Table(
    "ops",
    "delivery_files",
    {
        **omit_columns(LINEAGE, *ARRIVAL_ORDER),
        "feed": "string",
        "file_name": "string",
        "is_missing": "boolean",
        **LOT_PARTITION,
    },
    partition="lot",
)

# High-water mark of assigned sale IDs, so new IDs can be allocated without scanning the fact table.
SALE_ID_WATERMARK = Table("ops", "sale_id_mark", {"last_id": "bigint"})
LOAD_LOG = Table(
    "ops",
    "load_log",
    {
        "business_date": "date",
        "outcome": "string",
        "error": "string",
        "detail": "string",
        "logged_at": "timestamp",
    },
)

CORE_TABLES = (
    *(feed.staging for feed in FEEDS),
    CALENDAR,
    CITIES,
    CUSTOMERS,
    ITEMS,
    SALES,
    RETENTION,
)
