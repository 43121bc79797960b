"""Read a folder of Parquet tables containing the already typed input feeds and a copy of the mart."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.files import FileSystem
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    CITIES,
    CUSTOMERS,
    EXPORT,
    INCREMENT,
    ITEMS,
    ORDERS,
    PRICES,
    RESEARCH,
    SALES,
    Feed,
    Table,
    to_ddl,
    omit_columns,
)

ORDER_EXPORT = Table(
    "input",
    "user_order_log",
    {"row_no": "bigint", **omit_columns(ORDERS.columns, "status")},
)
ORDER_INCREMENTS = Table(
    "input",
    "user_order_log_inc",
    {"row_no": "bigint", "batch_date": "date", **ORDERS.columns},
)
# These two tables hold both the export (null `batch_date`) and the increments.
ACTIVITY_LOG = Table(
    "input",
    "user_activity_log",
    {"row_no": "bigint", "batch_date": "date", **ACTIVITY.columns},
)
RESEARCH_LOG = Table(
    "input", "customer_research", {**RESEARCH.columns, "batch_date": "date"}
)
PRICE_LOG = Table("input", "price_log", PRICES.columns)
CSV_LINES = Table(
    "input",
    "csv_lines",
    {
        "line_id": "bigint",
        "run_id": "string",
        "batch_date": "date",
        "file_name": "string",
        "line_text": "string",
    },
)
STORED_MART = (CALENDAR, CITIES, CUSTOMERS, ITEMS, SALES)

_EXPORTS = {
    ORDERS.name: ORDER_EXPORT,
    ACTIVITY.name: ACTIVITY_LOG,
    RESEARCH.name: RESEARCH_LOG,
    PRICES.name: PRICE_LOG,
}
_INCREMENTS = {
    ORDERS.name: ORDER_INCREMENTS,
    ACTIVITY.name: ACTIVITY_LOG,
    RESEARCH.name: RESEARCH_LOG,
}

# An increment's load order is its batch date in days since the epoch. The export sorts before all increments.
_MIN_LOAD_ORDER = -(2**31) + 1


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at `<folder>/<name>.parquet`, using their declared schemas.

    For mart tables, `folder` may also be a warehouse root. With `may_lack_feeds`, a missing feed
    table is read as empty and is reported by `required_files` instead.
    """

    spark: SparkSession
    folder: str
    may_lack_feeds: bool = False

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows whose partition column value is in `partitions`."""
        path = f"{self.folder}/{table.name}.parquet"
        if table in STORED_MART and FileSystem(self.spark, self.folder).exists(
            table.location(self.folder)
        ):
            path = table.location(self.folder)
        df = self.spark.read.schema(to_ddl(table.columns)).parquet(path)
        return (
            df
            if partitions is None
            else df.filter(col(table.partition).isin(list(partitions)))
        )

    def rows(
        self,
        feed: Feed,
        source: str | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the feed's rows with lineage, optionally filtered to one `source` or the increments for `days`."""
        if days is not None:
            return self._increments(feed).filter(col("batch_date").isin(list(days)))
        if source is None:
            return self._export(feed).unionByName(self._increments(feed))
        return self._export(feed) if source == EXPORT else self._increments(feed)

    def required_files(
        self, source: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the selected deliveries' required tables, flagging those missing from the folder."""

        def with_required_files(
            runs: DataFrame, tables: Mapping[str, Table]
        ) -> DataFrame:
            entries = (
                f"'{feed}', '{table.name}.parquet', {not self._has(table)}"
                for feed, table in tables.items()
            )
            stack_expr = f"stack({len(tables)}, {', '.join(entries)}) AS (feed, file_name, is_missing)"
            return runs.selectExpr("delivery", "source", "batch_date", stack_expr)

        def create_dates_df(*dates: date | None) -> DataFrame:
            return create_literal_df(
                self.spark, {"batch_date": "date"}, [(day,) for day in dates]
            )

        if days is not None:
            return with_required_files(
                _as_increments(create_dates_df(*days)), _INCREMENTS
            )
        export = with_required_files(_as_export(create_dates_df(None)), _EXPORTS)
        if source == EXPORT:
            return export
        dates = reduce(
            DataFrame.union,
            (
                self._delivered(table).select("batch_date")
                for table in _INCREMENTS.values()
            ),
        )
        increments = with_required_files(_as_increments(dates.distinct()), _INCREMENTS)
        return increments if source == INCREMENT else export.union(increments)

    def _export(self, feed: Feed) -> DataFrame:
        return _as_export(self._with_all_columns(feed, _EXPORTS[feed.name]))

    def _increments(self, feed: Feed) -> DataFrame:
        return _as_increments(
            self._with_all_columns(feed, (_EXPORTS | _INCREMENTS)[feed.name])
        )

    def _with_all_columns(self, feed: Feed, table: Table) -> DataFrame:
        missing_cols = omit_columns(
            {"batch_date": "date", "row_no": "bigint", **feed.columns}, *table.columns
        )
        default_cols = (
            lit(feed.defaults.get(name)).cast(dtype).alias(name)
            for name, dtype in missing_cols.items()
        )
        return self._delivered(table).select("*", *default_cols)

    def _delivered(self, table: Table) -> DataFrame:
        is_missing = self.may_lack_feeds and not self._has(table)
        return (
            create_literal_df(self.spark, table.columns, [])
            if is_missing
            else self.read(table)
        )

    def _has(self, table: Table) -> bool:
        return FileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{table.name}.parquet"
        )


def _as_export(df: DataFrame) -> DataFrame:
    lineage = (
        f"'{EXPORT}' AS delivery",
        f"'{EXPORT}' AS source",
        f"{_MIN_LOAD_ORDER} AS load_order",
    )
    return df.filter("batch_date IS NULL").selectExpr(*lineage, "*")


def _as_increments(df: DataFrame) -> DataFrame:
    lineage = (
        "string(batch_date) AS delivery",
        f"'{INCREMENT}' AS source",
        "unix_date(batch_date) AS load_order",
    )
    return df.filter("batch_date IS NOT NULL").selectExpr(*lineage, "*")
