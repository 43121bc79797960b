"""Create warehouse schemas and tables in the Spark catalog, and register tables written by other tools."""

from __future__ import annotations

import logging
import threading
from dataclasses import replace
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyhouse.errors import UnusableTable
from tallyhouse.files import FileSystem, glob_literal
from tallyhouse.functions.literals import quoted
from tallyhouse.schemas import Table, to_ddl, omit_columns

log = logging.getLogger(__name__)


class Catalog:
    """Manages the tables under `root`, with one schema per layer. Schema names start with `prefix`.

    Existing tables keep their layout, including their partitioning (if any) and extra columns.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._files = FileSystem(spark, root)
        self._tables_by_layer: dict[str, set[str]] = {}
        self._layouts: dict[str, Table] = {}
        self._lock = threading.Lock()

    def name(self, table: Table) -> str:
        return f"{self._prefix}{table}"

    def ensure(self, table: Table) -> Table:
        """Ensure the table exists with all required columns, and return its stored layout."""
        with self._lock:
            if str(table) not in self._layouts:
                is_registered = table.name in self._known_tables(table.layer)
                layout = self._layouts[str(table)] = (
                    self._migrate(table) if is_registered else self._create(table)
                )
                if layout.partition != table.partition:
                    log.warning(
                        "%s is not split by %s, so each change to it rewrites more",
                        table,
                        table.partition,
                    )
            return self._layouts[str(table)]

    def stored_partition(self, table: Table) -> str | None:
        """Return the stored table's partition column without creating or modifying anything."""
        if str(table) in self._layouts:
            return self._layouts[str(table)].partition
        entry = self._files.any_entry(table.location(self._root))
        return table.partition if entry is None else _partition_column(entry)

    def _known_tables(self, layer: str) -> set[str]:
        if layer not in self._tables_by_layer:
            schema = f"{self._prefix}{layer}"
            if self._spark.catalog.databaseExists(schema):
                table_rows = self._spark.sql(f"SHOW TABLES IN {schema}").collect()
            else:
                self._spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quoted(f'{self._root}/{layer}')}"
                )
                table_rows = []
            self._tables_by_layer[layer] = {
                row.tableName for row in table_rows if not row.isTemporary
            }
        return self._tables_by_layer[layer]

    def _create(self, table: Table) -> Table:
        """Register a new table, including any existing data files at its location."""
        location = table.location(self._root)
        partition = self.stored_partition(table)
        entry = self._files.any_entry(location)
        sample_file = self._files.any_entry(entry) if entry and partition else entry
        if sample_file and _partition_column(sample_file):
            raise UnusableTable(f"{table} is split by more than one column")
        inferred_columns = (
            dict(self._spark.read.parquet(glob_literal(sample_file)).dtypes)
            if sample_file
            else {}
        )
        columns = {**table.columns, **inferred_columns}
        if partition:
            columns = {
                **omit_columns(columns, partition),
                partition: columns.get(partition, "string"),
            }
        self._files.make_folder(location)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({to_ddl(columns)}) USING parquet "
            + (f"PARTITIONED BY (`{partition}`) " if partition else "")
            + f"LOCATION {quoted(location)}"
        )
        if entry and partition:
            self._spark.catalog.recoverPartitions(self.name(table))
        return replace(table, columns=columns, partition=partition)

    def _migrate(self, table: Table) -> Table:
        """Validate a registered table and add missing columns. Files are not rewritten, so new columns read as null."""
        name = self.name(table)
        describe_rows = self._spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        labels = [row[0] for row in describe_rows]
        metadata = {label: value for label, value, _ in describe_rows}
        location = unquote(metadata.get("Location", "no folder"))
        if self._files.qualified(location) != table.location(self._root):
            raise UnusableTable(
                f"{name} is stored at {location}; choose another prefix for this warehouse"
            )
        partition_columns = (
            [*takewhile(bool, labels[labels.index("# col_name") + 1 :])]
            if "# col_name" in labels
            else [None]
        )
        if (
            metadata.get("Provider", "").lower() != "parquet"
            or "Num Buckets" in metadata
            or len(partition_columns) > 1
        ):
            raise UnusableTable(
                f"{name} must be plain Parquet, without buckets and split by one column at most"
            )
        table_df = self._spark.table(name)
        if missing_columns := omit_columns(table.columns, *table_df.columns):
            log.info("adding %s to %s", ", ".join(missing_columns), table)
            self._spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )
            table_df = self._spark.table(name)
        return replace(
            table, columns=dict(table_df.dtypes), partition=partition_columns[0]
        )


def _partition_column(path: str) -> str | None:
    column, is_partition, _ = path.rpartition("/")[2].partition("=")
    return column if is_partition else None
