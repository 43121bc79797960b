"""The warehouse: Parquet tables under one root folder, registered in Spark's catalog.

All recovery state is stored under the root folder, so a new session with an empty catalog
can resume where the previous one stopped. Each table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, when

from tallyhouse.catalog import Catalog
from tallyhouse.files import FileSystem, glob_literal
from tallyhouse.functions.literals import is_in_literals, quoted
from tallyhouse.operators.upsert import upsert
from tallyhouse.schemas import CORE_TABLES, Table, to_ddl, omit_columns
from tallyhouse.scratch import materialize, scratch_folder, scratch_scope
from tallyhouse.session import default_settings, estimated_bytes

log = logging.getLogger(__name__)

SMALL_WRITE_BYTES = 16 << 20

# A backup contains `rows` and, unless it covers the whole table, a `partitions` manifest. The `change=<name>`
# marker is written once both are complete, and this marker once no further recovery is needed.
COMMIT_MARKER = "_SETTLED"

Update = Callable[[DataFrame], DataFrame]


class Warehouse:
    """Reads and writes the tables under `root`.

    Each layer (staging, quarantine, mart, reports, models, ops) is a catalog schema whose name
    starts with `prefix`. The default prefix is derived from the root to avoid name collisions
    between warehouses; pass `prefix=""` for plain names such as `mart.f_sales`.

    Writes match columns by name and fill missing columns with nulls.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        if prefix is None:
            prefix = f"w{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"
        self.catalog = Catalog(spark, self.root, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, deleted when the application exits."""
        warehouse = cls(spark, scratch_folder(spark, "warehouse"))
        log.info("writing to the new warehouse %s", warehouse.root)
        warehouse._files.make_folder(warehouse.root)
        warehouse._files.remove_on_exit(warehouse.root)
        return warehouse

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse under `root`, or create a `scratch` warehouse if `root` is None."""
        return cls.scratch(spark) if root is None else cls(spark, root)

    def set_up(self) -> Warehouse:
        """Create missing staging and mart tables, add missing columns and roll back interrupted rewrites."""
        for table in CORE_TABLES:
            self.catalog.ensure(table)
            self.recover(table)
        return self

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table's current contents. Pass `partitions` to read only those and skip listing the rest."""
        if (
            partitions is not None
            and self.catalog.stored_partition(table) != table.partition
        ):
            return self.read(table).filter(_build_partition_filter(table, partitions))
        location = table.location(self.root)
        if partitions is None:
            paths = [location] if self._files.exists(location) else []
        else:
            paths = list(
                self._files.labelled(location, table.partition, partitions).values()
            )
        reader = self.spark.read.schema(to_ddl(table.columns))
        if paths:
            reader = reader.option("basePath", location)
        # By default Spark starts one listing task per folder; one per core is faster.
        listing_tasks = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return reader.parquet(*paths).selectExpr(
                *(f"`{name}`" for name in table.columns)
            )

    def partitions(
        self, table: Table, candidates: Collection | None = None
    ) -> set[str]:
        """Return the table's existing partition values as strings, optionally restricted to `candidates`."""
        if self.catalog.stored_partition(table) != table.partition:
            return _values(self.read(table, candidates), table.partition)
        return set(
            self._files.labelled(table.location(self.root), table.partition, candidates)
        )

    def exists(self, table: Table) -> bool:
        return self._files.exists(table.location(self.root))

    def has_files(self, table: Table) -> bool:
        return self._files.any_entry(table.location(self.root)) is not None

    def append(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection | None = None,
        grouped: bool = False,
    ) -> None:
        """Append `rows` to the table. Passing a single target partition in `partitions` avoids a shuffle.

        So does setting `grouped`, which indicates that the current partitioning already yields well-sized files.
        """
        self._arranged(table, rows, partitions, grouped).write.insertInto(
            self.catalog.name(table)
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame | None,
        partitions: Collection | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the whole table with `rows`, or truncate it if `rows` is None.

        `rows` must not be derived from the table. As in `append`, `partitions` and `grouped` can avoid a shuffle.
        """
        self.recover(table)
        layout = self.catalog.ensure(table)
        if layout.partition != table.partition:
            partitions, grouped = None, False
        self._overwrite(layout, rows, partitions, clear_others=True, grouped=grouped)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table with `rows` and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def replace_partitions(
        self, table: Table, partitions: Collection, rows: DataFrame | None
    ) -> None:
        """Overwrite `partitions` with `rows`, or truncate them if `rows` is None."""
        if self.catalog.ensure(table).partition != table.partition:
            self.rewrite(
                table,
                partitions,
                lambda existing_df: existing_df.limit(0) if rows is None else rows,
            )
        else:
            self.recover(table)
            self._overwrite(self.catalog.ensure(table), rows, partitions)

    def upsert(
        self,
        table: Table,
        partitions: Collection,
        rows: DataFrame,
        keep: Sequence[str] = (),
    ) -> None:
        """Upsert `rows` on the table's key, rewriting only the `partitions` they belong to.

        Matched rows retain their existing values in the `keep` columns and in any columns added by another tool.
        """
        layout = self.catalog.ensure(table)
        rows, keep = _conform_to_schema(layout, rows), [
            *keep,
            *omit_columns(layout.columns, *table.columns),
        ]
        self.recover(table)
        if layout.partition == table.partition and not self.partitions(
            table, partitions
        ):
            self._overwrite(layout, rows, partitions)
        else:
            self.rewrite(
                table,
                partitions,
                lambda existing_df: upsert(existing_df, rows, table.key, keep),
            )

    def rewrite(
        self,
        table: Table,
        partitions: Collection,
        update: Update,
        change: str | None = None,
    ) -> None:
        """Overwrite `partitions` with the result of applying `update` to their rows.

        Spark stages the new rows and then swaps in each partition as a whole, so after an interruption
        each partition is either old or new, and an idempotent update can simply be rerun. A non-idempotent
        update needs an ID in `change`. Its partitions are then backed up for rollback, and the update is
        skipped if `change` matches the table's last committed change ID.
        """
        self.recover(table)
        if not partitions or (
            change is not None and change == self._last_change(table)
        ):
            return
        layout = self.catalog.ensure(table)
        layout = replace(layout, columns={**table.columns, **layout.columns})
        if layout.partition == table.partition:
            self._rewrite_stored(layout, partitions, update, change)
            return
        # Another tool partitioned the table differently, so other rows in the same folders are written back unchanged.
        with scratch_scope(self.spark):
            in_scope = _build_partition_filter(table, partitions)
            old_df = self.read(layout).filter(in_scope)
            new_df = materialize(
                _conform_to_schema(
                    layout, _enforce_partition_scope(table, update(old_df), partitions)
                )
            )
            partition_values = (
                _values(old_df.union(new_df), layout.partition)
                if layout.partition
                else {None}
            )
            affected_partitions = None if None in partition_values else partition_values
            self._rewrite_stored(
                layout,
                affected_partitions,
                lambda df: df.filter(~in_scope).union(new_df),
                change,
            )

    def recover(self, table: Table) -> None:
        """Restore the table to a consistent state after an interrupted write. Runs before every overwrite."""
        self._finish_swaps(table)
        for backup_dir in self._files.labelled(
            f"{self.root}/_backups/{table}", "attempt"
        ).values():
            changes = self._files.labelled(backup_dir, "change")
            if not changes or self._files.exists(f"{backup_dir}/{COMMIT_MARKER}"):
                continue
            if self._last_change(table) not in changes:
                log.warning(
                    "undoing a stopped write to %s; %s can be removed afterwards",
                    table,
                    backup_dir,
                )
                layout = self.catalog.ensure(table)
                manifest_path = f"{backup_dir}/partitions"
                partitions = (
                    self._files.read_lines(manifest_path)
                    if self._files.exists(manifest_path)
                    else None
                )
                self._overwrite(layout, self._backed_up(layout, backup_dir), partitions)
            self._files.touch(f"{backup_dir}/{COMMIT_MARKER}")

    def _finish_swaps(self, table: Table) -> None:
        """Complete interrupted partition swaps.

        Once `_SUCCESS` marks all staged partitions complete, Spark deletes each old folder before moving in the new one.
        """
        location = table.location(self.root)
        for marker in self._files.glob(
            f"{glob_literal(location)}/.spark-staging-*/_SUCCESS"
        ):
            staging_dir = marker.rpartition("/")[0]
            if self._files.exists(f"{staging_dir}/{COMMIT_MARKER}"):
                continue
            for partition_dir in self._files.glob(f"{glob_literal(staging_dir)}/*=*"):
                if not self._files.exists(
                    destination := f"{location}/{partition_dir.rpartition('/')[2]}"
                ):
                    log.warning("finishing the stopped swap of %s", destination)
                    self._files.move(partition_dir, destination)
            self._files.touch(f"{staging_dir}/{COMMIT_MARKER}")

    def _rewrite_stored(
        self,
        layout: Table,
        partitions: Collection | None,
        update: Update,
        change: str | None,
    ) -> None:
        """Run `rewrite` on the physical layout. Full rewrites are always backed up, as Spark truncates first."""
        if partitions is not None and change is None:
            self._overwrite(layout, update(self.read(layout, partitions)), partitions)
            return
        attempt_id = uuid.uuid4().hex
        backup_dir = f"{self.root}/_backups/{layout}/attempt={attempt_id}"
        if partitions is None or self.partitions(layout, partitions):
            self.read(layout, partitions).write.parquet(f"{backup_dir}/rows")
        if partitions is not None:
            self._files.write_lines(f"{backup_dir}/partitions", map(str, partitions))
        self._files.touch(f"{backup_dir}/change={change or attempt_id}")

        self._overwrite(layout, update(self._backed_up(layout, backup_dir)), partitions)
        if change is not None:
            self._files.write_lines(f"{self.root}/_changes/{layout}.last", [change])
        self._files.remove(f"{backup_dir}/change={change or attempt_id}")
        self._files.remove(backup_dir)

    def _last_change(self, table: Table) -> str | None:
        path = f"{self.root}/_changes/{table}.last"
        return self._files.read_lines(path)[0] if self._files.exists(path) else None

    def _backed_up(self, layout: Table, backup_dir: str) -> DataFrame:
        paths = (
            [f"{backup_dir}/rows"] if self._files.exists(f"{backup_dir}/rows") else []
        )
        return self.spark.read.schema(to_ddl(layout.columns)).parquet(*paths)

    def _overwrite(
        self,
        layout: Table,
        rows: DataFrame | None,
        partitions: Collection | None,
        clear_others: bool = False,
        grouped: bool = False,
    ) -> None:
        """Overwrite the physical `partitions`, or the whole table, with `rows`. Truncate if `rows` is None."""
        table_name = self.catalog.name(layout)
        if layout.partition is None:
            rows = self.spark.range(0).select() if rows is None else rows
            self._arranged(layout, rows, None).write.insertInto(
                table_name, overwrite=True
            )
            return

        def format_partition_spec(value: str | None) -> str:
            return f"PARTITION (`{layout.partition}` = {'NULL' if value is None else quoted(value)})"

        existing = self.partitions(layout, None if clear_others else partitions)
        written = (
            set() if rows is None else self._swap_in(layout, rows, partitions, grouped)
        )
        if written:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(format_partition_spec, written))}"
            )
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        nulls = ", ".join(
            "NULL" for _ in omit_columns(layout.columns, layout.partition)
        )
        for value in existing - written:
            self.spark.sql(
                f"INSERT OVERWRITE {table_name} {format_partition_spec(value)} SELECT {nulls} WHERE false"
            )

    def _swap_in(
        self,
        layout: Table,
        rows: DataFrame,
        partitions: Collection | None,
        grouped: bool,
    ) -> set[str | None]:
        """Overwrite the partitions present in `rows` and return their values.

        Writes by path with an explicit dynamic overwrite mode, so no table or session option can truncate others.
        """
        rows = (
            rows
            if partitions is None
            else _enforce_partition_scope(layout, rows, partitions)
        )
        df = self._arranged(layout, rows, partitions, grouped)
        observation = Observation()
        writer = df.observe(
            observation,
            expr(f"collect_set(array(string(`{layout.partition}`))) AS filled"),
        ).write
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            layout.partition
        )
        writer.parquet(layout.location(self.root), mode="overwrite")
        return {value for (value,) in observation.get["filled"]}

    def _arranged(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection | None,
        grouped: bool = False,
    ) -> DataFrame:
        """Conform `rows` to the stored schema and repartition them so that each task writes to few folders.

        Rebalancing splits a skewed partition across many tasks. Small writes use `repartition` instead,
        as rebalancing would coalesce them into a single task regardless of how many folders it must create.
        """
        layout = self.catalog.ensure(table)
        rows = _conform_to_schema(layout, rows)
        if layout.partition is None or (
            partitions is not None and len(partitions) == 1
        ):
            return rows
        if grouped and layout.partition == table.partition:
            return rows
        if estimated_bytes(rows) <= SMALL_WRITE_BYTES:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, layout.partition
            )
        return rows.hint("rebalance", layout.partition)


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    input_cols = {name: f"`{name}`" for name in rows.columns}
    fields = table.columns.items()
    return rows.selectExpr(
        *(
            f"CAST({input_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in fields
        )
    )


def _values(rows: DataFrame, partition_col: str) -> set[str | None]:
    """Collect the distinct values of `partition_col` as strings. The result is bounded by a table's partition count."""
    return {
        value
        for (value,) in rows.selectExpr(f"string(`{partition_col}`)")
        .distinct()
        .collect()
    }


def _build_partition_filter(table: Table, partitions: Collection) -> Column:
    return is_in_literals(
        f"string({table.partition})", [str(value) for value in partitions]
    ).eqNullSafe(True)


def _enforce_partition_scope(
    table: Table, rows: DataFrame, partitions: Collection
) -> DataFrame:
    """Add a check that fails on any row outside `partitions`, as writing it would overwrite that row's partition."""
    error_expr = expr(
        f"raise_error(concat_ws(' ', 'unexpected partition of {table}:', string({table.partition})))"
    )
    return rows.withColumn(
        table.partition,
        when(
            _build_partition_filter(table, partitions), rows[table.partition]
        ).otherwise(error_expr),
    )
