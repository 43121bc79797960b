"""Tests for table setup, partition-level writes and recovery from interrupted writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.schemas import CORE_TABLES, ORDERS, Table, to_ddl, omit_columns
from tallyhouse.warehouse import Warehouse
from tests.support import create_df, collect_sorted_tuples

NOTES = Table(
    "reports",
    "notes",
    {"key": "int", "part": "string", "value": "int"},
    ("key", "part"),
    "part",
)
STORED_ROWS = [(1, "a", 10), (2, "a", 20), (3, "b", 30)]


def notes(spark, *rows: tuple):
    return create_df(spark, to_ddl(NOTES.columns), rows)


@pytest.fixture
def filled(spark, warehouse: Warehouse) -> Warehouse:
    warehouse.append(NOTES, notes(spark, *STORED_ROWS))
    return warehouse


def test_set_up_creates_unprefixed_tables_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, str(tmp_path), prefix="").set_up()
    for table in CORE_TABLES:
        assert dict(spark.table(str(table)).dtypes) == table.columns
    assert spark.sql("SELECT * FROM mart.f_sales").isEmpty()
    with pytest.raises(ValueError, match="choose another prefix"):
        Warehouse(spark, str(tmp_path / "elsewhere"), prefix="").set_up()


def test_set_up_adds_status_column_without_rewriting_rows(spark, warehouse):
    legacy_table = replace(
        ORDERS.staging, columns=omit_columns(ORDERS.staging.columns, "status")
    )
    warehouse.append(
        legacy_table, create_df(spark, "lot string, uniq_id string", [("x", "old")])
    )
    original_files = set(warehouse.read(legacy_table).inputFiles())

    migrated = Warehouse(spark, warehouse.root).set_up()
    reordered_df = create_df(
        spark, "status string, uniq_id string, lot string", [("refunded", "new", "x")]
    )
    migrated.append(ORDERS.staging, reordered_df)
    stored_df = spark.table(migrated.catalog.name(ORDERS.staging))
    assert collect_sorted_tuples(stored_df, "uniq_id", "status") == [
        ("new", "refunded"),
        ("old", None),
    ]
    assert original_files < set(migrated.read(ORDERS.staging).inputFiles())


def test_new_catalog_discovers_existing_partitions(spark, filled):
    reopened = Warehouse(spark, filled.root, prefix="reopened_")
    reopened.catalog.ensure(NOTES)
    assert (
        collect_sorted_tuples(spark.table("reopened_reports.notes"), *NOTES.columns)
        == STORED_ROWS
    )


def test_missing_table_or_partition_reads_as_empty(warehouse):
    assert (
        warehouse.read(NOTES).collect() == warehouse.read(NOTES, ["a"]).collect() == []
    )
    assert dict(warehouse.read(NOTES, ()).dtypes) == NOTES.columns


def test_upsert_does_not_rewrite_other_partitions(spark, filled):
    original_files = filled.read(NOTES, ["b"]).inputFiles()
    filled.upsert(NOTES, ["a", "c"], notes(spark, (2, "a", None), (4, "c", 40)))
    assert collect_sorted_tuples(filled.read(NOTES)) == [
        (1, "a", 10),
        (2, "a", None),
        (3, "b", 30),
        (4, "c", 40),
    ]
    assert filled.read(NOTES, ["b"]).inputFiles() == original_files
    assert not list(Path(filled.root.removeprefix("file:")).glob("_backups/*/*"))


def test_replace_clears_partitions_absent_from_input(spark, filled):
    filled.append(NOTES, notes(spark, (5, None, 50), (6, "it's {a}/b%2C, *", 60)))
    assert collect_sorted_tuples(filled.publish(NOTES, notes(spark, (9, "b", 90)))) == [
        (9, "b", 90)
    ]
    assert (
        collect_sorted_tuples(
            filled.publish(NOTES, notes(spark).distinct().filter("key < 0"))
        )
        == []
    )


def test_partition_values_and_root_paths_support_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "склад 1"))
    values = [
        "a",
        "a/b",
        "a,b",
        "a*",
        "{a}",
        "50%",
        "it's",
        "30.12.2024 - 05.01.2025",
        "ё",
    ]
    warehouse.append(
        NOTES, notes(spark, *((key, value, 0) for key, value in enumerate(values)))
    )
    assert warehouse.partitions(NOTES) == set(values)
    assert Warehouse(spark, warehouse.root).catalog.ensure(NOTES) == NOTES
    for key, value in enumerate(values):
        assert collect_sorted_tuples(warehouse.read(NOTES, [value])) == [
            (key, value, 0)
        ]


def test_rewrite_can_replace_a_subset_of_partition_rows(spark, filled):
    filled.rewrite(
        NOTES,
        ["a", "b"],
        lambda df: df.filter("key = 1").union(notes(spark, (2, "a", 21))),
    )
    assert collect_sorted_tuples(filled.read(NOTES)) == [(1, "a", 10), (2, "a", 21)]


def test_upsert_fails_on_row_outside_target_partitions(spark, filled):
    with pytest.raises(Exception, match="unexpected partition of reports.notes: b"):
        filled.upsert(NOTES, ["c"], notes(spark, (4, "c", 40), (5, "b", 50)))
    assert collect_sorted_tuples(filled.read(NOTES)) == STORED_ROWS


def test_rewrite_with_same_change_id_is_idempotent(spark, filled):
    for warehouse in (filled, Warehouse(spark, filled.root)):
        warehouse.rewrite(
            NOTES,
            ["b"],
            lambda df: df.withColumn("value", col("value") + 1),
            change="add-1",
        )
    assert collect_sorted_tuples(filled.read(NOTES, ["b"])) == [(3, "b", 31)]


def test_upsert_skips_backup_and_rewrites_keep_one_change_marker(spark, filled):
    root = Path(filled.root.removeprefix("file:"))
    filled.upsert(NOTES, ["a"], notes(spark, (2, "a", 21)))
    assert not (root / "_backups").exists()
    for change_id in ("first", "second", "third"):
        filled.rewrite(NOTES, ["b"], lambda df: df, change_id)
    assert len(list(root.glob("_changes/[!.]*"))) == 1


def test_interrupted_partition_swap_is_completed_from_staging_dir(spark, warehouse):
    warehouse.append(NOTES, notes(spark, (3, "b", 30)))
    # Simulate Spark being killed after deleting partition "a" but before moving its replacement into place.
    staging_dir = f"{NOTES.location(warehouse.root)}/.spark-staging-stopped"
    notes(spark, (1, "a", 11), (3, "b", 31)).write.partitionBy("part").parquet(
        staging_dir
    )
    warehouse.upsert(NOTES, ["a"], notes(spark, (2, "a", 20)))
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [
        (1, "a", 11),
        (2, "a", 20),
        (3, "b", 30),
    ]
    warehouse.replace(NOTES, None)
    warehouse.recover(NOTES)
    assert warehouse.read(NOTES).isEmpty()


def test_task_failure_during_write_leaves_table_unchanged(spark, filled):
    value_expr = "IF(id = 99, raise_error('lost'), 1) AS value"
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS key", "'a' AS part", value_expr
    )
    with pytest.raises(Exception, match="lost"):
        filled.replace_partitions(NOTES, ["a"], failing_df)
    assert collect_sorted_tuples(filled.read(NOTES)) == STORED_ROWS


def test_interrupted_multi_partition_rewrite_is_rolled_back_and_can_be_retried(
    spark, filled, monkeypatch
):
    def add_rows(warehouse: Warehouse) -> None:
        new_df = notes(spark, (4, "b", 40), (5, "c", 50))
        warehouse.rewrite(
            NOTES, ["a", "b", "c"], lambda df: df.union(new_df), change="more"
        )

    def overwrite_partially_and_fail(table, df, partitions):
        Warehouse._overwrite(filled, table, df.filter("part != 'a'"), partitions)
        raise OSError("stopped")

    monkeypatch.setattr(filled, "_overwrite", overwrite_partially_and_fail)
    with pytest.raises(OSError):
        add_rows(filled)

    restarted = Warehouse(spark, filled.root)
    restarted.recover(NOTES)
    assert collect_sorted_tuples(restarted.read(NOTES)) == STORED_ROWS
    add_rows(restarted)
    restarted.recover(NOTES)
    assert collect_sorted_tuples(restarted.read(NOTES)) == [
        *STORED_ROWS,
        (4, "b", 40),
        (5, "c", 50),
    ]
