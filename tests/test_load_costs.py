"""Tests that loads avoid unnecessary work as deliveries and the mart grow."""

from __future__ import annotations

from datetime import date
from threading import Barrier
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.sql import DataFrame

from tallyhouse.jobs.loads import LoadOptions, run_increment
from tallyhouse.jobs.mart import create_working_copy
from tallyhouse.jobs.staging import stage_feed, write_classified
from tallyhouse.operators import repeats, skew
from tallyhouse.operators.picking import prefilter_ids
from tallyhouse.plans import staging
from tallyhouse.schemas import ACTIVITY, CALENDAR, ORDERS, PRICES, SALES
from tallyhouse.scratch import materialize
from tallyhouse.session import is_small
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse
from tests.support import (
    large_data_paths,
    order,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)

MONDAY = date(2025, 12, 29)


def test_broadcastable_dimension_is_prefiltered_to_batch_ids(spark):
    dimension_df = materialize(spark.range(200_000))
    assert is_small(dimension_df)
    assert collect_sorted_tuples(
        prefilter_ids(dimension_df, "id", spark.range(-2, 2))
    ) == [(0,), (1,)]


def test_small_increment_of_large_feed_skips_hot_key_detection(spark, tmp_path):
    folder = write_tables(
        tmp_path, user_order_log_inc=[order(uniq_id, str(MONDAY)) for uniq_id in "aab"]
    )
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, patch.object(
        skew, "frequent_values", wraps=skew.frequent_values
    ) as hot_key_spy:
        report = run_increment(
            warehouse, folder, MONDAY, options=LoadOptions(side_feeds=())
        )
    assert report.sales == {"loaded": 1, "superseded": 1}
    hot_key_spy.assert_not_called()


def test_small_increment_of_large_feed_writes_one_file_per_table(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        user_order_log_inc=[order(str(n), str(MONDAY), item_id=n) for n in range(100)],
    )
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        run_increment(warehouse, folder, MONDAY, options=LoadOptions(side_feeds=()))
    for table in (ORDERS.staging, SALES):
        assert (
            warehouse.read(table).count(),
            len(warehouse.read(table).inputFiles()),
        ) == (100, 1)


def test_sales_classification_runs_concurrently_with_dimension_load(spark, tmp_path):
    folder = write_tables(tmp_path, user_order_log_inc=[order("a", str(MONDAY))])
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    both_started = Barrier(2, timeout=60)

    def wait_at_barrier(step: str, report) -> None:
        if step in ("dimensions", "judging"):
            both_started.wait()

    run_increment(
        warehouse,
        folder,
        MONDAY,
        options=LoadOptions(side_feeds=(), retries=0, before_step=wait_at_barrier),
    )
    assert collect_sorted_tuples(warehouse.read(SALES), "date_id") == [(20251229,)]


def actions(spark, num_rows: int, uniq_id: str = "id", day: str = "0") -> DataFrame:
    """Generate `num_rows` activity rows in four partitions. `uniq_id` and `day` are SQL expressions over the row number `id`."""
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"int({day}) AS load_order",
        "date_from_unix_date(load_order) AS batch_date",
        "string(batch_date) AS delivery",
        "'increment' AS source",
        "id AS row_no",
        f"string({uniq_id}) AS uniq_id",
    )


def test_large_delivery_shuffles_only_rows_with_duplicate_keys(
    spark, warehouse, as_if_large
):
    with patch.object(staging, "over_groups", wraps=staging.over_groups) as shuffle_spy:
        shuffled_counts = []
        shuffle_spy.side_effect = (
            lambda df, *args, **kwargs: shuffled_counts.append(df.count()) or DEFAULT
        )
        _, report = stage_feed(
            warehouse, ACTIVITY, actions(spark, 1_010, uniq_id="id % 1000")
        )
    assert (report.staged, report.quarantined, shuffled_counts) == (1_000, 10, [20])
    assert collect_sorted_tuples(warehouse.read(ACTIVITY.staging), "row_no") == [
        (row_no,) for row_no in range(1_000)
    ]


@pytest.mark.parametrize(
    ("feed", "words"), [(ORDERS, repeats.SIEVE_WORDS), (ACTIVITY, 1), (PRICES, 1)]
)
def test_prefiltered_deduplication_matches_full_comparison_for_any_filter_size(
    spark, odd_folder, warehouse, feed, words
):
    feed_df = Dataset(spark, odd_folder).rows(feed)
    reference_warehouse = Warehouse.scratch(spark)
    _, expected = write_classified(
        reference_warehouse, feed, staging.classify_rows(feed_df, feed)
    )
    with large_data_paths(spark), patch.object(repeats, "SIEVE_WORDS", words):
        assert stage_feed(warehouse, feed, feed_df)[1] == expected
    for table in (feed.staging, feed.quarantine, feed.row_counts):
        assert collect_sorted_tuples(warehouse.read(table)) == collect_sorted_tuples(
            reference_warehouse.read(table)
        )


@pytest.mark.parametrize("alone", [False, True])
def test_staging_skips_shuffle_when_tasks_have_enough_rows_per_delivery(
    spark, warehouse, as_if_large, alone
):
    stage_feed(warehouse, ACTIVITY, actions(spark, 80_000, day="id % 2"), alone=alone)
    files_df = warehouse.read(ACTIVITY.staging).selectExpr(
        "input_file_name() AS file", "lot", "row_no DIV 20000 AS task"
    )
    row_counts_df = files_df.groupBy("file", "lot", "task").count()
    assert collect_sorted_tuples(
        row_counts_df, "count(DISTINCT file)", "min(count)", "sum(count)"
    ) == [(8, 10_000, 80_000)]


def test_staging_repartitions_sparse_deliveries_into_one_file_each(
    spark, warehouse, as_if_large
):
    stage_feed(warehouse, ACTIVITY, actions(spark, 400, day="id % 5"))
    staged_df = warehouse.read(ACTIVITY.staging)
    assert (staged_df.count(), len(staged_df.inputFiles())) == (400, 5)
