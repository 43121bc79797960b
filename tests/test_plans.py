"""Test the physical plan optimizations that the jobs rely on to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallyhouse.jobs.mart import create_working_copy
from tallyhouse.operators.picking import prefilter_ids
from tallyhouse.operators.skew import spread_join
from tallyhouse.plans.retention import daily_retention
from tallyhouse.reports.queries import item_refund_rates
from tallyhouse.schemas import CALENDAR, CUSTOMERS, ORDERS, SALES
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    get_physical_plan,
    sample_folder,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Dataset(spark, sample_folder("sf0.1"))


def test_business_date_filter_is_pushed_down(data):
    assert "EqualTo(batch_date,2025-12-30)" in get_physical_plan(
        data.rows(ORDERS, days=[date(2025, 12, 30)])
    )


def test_report_prunes_unused_columns(spark, data):
    read_schema = "struct<date_id:bigint,item_id:bigint,quantity:bigint,payment_amount:decimal(10,2)>"
    assert f"ReadSchema: {read_schema}" in get_physical_plan(
        item_refund_rates(spark, data.folder)
    )


def test_retention_uses_dynamic_partition_pruning_and_no_window(spark, odd_folder):
    warehouse = create_working_copy(spark, odd_folder, [CALENDAR, SALES])
    day_df = warehouse.read(CALENDAR).filter("date_actual = '2024-12-31'")
    plan = get_physical_plan(daily_retention(warehouse.read(SALES), day_df))
    assert "dynamicpruningexpression(date_id" in plan and not re.search(
        r"\bWindow\b", plan
    )


def test_dimension_is_broadcast_only_within_broadcast_threshold(spark, data):
    def get_join_plan() -> str:
        return get_physical_plan(
            spread_join(
                data.read(SALES), data.read(CUSTOMERS).drop("city_id"), ["customer_id"]
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastHashJoin" not in get_join_plan() and "_salt" in get_join_plan()


def test_prefilter_by_small_batch_does_not_shuffle_large_dimension(spark, data):
    batch_df = spark.range(-5, 2).toDF("customer_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        known_ids_df = prefilter_ids(data.read(CUSTOMERS), "customer_id", batch_df)
        assert "hashpartitioning" not in get_physical_plan(
            known_ids_df
        ) and collect_sorted_tuples(known_ids_df) == [(1,)]
