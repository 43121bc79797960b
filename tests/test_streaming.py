"""Late rows, restarts and replayed micro-batches."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.mart import create_working_copy
from tallyhouse.operators.sessions import merge_spans
from tallyhouse.schemas import CALENDAR, ORDERS, RETENTION, Table
from tallyhouse.sources.dataset import ACTIVITY_LOG, ORDER_INCREMENTS
from tallyhouse.streaming import activity, feeds, orders, queries, revenue, sql
from tallyhouse.streaming.replay import replay
from tests.support import (
    action,
    build_arrow_table,
    assert_matches_sql,
    order,
    collect_sorted_tuples,
    write_tables,
)


class LandingFolder:
    """A folder in which the rows of one feed land, numbered as they come."""

    def __init__(self, spark, folder: Path, layout: Table):
        self.folder = folder / layout.name
        self.layout = layout
        self.landed = 0
        self.folder.mkdir()
        self.stream = feeds.read_stream(spark, str(self.folder), layout)

    def land(self, *rows: dict) -> None:
        numbered = [
            {**row, "row_no": number}
            for number, row in enumerate(rows, start=self.landed)
        ]
        self.landed += len(rows)
        pq.write_table(
            build_arrow_table(self.layout, numbered),
            self.folder / f"{self.landed}.parquet",
        )


def test_a_copy_never_replaces_a_rejected_first_one(spark, tmp_path, warehouse):
    inbox = LandingFolder(spark, tmp_path, ORDER_INCREMENTS)
    first_copies = [order("a", item_id=None), order("b", "2035-01-01")]
    for rows in (first_copies, [order("a"), order("b"), order("c", "1999-01-01")]):
        inbox.land(*rows)
        orders.start_staging(warehouse, inbox.stream).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.read(ORDERS.staging), "row_no", "uniq_id"
    ) == [(1, "b"), (4, "c")]
    reasons = collect_sorted_tuples(
        warehouse.read(ORDERS.quarantine), "row_no", "reason"
    )
    assert reasons == [(0, "null_item_id"), (2, "repeated"), (3, "repeated")]


def test_folders_grow_with_the_days_and_not_with_the_micro_batches(
    spark, tmp_path, warehouse
):
    inbox = LandingFolder(spark, tmp_path, ORDER_INCREMENTS)
    for name in "abc":
        inbox.land(order(name), order(name))
        orders.start_staging(warehouse, inbox.stream).awaitTermination()
    for table in (ORDERS.staging, ORDERS.quarantine):
        assert (
            len(warehouse.partitions(table)) == 1 and warehouse.read(table).count() == 3
        )


def test_a_micro_batch_recomputes_only_its_own_customers(
    spark, tmp_path, warehouse, monkeypatch
):
    inbox = LandingFolder(spark, tmp_path, ACTIVITY_LOG)
    merged = []

    def watched(spans, *arguments):
        merged.append(collect_sorted_tuples(spans, "customer_id"))
        return merge_spans(spans, *arguments)

    monkeypatch.setattr(activity, "merge_spans", watched)
    for customers in ([1, 2, 3], [2]):
        inbox.land(
            *(
                action(f"{inbox.landed}-{one}", "2025-12-30 10:00:00", customer_id=one)
                for one in customers
            )
        )
        activity.start_sessions(warehouse, inbox.stream).awaitTermination()
    assert merged[-1] == [(2,), (2,)]
    assert collect_sorted_tuples(
        warehouse.read(activity.SESSIONS), "customer_id", "actions"
    ) == [(1, 1), (2, 2), (3, 1)]


def test_a_third_sale_takes_a_customer_out_of_the_returning_ones(spark, tmp_path):
    warehouse = create_working_copy(spark, write_tables(tmp_path), [CALENDAR])
    inbox = LandingFolder(spark, tmp_path, ORDER_INCREMENTS)
    query = orders.start_retention(warehouse, inbox.stream, every="100 milliseconds")
    try:
        for rows, returning in [
            ([order("a"), order("b", city_id=2)], (1, 20)),
            ([order("c", city_id=3)], (0, None)),
        ]:
            inbox.land(*rows)
            query.processAllAvailable()
            figures = collect_sorted_tuples(
                warehouse.read(RETENTION),
                "returning_customers_count",
                "returning_customers_revenue",
            )
            assert figures == [returning]
    finally:
        query.stop()


def test_an_order_dated_far_ahead_makes_no_other_one_late(spark, tmp_path, warehouse):
    inbox = LandingFolder(spark, tmp_path, ORDER_INCREMENTS)
    sent = partial(order, batch_date="2025-12-30")
    for rows in (
        [sent("a", "2035-01-01")],
        [sent("b", "2025-12-27 00:59:59"), sent("c", "2025-12-26 23:59:59")],
    ):
        inbox.land(*rows)
        revenue.start_hourly_revenue(warehouse, inbox.stream).awaitTermination()
    hours = collect_sorted_tuples(
        warehouse.read(revenue.HOURLY_REVENUE), "string(hour_start)", "orders"
    )
    assert hours == [("2025-12-27 00:00:00", 1)]
    assert collect_sorted_tuples(
        warehouse.read(revenue.SET_ASIDE), "uniq_id", "reason"
    ) == [("a", "dated_ahead"), ("c", "too_late")]


def test_a_late_action_joins_two_sessions_over_midnight(spark, tmp_path, warehouse):
    inbox = LandingFolder(spark, tmp_path, ACTIVITY_LOG)
    for rows, sessions in [
        (
            [action("a", "2025-12-30 23:20:00"), action("b", "2025-12-31 00:20:00")],
            [(23, 23, 1), (0, 0, 1)],
        ),
        (
            [action("a", "2025-12-30 23:50:00"), action("d", None)],
            [(23, 23, 1), (0, 0, 1)],
        ),
        ([action("c", "2025-12-30 23:50:00")], [(23, 0, 3)]),
    ]:
        inbox.land(*rows)
        activity.start_sessions(warehouse, inbox.stream).awaitTermination()
        stored = collect_sorted_tuples(
            warehouse.read(activity.SESSIONS),
            "hour(session_start)",
            "hour(session_end)",
            "actions",
        )
        assert stored == sorted(sessions)


def test_an_action_counts_for_an_order_that_arrived_before_it(
    spark, tmp_path, warehouse
):
    placed = LandingFolder(spark, tmp_path, ORDER_INCREMENTS)
    done = LandingFolder(spark, tmp_path, ACTIVITY_LOG)
    placed.land(order("a", "2025-12-30 00:30:00"))
    activity.start_lead_ups(warehouse, placed.stream, done.stream).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.read(activity.ORDER_LEAD_UPS), "actions", "last_action_time"
    ) == [(0, None)]

    done.land(action("a", "2025-12-29 23:30:00"), action("b", "2025-12-29 23:29:59"))
    activity.start_lead_ups(warehouse, placed.stream, done.stream).awaitTermination()
    lead_ups = collect_sorted_tuples(
        warehouse.read(activity.ORDER_LEAD_UPS), "actions", "string(last_action_time)"
    )
    assert lead_ups == [(1, "2025-12-29 23:30:00")]


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_sales_upsert,
        queries.stream_retention,
        queries.stream_hourly_revenue,
        queries.stream_activity_sessions,
        queries.stream_actions_before_order,
    ],
    ids=lambda query: query.__name__,
)
def test_a_micro_batch_that_is_written_but_not_committed_counts_once(
    spark, odd_folder, monkeypatch, query
):
    batches = []

    def start_crashing_job(warehouse, name, stream, step, *arguments, **options):
        def crash_after_the_second_batch(*batch):
            step(*batch)
            batches.append(batch[-1])
            if len(batches) == 2:
                raise OSError("stopped before the commit")

        return feeds.start_job(
            warehouse, name, stream, crash_after_the_second_batch, *arguments, **options
        )

    def replay_with_restarts(warehouse, start, *arguments):
        def restarting(*streams):
            job = start(*streams)
            try:
                job.awaitTermination()
            except StreamingQueryException:
                return start(*streams)
            return job

        return replay(warehouse, restarting, *arguments)

    for module in (activity, orders, revenue):
        monkeypatch.setattr(module, "start_job", start_crashing_job)
    monkeypatch.setattr(queries, "replay", replay_with_restarts)
    assert_matches_sql(
        query(spark, odd_folder, slices=3),
        odd_folder,
        getattr(sql, query.__name__.upper()),
    )
    assert len(batches) == 4 and batches[1] == batches[2]
