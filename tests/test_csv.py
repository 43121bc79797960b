"""Tests for CSV parsing and ingestion. All input lines, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, transform

from tallyhouse.errors import BatchRefused, DataError, IncompleteDelivery
from tallyhouse.functions.csv_text import parse_value, split_record, unquote
from tallyhouse.jobs.loads import LoadOptions, run_full_load, run_increment
from tallyhouse.jobs.mart import fill_calendar
from tallyhouse.jobs.staging import stage_feed
from tallyhouse.quality.deliveries import audit_files
from tallyhouse.schemas import ACTIVITY, DELIVERY_FILES, ORDERS, PRICES, RESEARCH, SALES
from tallyhouse.sources.csv_lines import LineTable, file_headers
from tallyhouse.sources.dataset import CSV_LINES, Dataset
from tallyhouse.sources.run_folders import RunFolders
from tests.support import (
    create_df,
    get_physical_plan,
    sample_folder,
    session_settings,
    collect_sorted_tuples,
    write_lines,
)

ORDER_HEADER = ",uniq_id,date_time,city_id,customer_id,item_id"


def evaluate(spark, expression, texts: list[str]) -> list:
    return [
        value
        for (value,) in create_df(spark, "text string", [(text,) for text in texts])
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_records_round_trip(spark, quoting):
    rng = Random(2)
    records = [
        ["".join(rng.choices('a," \\я😀\u2028', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['x",' * 100_000, "", "y" * 500_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().split("\r\n")[:-1]
    assert (
        evaluate(spark, transform(split_record(col("text")), unquote), lines) == records
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    lines = ['"open', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a""', 'a,"b\\"c"']
    assert evaluate(spark, split_record(col("text")), lines) == [None] * len(lines)


@pytest.mark.parametrize(
    ("kind", "fit", "unfit"),
    [
        (
            "int",
            {"3": 3, "-3.0": -3, "007": 7},
            ["3.5", "3.", " 3", "3\n", "1e3", "٣", "2147483648"],
        ),
        (
            "bigint",
            {"9223372036854775807.0": 2**63 - 1},
            ["9223372036854775808", "nan"],
        ),
        (
            "decimal(10,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["99999999.995", "1,5", "1 ", "NaN", "-"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
            },
            [
                "2025-02-29",
                "2025-1-2",
                "2025-01-02T03:04:05",
                "2025-01-02 24:00:00",
                "2025-01-02 03:04",
                "today",
            ],
        ),
    ],
)
def test_parse_value_casts_valid_values_and_nulls_invalid_ones(spark, kind, fit, unfit):
    assert evaluate(spark, parse_value(col("text"), kind), [*fit, *unfit]) == [
        *fit.values(),
        *[None] * len(unfit),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "export [1]+%" / ORDERS.export_file,
        f"\ufeff{ORDER_HEADER}\r",
        "0,a,2025-03-04,1,2,3\r",
    )
    write_lines(
        tmp_path / "2025-12-30_x" / ORDERS.increment_file,
        "item_id,status,note,item_id,customer_id,city_id,date_time,uniq_id",
        "99,,x,6,5,4,2025-12-30,b",
    )
    orders_df = RunFolders(spark, str(tmp_path)).rows(ORDERS)
    columns = (
        "load_order",
        "delivery",
        "batch_date",
        "uniq_id",
        "city_id",
        "item_id",
        "quantity",
        "status",
    )
    assert collect_sorted_tuples(orders_df, *columns) == [
        (0, "export [1]+%", None, "a", 1, 3, None, "shipped"),
        (1, "2025-12-30_x", date(2025, 12, 30), "b", 4, 6, None, None),
    ]


def test_malformed_lines_are_quarantined_with_file_and_reason(
    spark, tmp_path, warehouse
):
    lines = [
        "0,a,2025-03-04,one,2,3",
        "1,a,2025-03-04,1,2,3",
        "",
        '2,"b,2025-03-04,1,2,3',
        "3,c",
        ORDER_HEADER,
    ]
    write_lines(tmp_path / "in" / "one" / ORDERS.export_file, ORDER_HEADER, *lines)
    write_lines(tmp_path / "in" / "two" / ORDERS.export_file, '"uniq_id', "d")
    folders = RunFolders(spark, str(tmp_path / "in"))
    with pytest.raises(BatchRefused):
        run_full_load(warehouse, folders.root, "one", LoadOptions(strict=True))

    stage_feed(warehouse, ORDERS, folders.rows(ORDERS))
    assert collect_sorted_tuples(
        warehouse.read(ORDERS.staging), "uniq_id", "city_id"
    ) == [("a", 1)]
    assert collect_sorted_tuples(
        warehouse.read(ORDERS.quarantine),
        "reason",
        "delivery || '/' || file_name",
        "line_text",
    ) == [
        ("bad_header", "two/user_order_log.csv", "d"),
        ("bad_quoting", "one/user_order_log.csv", lines[3]),
        ("blank_line", "one/user_order_log.csv", ""),
        ("field_count", "one/user_order_log.csv", lines[4]),
        ("unfit_city_id", "one/user_order_log.csv", lines[0]),
        ("unfit_date_time", "one/user_order_log.csv", ORDER_HEADER),
    ]
    audit_df = audit_files(folders.lines(folders.files(ORDERS.files)))
    assert collect_sorted_tuples(
        audit_df, "run_id", "data_lines", "blank_lines", "broken_lines"
    ) == [("one", 6, 1, 2), ("two", 1, 0, 1)]


def test_deduplication_keeps_first_occurrence_across_file_splits(
    spark, tmp_path, warehouse
):
    lines = (f"{5_000 - i},id{i % 700},{i}" for i in range(5_000))
    write_lines(
        tmp_path / "in" / "run" / ACTIVITY.export_file, "id,uniq_id,quantity", *lines
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        activity_df = RunFolders(spark, str(tmp_path / "in")).rows(ACTIVITY)
    assert len(activity_df.inputFiles()) > 20
    stage_feed(warehouse, ACTIVITY, activity_df)
    assert collect_sorted_tuples(warehouse.read(ACTIVITY.staging), "quantity") == [
        (i,) for i in range(700)
    ]


def test_restaging_one_run_preserves_other_runs(spark, tmp_path, warehouse):
    for run in range(20):
        write_lines(tmp_path / "in" / f"run{run}" / PRICES.export_file, f"kettle,{run}")
    stage_feed(warehouse, PRICES, RunFolders(spark, str(tmp_path / "in")).rows(PRICES))
    write_lines(tmp_path / "in" / "run0" / PRICES.export_file, "kettle,20", "kettle,20")
    staged_batch, _ = stage_feed(
        warehouse, PRICES, RunFolders(spark, str(tmp_path / "in"), "run0").rows(PRICES)
    )
    assert (
        collect_sorted_tuples(staged_batch.read(warehouse, PRICES.staging), "delivery")
        == [("run0",)] * 2
    )
    counts = collect_sorted_tuples(
        warehouse.read(PRICES.row_counts), "delivery", "rows"
    )
    assert (
        dict(counts) == {"run0": 2, **{f"run{run}": 1 for run in range(1, 20)}}
        and len(counts) == 20
    )
    assert collect_sorted_tuples(warehouse.read(PRICES.staging), "price") == [
        (price,) for price in [*range(1, 21), 20]
    ]


def test_increment_requires_business_date(spark, tmp_path):
    write_lines(
        tmp_path / "a81f" / ORDERS.increment_file, ORDER_HEADER, "0,a,2025-12-30,1,2,3"
    )
    with pytest.raises(DataError, match="business date"):
        RunFolders(spark, str(tmp_path), "a81f").rows(ORDERS)
    orders_df = RunFolders(spark, str(tmp_path), "a81f", date(2025, 12, 30)).rows(
        ORDERS
    )
    assert collect_sorted_tuples(orders_df, "batch_date") == [(date(2025, 12, 30),)]


def test_increment_folders_without_valid_date_are_skipped(spark, tmp_path):
    for run_id in ("a81f", "2025-13-45", "2025-12-29", "2025-12-30_b"):
        write_lines(
            tmp_path / run_id / ORDERS.increment_file,
            ORDER_HEADER,
            "0,a,2025-12-30,1,2,3",
        )
    folders = RunFolders(spark, str(tmp_path))
    assert collect_sorted_tuples(
        folders.rows(ORDERS, days=[date(2025, 12, 30)]), "delivery"
    ) == [("2025-12-30_b",)]
    assert collect_sorted_tuples(folders.rows(ORDERS), "delivery") == [
        ("2025-12-29",),
        ("2025-12-30_b",),
    ]


def test_missing_file_fails_load_and_strict_mode_validates_all_feeds_first(
    spark, tmp_path, warehouse
):
    day = date(2025, 12, 29)
    input_dir = tmp_path / "in"
    strict_options = LoadOptions(strict=True)
    write_lines(
        input_dir / str(day) / ORDERS.increment_file,
        ORDER_HEADER,
        "0,a,2025-12-29,1,2,3",
    )
    write_lines(
        input_dir / str(day) / ACTIVITY.increment_file,
        ",uniq_id,action_id",
        "0,x,three",
    )
    fill_calendar(warehouse, day, day)
    with pytest.raises(BatchRefused, match="customer_research_inc.csv is missing"):
        run_increment(warehouse, str(input_dir), day, options=strict_options)
    assert warehouse.read(SALES).isEmpty()

    with pytest.raises(
        IncompleteDelivery, match="2025-12-29/customer_research_inc.csv"
    ):
        run_increment(warehouse, str(input_dir), day)
    assert warehouse.read(SALES).count() == 1
    assert collect_sorted_tuples(
        warehouse.read(DELIVERY_FILES).filter("is_missing"), "feed"
    ) == [(RESEARCH.name,)]

    write_lines(input_dir / str(day) / RESEARCH.increment_file, "geo_id")
    with pytest.raises(BatchRefused, match="unfit_action_id in user_activity_log"):
        run_increment(warehouse, str(input_dir), day, options=strict_options)
    assert run_increment(warehouse, str(input_dir), day).missing_files == 0
    assert warehouse.read(DELIVERY_FILES).filter("is_missing").isEmpty()


def test_file_headers_plan_has_no_sort(spark):
    lines_df = LineTable(
        Dataset(spark, sample_folder("sf0.01")).read(CSV_LINES)
    ).lines()
    assert "Sort" not in get_physical_plan(file_headers(lines_df))
