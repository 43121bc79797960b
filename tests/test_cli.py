"""End-to-end CLI tests, from synthetic CSV files on disk to the retention mart."""

from __future__ import annotations

from itertools import product

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import EXIT_DATA_ERROR, main, named_queries
from tallyhouse.errors import MissingModel
from tallyhouse.reports.queries import revenue_rollup
from tallyhouse.reports.revenue import SALES_STAR
from tallyhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    ORDERS,
    PRICES,
    RESEARCH,
    RETENTION,
    SALES,
)
from tallyhouse.sources.dataset import ORDER_INCREMENTS, Dataset
from tests.support import (
    build_arrow_table,
    order,
    sale,
    sample_folder,
    collect_sorted_tuples,
    write_lines,
    write_tables,
)

HEADER = "id,uniq_id,date_time,city_id,customer_id,item_id,quantity,payment_amount"


def test_pipeline_end_to_end_on_new_warehouse(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    write_lines(
        input_dir / "history" / ORDERS.export_file,
        HEADER,
        "0,a,2025-12-23,1,1,1,2,5",
        "1,b,2025-12-30,1,1,1,1,5",
    )
    write_lines(
        input_dir / "history" / ACTIVITY.export_file, ",uniq_id,action_id", "0,x,3.0"
    )
    write_lines(
        input_dir / "history" / RESEARCH.export_file, "geo_id,sales_amt", "1,2.345"
    )
    write_lines(input_dir / "history" / PRICES.export_file, '"kettle, 2"" wide",5')
    on_time = "0,c,2025-12-29,1,2,1,1,6"
    late = "1,e,2025-12-27,1,2,1,1,100"
    write_lines(input_dir / "2025-12-29" / ORDERS.increment_file, HEADER, on_time, late)
    write_lines(
        input_dir / "2025-12-30" / ORDERS.increment_file,
        f"{HEADER},status",
        "0,d,2025-12-30,1,1,1,1,7,refunded",
    )
    for day, feed in product(["2025-12-29", "2025-12-30"], [ACTIVITY, RESEARCH]):
        write_lines(input_dir / day / feed.increment_file, ",".join(feed.columns))

    def run_cli(*args: str) -> int:
        return main([*args, "--warehouse", warehouse.root], spark)

    assert run_cli("set-up", "--calendar", "2024-01-01", "2026-12-31") == 0
    assert collect_sorted_tuples(warehouse.read(CALENDAR)) == collect_sorted_tuples(
        Dataset(spark, sample_folder("sf0.001")).read(CALENDAR)
    )

    assert run_cli("full-load", "--input", str(input_dir), "--run-id", "history") == 0
    assert collect_sorted_tuples(warehouse.read(PRICES.staging), "name", "price") == [
        ('kettle, 2" wide', 5)
    ]
    assert (
        warehouse.read(ACTIVITY.staging).count()
        == warehouse.read(RESEARCH.staging).count()
        == 1
    )

    assert run_cli("increment", "--input", str(input_dir), "--date", "2025-12-30") == 0
    assert (
        run_cli("increment", "--input", str(input_dir), "--date", "2025-12-31")
        == EXIT_DATA_ERROR
    )
    assert (
        run_cli(
            "backfill", "--input", str(input_dir), "--dates", "2025-12-28", "2025-12-29"
        )
        == EXIT_DATA_ERROR
    )
    assert collect_sorted_tuples(
        warehouse.read(SALES), "date_id", "payment_amount"
    ) == [(20251223, 5), (20251229, 6), (20251230, -7)]

    assert run_cli("retention") == run_cli("check") == 0
    assert collect_sorted_tuples(
        warehouse.read(RETENTION), "period_id", "new_customers_revenue"
    ) == [(1, -7), (52, 10)]

    sales_before_rebuild = collect_sorted_tuples(warehouse.read(SALES))
    assert run_cli("rebuild", "--input", str(input_dir)) == 0
    assert collect_sorted_tuples(warehouse.read(SALES)) == sales_before_rebuild

    assert run_cli("late-orders") == 0
    assert collect_sorted_tuples(
        revenue_rollup(spark, warehouse.root).filter("level = 'total'"), "net_revenue"
    ) == [(109,)]


def test_stream_processes_available_files_and_terminates(spark, tmp_path, warehouse):
    (tmp_path / ORDER_INCREMENTS.name).mkdir()
    orders_table = build_arrow_table(
        ORDER_INCREMENTS, [order("a"), order("a"), order("b")]
    )
    pq.write_table(orders_table, tmp_path / ORDER_INCREMENTS.name / "first.parquet")
    assert (
        main(
            [
                "stream",
                "staging",
                "--input",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(warehouse.read(ORDERS.staging), "row_no") == [
        (1,),
        (3,),
    ]


def test_query_writes_result_to_output_path(spark, tmp_path):
    output = str(tmp_path / "plan")
    assert (
        main(
            [
                "query",
                "increment_run_plan",
                "--input",
                sample_folder("sf0.001"),
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output).filter("action = 'fail'"), "string(business_date)"
    ) == [("2026-01-01",)]


def test_export_overwrites_previous_export(spark, tmp_path, warehouse):
    for run, date_ids in enumerate([(20250105, 20250205), (20250206, 20250301)]):
        input_dir = write_tables(
            tmp_path / str(run), f_sales=[sale(date_id) for date_id in date_ids]
        )
        assert (
            main(
                [
                    "query",
                    "sales_star_export",
                    "--input",
                    input_dir,
                    "--warehouse",
                    warehouse.root,
                ],
                spark,
            )
            == 0
        )
    assert collect_sorted_tuples(
        warehouse.read(SALES_STAR), f"string({SALES_STAR.partition})"
    ) == [("2025-02-01",), ("2025-03-01",)]


@pytest.mark.parametrize("model", ["churn_prediction", "demand_forecast"])
def test_new_session_scores_with_saved_model(spark, tmp_path, warehouse, model):
    args = [
        model,
        "--input",
        sample_folder("sf0.001"),
        "--dates",
        "2024-12-29",
        "--warehouse",
        warehouse.root,
    ]
    with pytest.raises(MissingModel):
        main(["score", *args], spark)
    assert main(["query", *args, "--output", str(tmp_path / "fitted")], spark) == 0
    assert (
        main(["score", *args, "--output", str(tmp_path / "scored")], spark.newSession())
        == 0
    )
    fitted, scored = (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / name)))
        for name in ("fitted", "scored")
    )
    assert fitted and fitted == scored


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in named_queries().values())
