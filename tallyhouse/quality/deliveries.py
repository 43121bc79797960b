"""Audits of the raw feeds before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    expr,
    lit,
    struct,
)

from tallyhouse.functions.csv_text import split_record
from tallyhouse.functions.money import is_refund
from tallyhouse.functions.times import TUESDAY, day_of
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.operators.skew import spread_join
from tallyhouse.plans.calendar import with_date_id
from tallyhouse.plans.sales import NO_CALENDAR_DAY, is_due
from tallyhouse.plans.staging import length_rules, null_rules, staged_rows
from tallyhouse.schemas import FEEDS, ORDERS, Feed
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_lines import FILE_KEY, file_headers

# Duplicates of an order that match on these columns are harmless, even if their name columns differ.
ORDER_CONTENT_COLUMNS = [
    "date_time",
    "city_id",
    "customer_id",
    "item_id",
    "quantity",
    "payment_amount",
    "status",
]


def audit_files(lines: DataFrame) -> DataFrame:
    """Return blank and malformed line counts and header schema drift for each delivered CSV file."""
    feed_by_file = {
        name: feed for feed in FEEDS for name in (feed.export_file, feed.increment_file)
    }
    layouts = create_map(
        *(
            part
            for name, feed in feed_by_file.items()
            for part in (lit(name), _layout(feed))
        )
    )
    lines = lines.filter(col("file_name").isin(list(feed_by_file)))
    files = (
        file_headers(lines)
        .withColumn("layout", layouts[col("file_name")])
        .selectExpr(
            *FILE_KEY,
            "IF(layout.has_header, header_row, NULL) AS header_row",
            "IF(layout.has_header, width, array_size(layout.columns)) AS width",
            "IF(layout.has_header, coalesce(names, array()), layout.columns) AS names",
            "layout.columns AS expected",
        )
    )
    files = materialize(files)
    flagged = spread_join(
        lines, files.drop("names", "expected"), FILE_KEY, "inner"
    ).select(
        *FILE_KEY,
        expr("NOT row_no <=> header_row AS is_data"),
        expr("line_text = '' AS is_blank"),
        (array_size(split_record(col("line_text"))) == col("width")).alias("fits"),
    )
    counts = flagged.groupBy(*FILE_KEY).agg(
        expr("count_if(is_data) AS data_lines"),
        expr("count_if(is_data AND is_blank) AS blank_lines"),
        expr("count_if(is_data AND NOT is_blank AND fits IS NOT TRUE) AS broken_lines"),
    )
    return counts.join(files, FILE_KEY).selectExpr(
        "delivery AS run_id",
        "file_name",
        "data_lines",
        "blank_lines",
        "broken_lines",
        "sort_array(array_except(expected, names)) AS missing_columns",
        "sort_array(array_except(names, expected)) AS unknown_columns",
    )


def build_run_plan(
    orders: DataFrame, activity: DataFrame, research: DataFrame, weekday: int = TUESDAY
) -> DataFrame:
    """For each business date in the span of the increments' `orders`: what came, and what the daily job will do."""
    feeds = {"order_rows": orders, "activity_rows": activity, "research_rows": research}
    business_date = expr("batch_date AS business_date")
    counts = [
        df.groupBy(business_date).agg(count("*").alias(name))
        for name, df in feeds.items()
    ]
    plan = fill_missing_days(counts[0], "business_date")
    for feed_counts in counts[1:]:
        plan = plan.join(feed_counts, "business_date", "left")
    return plan.fillna(0).selectExpr(
        "*",
        f"""CASE WHEN order_rows = 0 THEN 'fail'
                 WHEN weekday(business_date) = {weekday} THEN 'load_and_retention'
                 ELSE 'load'
            END AS action""",
    )


def find_constraint_violations(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per delivered order and column that fails a not-null, length or calendar date check."""
    rules = [
        *((name, "null", condition) for name, condition in null_rules(ORDERS).items()),
        *(
            (name, "too_long", condition)
            for name, condition in length_rules(ORDERS).items()
        ),
        ("date_time", NO_CALENDAR_DAY, "date_time IS NOT NULL AND date_id IS NULL"),
    ]
    invalid_orders = with_date_id(orders, calendar).filter(
        " OR ".join(f"({condition})" for *_, condition in rules)
    )
    stack_args = ", ".join(
        f"'{name}', '{rule}', {condition}" for name, rule, condition in rules
    )
    stack_expr = f"stack({len(rules)}, {stack_args}) AS (column_name, rule, broken)"
    return (
        invalid_orders.selectExpr("source", "row_no", stack_expr)
        .filter("broken")
        .drop("broken")
    )


def find_duplicate_ids(orders: DataFrame) -> DataFrame:
    """Return duplicated order ids with their counts of occurrences, deliveries and content variants."""
    orders_with_id = orders.filter("uniq_id IS NOT NULL")
    # Duplicates are rare. Finding them by id first keeps all other rows out of the distinct counts.
    duplicate_ids = materialize(
        orders_with_id.groupBy("uniq_id").count().filter("count > 1").select("uniq_id")
    )
    occurrences = orders_with_id.select(
        "uniq_id", "load_order", "row_no", *ORDER_CONTENT_COLUMNS
    )
    return (
        spread_join(occurrences, duplicate_ids, ["uniq_id"], "left_semi")
        .groupBy("uniq_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("load_order").alias("deliveries"),
            count_distinct(struct(*ORDER_CONTENT_COLUMNS)).alias("variants"),
        )
    )


def key_conflicts(orders: DataFrame) -> DataFrame:
    """Return sale keys shared by multiple valid orders in one delivery, with the row number that a load keeps."""
    return (
        staged_rows(orders, ORDERS)
        .filter(is_due())
        .groupBy(
            "source",
            day_of().alias("sale_day"),
            "item_id",
            "customer_id",
            "city_id",
            "delivery",
        )
        .agg(
            count("*").alias("orders"),
            count_if(is_refund()).alias("refunds"),
            F.max("row_no").alias("winning_row_no"),
        )
        .filter("orders > 1")
        .drop("delivery")
    )


def profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute each feed column's null count, exact distinct count and maximum string length per `batch_date`."""
    stack_args = ", ".join(
        f"'{name}', {dtype == 'string'}, string({name})"
        for name, dtype in feed.columns.items()
    )
    unpivoted = df.selectExpr(
        "batch_date",
        f"stack({len(feed.columns)}, {stack_args}) AS (column_name, is_text, value)",
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("batch_date", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(IF(is_text, char_length(value), NULL)) AS max_length"),
        )
    )


def _layout(feed: Feed) -> Column:
    return expr(
        f"struct({feed.has_header} AS has_header, split('{','.join(feed.columns)}', ',') AS columns)"
    )
