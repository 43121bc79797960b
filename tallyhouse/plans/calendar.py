"""Build the calendar dimension and join orders and sales to it.

The calendar has one row per day, under 37,000 per century regardless of sales volume, so it is
always broadcast. Shuffling by day would send an entire incremental batch to one task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, date_add, lit

from tallyhouse.functions.times import day_of, explode_date_range, week_start
from tallyhouse.schemas import CALENDAR, SALES, Table


def calendar_rows(days: DataFrame) -> DataFrame:
    """Build a calendar row for each `date_actual`, using ISO weeks (Monday to Sunday) and calendar years."""
    return days.selectExpr(
        "year(date_actual) * 10000L + month(date_actual) * 100 + day(date_actual) AS date_id",
        "date_actual",
        "weekofyear(date_actual) AS week_of_year",
        "trunc(date_actual, 'week') AS first_day_of_week",
        "trunc(date_actual, 'week') + 6 AS last_day_of_week",
        "year(date_actual) AS year_actual",
    )


def calendar_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    return calendar_rows(
        spark.range(1).select(
            explode_date_range(lit(start), lit(end)).alias("date_actual")
        )
    )


def missing_weeks(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the calendar rows needed to complete the week of each order date missing from `calendar`."""
    order_days = orders.select(day_of().alias("date_actual")).dropna().distinct()
    week_starts = (
        not_in_calendar(order_days, calendar)
        .select(week_start("date_actual").alias("monday"))
        .distinct()
    )
    days = week_starts.select(
        explode_date_range("monday", date_add("monday", 6)).alias("date_actual")
    )
    return calendar_rows(not_in_calendar(days, calendar))


def not_in_calendar(days: DataFrame, calendar: DataFrame) -> DataFrame:
    return days.join(
        broadcast(calendar.select("date_actual")), "date_actual", "left_anti"
    )


def with_date_id(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `sale_day` and its `date_id`. Orders on dates missing from the calendar are kept with a null id."""
    days = broadcast(calendar.selectExpr("date_actual AS sale_day", "date_id"))
    return orders.withColumn("sale_day", day_of()).join(days, "sale_day", "left")


def dated_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join sales to the calendar on `date_id`, adding the date as `sale_day`."""
    return sales.join(
        broadcast(calendar.selectExpr("date_id", "date_actual AS sale_day")), "date_id"
    )


def stored_sales(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return `dated_sales` for the whole mart, given the `read` method of its warehouse or folder."""
    return dated_sales(read_table(SALES), read_table(CALENDAR))
