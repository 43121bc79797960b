"""Customer acquisition, retention and churn reports.

Purchases are first aggregated to one row per customer and day, week or month. This bounds each
customer's window partition by the number of calendar periods, regardless of order volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
    median,
    min_by,
    months_between,
    product,
)

from tallyhouse.functions.money import revenue, total
from tallyhouse.functions.times import month_start, week_start
from tallyhouse.operators.ordered import scan_in_ranges, preceding_sum
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.schemas import TOTAL
from tallyhouse.scratch import materialize

SCORE_LEVELS = 5
# Ranking expression for each RFM score. Higher values are better.
SCORE_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "purchase_days",
    "m_score": "spend",
}


def monthly_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, through the latest month with a purchase."""
    customer_months = purchases.select(
        "customer_id", month_start("sale_day").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    active_counts = materialize(
        customer_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = active_counts.filter("month = cohort_month").withColumn(
        "last_month", active_counts.agg(F.max("month")).scalar()
    )
    cohort_spine = cohorts.selectExpr(
        "cohort_month",
        "count AS cohort_size",
        "explode(sequence(0, int(months_between(last_month, cohort_month)))) AS months_since",
    )
    return (
        cohort_spine.withColumn("month", add_months("cohort_month", "months_since"))
        .join(active_counts, ["cohort_month", "month"], "left")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "coalesce(count, 0) AS active_customers",
        )
        .withColumn("retention_rate", expr("active_customers / cohort_size"))
    )


def weekly_lifecycle(purchases: DataFrame) -> DataFrame:
    """Count first-time, retained and returned buyers per week, plus the previous week's buyers who lapsed."""
    customer_weeks = purchases.select(
        "customer_id", week_start("sale_day").alias("week_start")
    ).distinct()
    previous_week = lag("week_start").over(
        Window.partitionBy("customer_id").orderBy("week_start")
    )
    counts = (
        customer_weeks.withColumn("days_away", datediff("week_start", previous_week))
        .groupBy("week_start")
        .agg(
            expr("count(*) AS active"),
            expr("count_if(days_away IS NULL) AS first_time"),
            expr("count_if(days_away = 7) AS retained"),
            expr("count_if(days_away > 7) AS returned"),
        )
    )
    weekly_counts = materialize(
        fill_missing_days(counts, "week_start", step=7).fillna(0)
    )
    previous_week_counts = weekly_counts.selectExpr(
        "week_start + 7 AS week_start", "active AS active_before"
    )
    return weekly_counts.join(previous_week_counts, "week_start", "left").selectExpr(
        *weekly_counts.columns, "coalesce(active_before, 0) - retained AS lapsed"
    )


def purchase_profiles(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's `recency_days`, `purchase_days` and `spend` from purchases on or before `as_of`."""
    by_customer_day = purchases.filter(col("sale_day") <= as_of).groupBy(
        "customer_id", "sale_day"
    )
    return (
        by_customer_day.agg(F.sum(revenue()).alias("spend"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sale_day")).alias("recency_days"),
            count("*").alias("purchase_days"),
            total("spend").alias("spend"),
        )
    )


def rfm_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Add RFM scores from 1 to 5 to purchase profiles, based on the exact fraction of customers ranked strictly lower.

    Only distinct values are ranked, giving a lower bound for each score level (at most 15 thresholds).
    Customers are scored by comparison with these thresholds, which avoids a join.
    """
    profiles = materialize(purchase_profiles(purchases, as_of))
    stack_args = ", ".join(
        f"'{score}', CAST({expression} AS {TOTAL})"
        for score, expression in SCORE_EXPRESSIONS.items()
    )
    unpivoted = profiles.selectExpr(
        f"stack({len(SCORE_EXPRESSIONS)}, {stack_args}) AS (score, value)"
    )
    value_counts = unpivoted.groupBy("score", "value").count()
    ranked = scan_in_ranges(
        value_counts, ["score"], ["value"], worse=preceding_sum(col("count"))
    )
    level = expr(f"1 + {SCORE_LEVELS} * worse DIV {max(profiles.count(), 1)} AS level")
    thresholds = (
        ranked.groupBy("score", level).agg(F.min("value").alias("lowest")).collect()
    )

    def build_score_expr(score: str) -> str:
        level_exprs = [
            f"IF({SCORE_EXPRESSIONS[score]} >= {row.lowest}BD, {row.level}, 1)"
            for row in thresholds
            if row.score == score
        ]
        return f"array_max(array({', '.join(['1', *level_exprs])})) AS {score}"

    return profiles.selectExpr("*", *map(build_score_expr, SCORE_EXPRESSIONS))


def repurchase_gaps(purchases: DataFrame) -> DataFrame:
    """Summarize the days between consecutive purchase dates for each customer with at least two such dates."""
    customer_days = purchases.select("customer_id", "sale_day").distinct()
    previous_day = lag("sale_day").over(
        Window.partitionBy("customer_id").orderBy("sale_day")
    )
    gaps = customer_days.withColumn("gap", datediff("sale_day", previous_day)).dropna(
        subset="gap"
    )
    return gaps.groupBy("customer_id").agg(
        expr("count(*) + 1 AS purchase_days"),
        min_by("gap", "sale_day").alias("first_gap"),
        F.min("gap").alias("shortest_gap"),
        F.max("gap").alias("longest_gap"),
        median("gap").alias("median_gap"),
    )


def second_purchase_curves(
    purchases: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate the fraction of each monthly cohort that repurchases within `days` of the first purchase.

    Uses the Kaplan-Meier estimator: customers who have not repurchased by `as_of` are right-censored,
    so recent cohorts are not penalized for a shorter observation period. `as_of` defaults to the
    latest purchase date, so that all purchases are included.
    """
    cutoff_date = lit(as_of) if as_of else _last_purchase_day(purchases)
    customer_days = (
        purchases.filter(col("sale_day") <= cutoff_date)
        .select("customer_id", "sale_day")
        .distinct()
    )
    first_two_days = top_n_per_group(
        customer_days, ["customer_id"], ["sale_day"], 2, "visit"
    )
    second_day = F.max(expr("IF(visit = 2, sale_day, NULL)"))
    durations = first_two_days.groupBy("customer_id").agg(
        month_start(F.min("sale_day")).alias("cohort_month"),
        datediff(coalesce(second_day, cutoff_date), F.min("sale_day")).alias("days"),
        second_day.isNotNull().alias("has_returned"),
    )
    event_counts = durations.groupBy("cohort_month", "days").agg(
        expr("count(*) AS leaving"), expr("count_if(has_returned) AS returned")
    )
    cohort_window = Window.partitionBy("cohort_month")
    survival_probability = product(expr("1 - returned / waiting")).over(
        cohort_window.orderBy("days")
    )
    return event_counts.withColumn(
        "waiting", F.sum("leaving").over(cohort_window.orderBy(desc("days")))
    ).select(
        "cohort_month",
        "days",
        "waiting",
        "returned",
        (1 - survival_probability).alias("returned_share"),
    )


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Break down the month-over-month change in purchase revenue by customer behavior.

    `revenue` equals `previous_revenue` plus gains from `new`, `returned` and `grown` customers, minus
    losses from `shrunk` and `lapsed` customers. A month is included if it or the previous month has a
    purchase. Output ends at the latest month with a purchase, to avoid reporting churn beyond the data.
    """
    by_customer_month = purchases.groupBy(
        "customer_id", month_start("sale_day").alias("month_start")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    monthly_spend = by_customer_month.agg(total(revenue()).alias("spend")).withColumns(
        {
            "months_away": months_between(
                "month_start", lag("month_start").over(customer_window)
            ),
            "change": col("spend") - lag("spend").over(customer_window),
            "stays": lead("month_start")
            .over(customer_window)
            .eqNullSafe(add_months("month_start", 1)),
        }
    )
    # Each customer-month is exploded into two rows: one for its own month and one as the next month's baseline.
    component_exprs = {
        "previous_revenue": "IF(is_next, spend, 0)",
        "new": "IF(NOT is_next AND months_away IS NULL, spend, 0)",
        "returned": "IF(NOT is_next AND months_away > 1, spend, 0)",
        "grown": "IF(NOT is_next AND months_away = 1, greatest(change, 0), 0)",
        "shrunk": "IF(NOT is_next AND months_away = 1, greatest(-change, 0), 0)",
        "lapsed": "IF(is_next AND NOT stays, spend, 0)",
        "revenue": "IF(is_next, 0, spend)",
    }
    return (
        monthly_spend.withColumn("is_next", expr("explode(array(false, true))"))
        .groupBy(expr("add_months(month_start, int(is_next)) AS month_start"))
        .agg(
            *(
                total(expr(expression)).alias(name)
                for name, expression in component_exprs.items()
            )
        )
        .filter(col("month_start") <= _last_purchase_day(purchases))
    )


def _last_purchase_day(purchases: DataFrame) -> Column:
    (day,) = purchases.selectExpr("string(max(sale_day))").first()
    return lit(day).cast("date")
