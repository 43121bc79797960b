"""Deduplicate and validate delivered rows for staging.

Each delivery is deduplicated to the first row per id before validation, so a later duplicate
never replaces an invalid first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.operators.repeats import flag_possible_duplicates
from tallyhouse.operators.skew import over_groups
from tallyhouse.schemas import EXPORT, INCREMENT, STREAM, Feed

REPEATED = "repeated"
EXPORT_LOTS = 8


def null_rules(feed: Feed) -> dict[str, str]:
    """Map each required column to a SQL predicate that is true when it is null."""
    return {name: f"{name} IS NULL" for name in feed.required}


def length_rules(feed: Feed) -> dict[str, str]:
    """Map each length-limited column to a SQL predicate that is true when it exceeds its limit."""
    return {
        name: f"char_length({name}) > {limit}"
        for name, limit in feed.max_lengths.items()
    }


def first_violated_rule(feed: Feed) -> Column:
    """Return the first rule that a row violates, such as 'null_city_id' or 'too_long_status', or null."""
    cases = [
        f"WHEN {condition} THEN '{rule_type}_{name}'"
        for rule_type, rules in (
            ("null", null_rules(feed)),
            ("too_long", length_rules(feed)),
        )
        for name, condition in rules.items()
    ]
    return expr(f"CASE {' '.join(cases)} END" if cases else "string(NULL)")


def dedup_key(feed: Feed) -> list[str]:
    """Return the deduplication key columns. All null ids in a delivery count as one id."""
    return [feed.id_column, "delivery", "source"]


def staged_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the deduplicated, valid rows, for callers that do not need the rejected ones."""
    validated = rows.withColumn("_is_valid", first_violated_rule(feed).isNull())
    return (
        first_row_per_group(validated, dedup_key(feed), ["row_no"])
        .filter("_is_valid")
        .drop("_is_valid")
    )


def classify_rows(
    rows: DataFrame, feed: Feed, row_count: int | None = None
) -> DataFrame:
    """Return all `rows` with a rejection `reason`, which is null for rows that staging accepts."""
    if "reason" not in rows.columns:
        rows = rows.selectExpr("*", "string(NULL) AS reason")
    if feed.id_column is None:
        return rows.withColumn("reason", coalesce("reason", first_violated_rule(feed)))
    first_parsed_row_no = expr("min(IF(reason IS NULL, row_no, NULL))")
    with_first_row_no = over_groups(
        rows, dedup_key(feed), row_count=row_count, _first=first_parsed_row_no
    )
    flagged = with_first_row_no.selectExpr("*", "row_no = _first AS is_first")
    return flagged.withColumn(
        "reason", coalesce("reason", rejection_reason(feed))
    ).drop("_first", "is_first")


def split_clean_and_suspect(
    rows: DataFrame, feed: Feed, duplicate_filter: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into clean rows, with a null `reason`, and suspect rows that need `classify_rows`.

    If the feed has ids, `duplicate_filter` is the result of `build_duplicate_filter` on its `dedup_key`.
    Every occurrence of a duplicated id is suspect.
    """
    if "reason" not in rows.columns:
        rows = rows.selectExpr("*", "string(NULL) AS reason")
    is_suspect = coalesce("reason", first_violated_rule(feed)).isNotNull()
    if duplicate_filter is not None:
        rows = flag_possible_duplicates(
            rows, dedup_key(feed), duplicate_filter, "_may_repeat"
        )
        is_suspect = is_suspect | col("_may_repeat")
    clean = rows.filter(~is_suspect).withColumn("reason", expr("string(NULL)"))
    return clean.drop("_may_repeat"), rows.filter(is_suspect).drop("_may_repeat")


def rejection_reason(feed: Feed) -> Column:
    """Return the reason staging rejects a row, or null if it is accepted. Requires an `is_first` column."""
    has_id = (
        f"{feed.id_column} IS NOT NULL" if feed.id_column in feed.required else "true"
    )
    return when(expr(f"NOT is_first AND {has_id}"), REPEATED).otherwise(
        first_violated_rule(feed)
    )


def with_lot_partition(rows: DataFrame) -> DataFrame:
    """Add the `lot` partition column, derived from the row's delivery.

    Increments and micro-batches are partitioned by business date, and exports are hashed into a fixed
    number of buckets, so the directory count grows with days rather than runs. Any other source
    gets a single partition.
    """
    return rows.selectExpr(
        "*",
        f"""CASE WHEN source = '{STREAM}' THEN concat_ws('-', source, batch_date)
                 WHEN source NOT IN ('{EXPORT}', '{INCREMENT}') THEN source
                 WHEN source = '{INCREMENT}' AND batch_date IS NOT NULL THEN string(batch_date)
                 ELSE source || '-' || pmod(hash(delivery), {EXPORT_LOTS})
            END AS lot""",
    )


def deduplicate_records(rows: DataFrame) -> DataFrame:
    """Keep the row with the lowest `row_no` per non-null `uniq_id` across deliveries, without validation.

    If there is a `source` column, export rows take precedence over increment rows.
    """
    export_first = [col("source") != EXPORT] if "source" in rows.columns else []
    return first_row_per_group(
        rows.filter("uniq_id IS NOT NULL"), ["uniq_id"], [*export_first, "row_no"]
    )
