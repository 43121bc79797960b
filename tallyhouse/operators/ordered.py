"""Running totals, lag/lead values and as-of joins over groups of any size.

A window processes each group in a single task, which fails on a hot key such as a guest account with
a third of all orders. Such groups are range-partitioned instead. Each range is windowed separately,
and the results are combined using one summary row per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import detect_hot_keys
from tallyhouse.scratch import materialize

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningMeasure:
    """An ordered window calculation on `value` that can be split across range partitions.

    `over` evaluates it over an ordered window, `summary` aggregates a range to the single value
    other ranges need, and `combine` merges a range's local result with the carry from other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Column
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> RunningMeasure:
    """Return a measure that sums `value` over the group's preceding rows, giving 0 for the first row."""
    return RunningMeasure(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows(window)), lit(0)
        ),
        summary=F.sum(value),
        combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def previous_non_null(value: Column) -> RunningMeasure:
    """Return a measure for the last non-null `value` in the group's preceding rows."""
    return RunningMeasure(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=max_by(value, when(value.isNotNull(), col("_place"))),
        combine=coalesce,
    )


def next_value(value: Column) -> RunningMeasure:
    """Return a measure for the `value` of the group's next row. `value` must not be null."""
    return RunningMeasure(
        value,
        over=lambda column, window: lead(column).over(window),
        summary=min_by(value, "_place"),
        combine=coalesce,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    keys_like: DataFrame | None = None,
    **measures: RunningMeasure,
) -> DataFrame:
    """Add one column per measure, computed over rows partitioned by `keys` and sorted by `order`.

    Hot keys use `scan_in_ranges` and all others use a regular window. If given, `keys_like` is used
    for hot key detection; it should have the same hot keys as `rows` and be cheaper to compute.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    window_exprs = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    if keys_like is None:
        keys_like = rows = materialize(rows)
    is_hot = detect_hot_keys(keys_like, keys)
    if is_hot is None:
        return rows.withColumns(window_exprs)
    if rows is not keys_like:
        rows = materialize(rows)
    return (
        rows.filter(~is_hot)
        .withColumns(window_exprs)
        .union(scan_in_ranges(rows.filter(is_hot), keys, order, **measures))
    )


def scan_in_ranges(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: RunningMeasure
) -> DataFrame:
    """Run a range-partitioned `scan` over a few large groups, or over all rows if `keys` is empty.

    Rows that tie on `order` stay in the same range, so the last sort column should be nearly unique.
    """
    # Range boundaries are sampled. Materialize so that both reads below see the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "0 AS _all",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    ).withColumn("_group", struct("_all", *keys))

    summaries = partitioned.groupBy("_group", "_range").agg(
        *(m.summary.alias(name) for name, m in measures.items())
    )
    group_window = Window.partitionBy("_group")
    carry_values = summaries.select(
        "_group",
        "_range",
        count("*").over(group_window).alias("_ranges"),
        *(
            m.over(col(name), group_window.orderBy("_range")).alias(f"_outside_{name}")
            for name, m in measures.items()
        ),
    ).filter("_ranges > 1")

    # Only a range's first and last groups can cross its boundaries, so at most two rows per range are broadcast.
    joined = partitioned.join(broadcast(carry_values), ["_group", "_range"], "left")
    local_window = Window.partitionBy("_range", *keys).orderBy("_place")
    return joined.select(
        *rows.columns,
        *(
            m.combine(m.over(m.value, local_window), col(f"_outside_{name}")).alias(
                name
            )
            for name, m in measures.items()
        ),
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    match: str,
    prefer: Sequence[Column],
) -> DataFrame:
    """Join each row to the latest event with the same keys at or before its timestamp, as the struct `match`.

    Timestamp ties go to the last event when sorted by `prefer`, which refers to fields of `match`.
    Rows with a null key, a null timestamp or no matching event get null. Both sides are unioned
    into a single timeline, which avoids a many-to-many join of rows and events.
    """
    payload = struct(*(name for name in events.columns if name not in keys))
    valid_events = events.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, payload.alias(match)
    )
    timeline = rows.unionByName(valid_events, allowMissingColumns=True)
    is_left_row = col(match).isNull()
    order = [time_col, is_left_row, *prefer, xxhash64(*rows.columns)]
    matched = scan(timeline, keys, order, _latest=previous_non_null(col(match)))
    return matched.filter(is_left_row).select(
        *rows.columns, col("_latest").alias(match)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
