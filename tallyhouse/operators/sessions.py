"""Sessionization of timestamped events.

A span is a run of one key's events with no long inactivity gap, stored as `session_start`, `session_end`
and any measures. Events are pre-aggregated into at most one span per gap-sized time bucket, so with a
30-minute gap the window that merges spans sees at most 48 rows per key and day, even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.times import time_bucket


def aggregate_time_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Aggregate `measures` into one span per key and time bucket. Events in a bucket are less than `gap` apart."""
    return (
        events.groupBy(*keys, time_bucket(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *measures,
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart into sessions, aggregating `measures`."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("session_start") - max_previous_end <= lit(gap), 0
    ).otherwise(1)
    return (
        spans.withColumn("_opens", new_session_flag)
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *measures,
        )
        .drop("_session")
    )
