"""Gap filling for date series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, map_from_entries, struct

from tallyhouse.functions.times import explode_date_range


def fill_missing_days(
    series: DataFrame, date_col: str, keys: Sequence[str] = (), step: int = 1
) -> DataFrame:
    """Add null-valued rows for dates missing between each group's first and last date, at intervals of `step` days.

    `series` must have at most one row per `keys` and date, so each group is bounded by the calendar
    and can be collected into one row. This avoids recomputing `series` just to find its date range.
    """
    values = struct(
        *(name for name in series.columns if name != date_col and name not in keys)
    )
    groups = series.groupBy(*keys).agg(
        F.min(date_col).alias("_first"),
        F.max(date_col).alias("_last"),
        map_from_entries(collect_list(struct(date_col, values))).alias("_by_day"),
    )
    days = groups.select(
        *keys, "_by_day", explode_date_range("_first", "_last", step).alias(date_col)
    )
    return days.selectExpr(*keys, date_col, f"_by_day[{date_col}] AS _values").select(
        *keys, date_col, "_values.*"
    )
