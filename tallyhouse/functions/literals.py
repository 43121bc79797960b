"""Convert Python values to SQL literals or small DataFrames."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from tallyhouse.schemas import Columns, to_ddl


def quoted(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_literals(column: str, values: Collection[str]) -> Column:
    """Build an IN predicate without the per-value JVM call that `isin` makes."""
    return expr(
        f"{column} IN ({', '.join(map(quoted, sorted(values)))})" if values else "false"
    )


def create_literal_df(
    spark: SparkSession, columns: Columns, records: Sequence[tuple]
) -> DataFrame:
    """Create a single-partition DataFrame. Unlike with `createDataFrame`, reading it starts no Python workers."""
    record_dicts = [dict(zip(columns, record, strict=True)) for record in records]
    records_json = json.dumps(record_dicts, default=lambda value: value.isoformat())
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{to_ddl(columns)}>>"))
    )
