"""Top-N selection per group and membership checks against another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.session import estimated_bytes, is_small

# Up to this size, using the full id set is faster than prefiltering it.
SMALL_ID_SET_BYTES = 256 << 10

Names = Sequence[str]
Expressions = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Expressions, order: Expressions, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so even
    the largest group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Expressions, order: Expressions
) -> DataFrame:
    """Return the first row of each group. Null keys form a group like any other."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def flag_members(
    df: DataFrame, members: DataFrame, keys: Names, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `keys` are in `members`, which must be unique on `keys`."""
    flagged_keys = members.select(*keys, lit(True).alias(flag_col))
    return df.join(flagged_keys, list(keys), "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def prefilter_ids(ids: DataFrame, id_col: str, batch: DataFrame) -> DataFrame:
    """Select `id_col` from `ids`, keeping only the values in `batch` if the batch is comparatively small.

    This lets a small batch be looked up in a larger dimension without shuffling or broadcasting the dimension.
    """
    ids = ids.select(id_col)
    batch_ids = batch.select(id_col)
    is_large = not is_small(ids) or estimated_bytes(ids) > max(
        SMALL_ID_SET_BYTES, estimated_bytes(batch_ids)
    )
    return (
        ids.join(broadcast(batch_ids), id_col, "left_semi")
        if is_large and is_small(batch_ids)
        else ids
    )
