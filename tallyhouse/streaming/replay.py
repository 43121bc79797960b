"""Replay stored tables through a streaming job to backfill history or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently, default_settings, estimated_bytes
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming.feeds import read_stream
from tallyhouse.warehouse import Warehouse

BYTES_PER_STATE_PARTITION = 256 << 20


def landing_folder(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/_landing/{table.name}"


def split_into_slices(df: DataFrame, num_slices: int) -> list[DataFrame]:
    """Split `df` into `num_slices` consecutive `row_no` ranges with similar row counts."""
    (quantiles,) = df.agg(
        percentile_approx("row_no", [i / num_slices for i in range(num_slices)], 100)
    ).first()
    bounds = [-(2**63), *(quantiles or [0] * num_slices)[1:], 2**63]
    return [
        df.filter(f"row_no BETWEEN {low} AND {high - 1}")
        for low, high in pairwise(bounds)
    ]


def replay(
    warehouse: Warehouse,
    start: Callable[..., StreamingQuery],
    data: Dataset,
    tables: Sequence[Table],
    slices: int = 2,
) -> Warehouse:
    """Write `tables` to their landing folders one slice at a time, running the job to completion after each.

    `start` takes the warehouse and one stream per table. Every slice after the first is processed
    by a job that has restarted from its checkpoint.
    """
    # The state partition count is fixed on the job's first start, and each partition adds per-batch overhead.
    total_bytes = sum(estimated_bytes(data.read(table)) for table in tables)
    state_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_STATE_PARTITION,
    )
    folders = [landing_folder(warehouse, table) for table in tables]
    for slice_dfs in zip(
        *(split_into_slices(data.read(table), slices) for table in tables), strict=True
    ):
        writes = zip(slice_dfs, folders, strict=True)
        run_concurrently(
            warehouse.spark,
            *(partial(df.write.parquet, folder, "append") for df, folder in writes),
        )
        streams = (
            read_stream(warehouse.spark, *source)
            for source in zip(folders, tables, strict=True)
        )
        with default_settings(
            warehouse.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        ):
            query = start(warehouse, *streams)
        query.awaitTermination()
    return warehouse
