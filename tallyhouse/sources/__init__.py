"""Delivery sources: run folders of CSV files, an archive of raw CSV lines, or typed Parquet tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import FileSystem, glob_literal
from tallyhouse.schemas import ORDERS, Feed
from tallyhouse.sources.csv_lines import LineTable
from tallyhouse.sources.dataset import CSV_LINES, Dataset
from tallyhouse.sources.run_folders import RunFolders


class Deliveries(Protocol):
    def rows(
        self,
        feed: Feed,
        source: str | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the feed's rows with lineage, optionally filtered to one `source` or the increments for `days`.

        Sources that can encounter unreadable rows add a `reason` column, which is null for rows read successfully.
        """

    def required_files(
        self, source: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return each delivery's required files, filtered as in `rows`, with the `DELIVERY_FILES` schema minus `lot`."""


def open_deliveries(
    spark: SparkSession,
    path: str,
    run_id: str | None = None,
    business_date: date | None = None,
) -> Deliveries:
    """Detect the source format at `path` and return a reader for its deliveries, optionally limited to `run_id`."""
    if path.endswith(f"/{CSV_LINES.name}.parquet"):
        lines_df = Dataset(spark, path.rpartition("/")[0]).read(CSV_LINES)
        return LineTable(
            lines_df if run_id is None else lines_df.filter(lines_df.run_id == run_id)
        )
    tables_dir = path if run_id is None else f"{path}/{run_id}"
    if FileSystem(spark, tables_dir).glob(
        f"{glob_literal(tables_dir)}/{ORDERS.name}*.parquet"
    ):
        return Dataset(spark, tables_dir, may_lack_feeds=True)
    return RunFolders(spark, path, run_id, business_date)
