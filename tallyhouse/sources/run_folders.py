"""Read CSV deliveries from `<root>/<run id>/<file name>`, one folder per delivery.

An export folder contains `user_order_log.csv`, `user_activity_log.csv`, `customer_research.csv`
and `price_log.csv`. An increment folder contains the first three with an `_inc.csv` suffix. Its name must
start with its business date, e.g. `2025-12-30` or `2025-12-30_a81f`, unless that date is passed explicitly.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import DataError
from tallyhouse.files import FileSystem, glob_literal
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.skew import spread_join
from tallyhouse.schemas import EXPORT, INCREMENT, LINEAGE, Feed, omit_columns
from tallyhouse.sources.csv_lines import (
    FILE_KEY,
    KNOWN_FILES,
    parse_lines,
    required_files,
)

log = logging.getLogger(__name__)

# Large files are split across tasks by block. The line number is the scaled block offset plus the row index
# within the task. A task reads about one block of bytes, so the index never reaches the next block's range.
_LINE_NUMBER = "_metadata.file_block_start * 1024 + monotonically_increasing_id() % shiftleft(1L, 33)"
_PATH = "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/')"


@dataclass(frozen=True)
class DeliveredFile:
    path: str
    run_id: str
    name: str
    batch_date: date | None

    @property
    def source(self) -> str:
        return EXPORT if self.batch_date is None else INCREMENT


@dataclass(frozen=True)
class RunFolders:
    """Reader for all run folders under `root`, or for a single `run_id` with an optional `business_date`."""

    spark: SparkSession
    root: str
    run_id: str | None = None
    business_date: date | None = None

    def files(
        self,
        names: Collection[str],
        source: str | None = None,
        days: Collection[date] | None = None,
    ) -> list[DeliveredFile]:
        """List the files matching `names` in load order: exports, then increments by date, with ties broken by run id.

        When `days` is given, only the folders for those increments are scanned.
        """
        if self.run_id is not None:
            folder_glob = glob_literal(self.run_id)
        else:
            folder_glob = "*" if days is None else f"{{{','.join(map(str, days))}}}*"
        source = source if days is None else INCREMENT
        names = [name for name in names if source in (None, _source_of(name))]
        pattern = f"{glob_literal(self.root)}/{folder_glob}/{{{','.join(names)}}}"
        candidates = map(
            self._describe,
            FileSystem(self.spark, self.root).glob(pattern) if names else (),
        )
        matches = [
            file
            for file in candidates
            if file and (days is None or file.batch_date in days)
        ]
        return sorted(
            matches,
            key=lambda file: (file.batch_date or date.min, file.run_id, file.name),
        )

    def lines(self, files: list[DeliveredFile]) -> DataFrame:
        """Read all lines of `files`, including blank ones, and add lineage columns."""
        text_df = self.spark.read.schema("line_text string").text(
            [glob_literal(file.path) for file in files]
        )
        numbered_df = text_df.selectExpr(
            f"element_at({_PATH}, -2) AS delivery",
            f"element_at({_PATH}, -1) AS file_name",
            f"{_LINE_NUMBER} AS row_no",
            "line_text",
        )
        return spread_join(numbered_df, self._lineage(files), FILE_KEY, "inner")

    def rows(
        self,
        feed: Feed,
        source: str | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the feed's rows with lineage, optionally filtered to one `source` or the increments for `days`."""
        return parse_lines(self.lines(self.files(feed.files, source, days)), feed)

    def required_files(
        self, source: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the selected deliveries' required files, ignoring folders with no known files."""
        return required_files(self._lineage(self.files(KNOWN_FILES, source, days)))

    def _describe(self, path: str) -> DeliveredFile | None:
        run_id, name = path.split("/")[-2:]
        if _source_of(name) == EXPORT:
            return DeliveredFile(path, run_id, name, None)
        if self.run_id is not None and self.business_date is not None:
            return DeliveredFile(path, run_id, name, self.business_date)
        with suppress(ValueError):
            if date_match := re.match(r"\d{4}-\d{2}-\d{2}", run_id):
                return DeliveredFile(
                    path, run_id, name, date.fromisoformat(date_match[0])
                )
        message = f"{path} is an increment, but its folder's name does not start with a business date"
        if self.run_id is not None:
            raise DataError(message)
        log.warning("%s, so it is left out", message)
        return None

    def _lineage(self, files: list[DeliveredFile]) -> DataFrame:
        records = [
            (file.run_id, file.source, file.batch_date, index, file.name)
            for index, file in enumerate(files)
        ]
        return create_literal_df(
            self.spark,
            {**omit_columns(LINEAGE, "row_no"), "file_name": "string"},
            records,
        )


def _source_of(file_name: str) -> str:
    return INCREMENT if file_name.endswith("_inc.csv") else EXPORT
