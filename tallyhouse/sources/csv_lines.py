"""Parse the raw lines of delivered CSV files into typed rows.

Each line has lineage columns, `file_name` and `line_text`. A file consists of the lines with the same `delivery`
and `file_name`, ordered by `row_no`. Each file is parsed using its own header, so columns may be reordered,
missing or unknown. A malformed line is kept with a rejection `reason` instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tallyhouse.functions.csv_text import field_text, parse_value, split_record, unquote
from tallyhouse.operators.skew import spread_join
from tallyhouse.schemas import EXPORT, FEEDS, INCREMENT, LINEAGE, Feed
from tallyhouse.scratch import materialize

FILE_KEY = ["delivery", "file_name"]
RUN_KEY = ["delivery", "source", "batch_date"]
KNOWN_FILES = [name for feed in FEEDS for name in feed.files]


@dataclass(frozen=True)
class LineTable:
    """Run folders archived as a table with one row per line, globally ordered by `line_id`.

    A run without lines has no rows in the archive, so `announced` can list the delivered runs by `RUN_KEY`.
    """

    table: DataFrame
    announced: DataFrame | None = None

    def lines(self) -> DataFrame:
        return self.table.selectExpr(
            "run_id AS delivery",
            f"IF(endswith(file_name, '_inc.csv'), '{INCREMENT}', '{EXPORT}') AS source",
            "batch_date",
            "0 AS load_order",
            "line_id AS row_no",
            "file_name",
            "line_text",
        )

    def rows(
        self,
        feed: Feed,
        source: str | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the feed's rows with lineage, optionally filtered to one `source` or the increments for `days`."""
        return parse_lines(self._lines_of(feed.files, source, days), feed)

    def required_files(
        self, source: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the selected deliveries' required files, ignoring unannounced runs with no known files."""
        present = self._lines_of(KNOWN_FILES, source, days).select(
            *RUN_KEY, "file_name"
        )
        if self.announced is not None:
            present = present.unionByName(
                _filter_deliveries(self.announced, source, days),
                allowMissingColumns=True,
            )
        return required_files(present)

    def _lines_of(
        self, file_names: list[str], source: str | None, days: Collection[date] | None
    ) -> DataFrame:
        return _filter_deliveries(
            self.lines().filter(col("file_name").isin(file_names)), source, days
        )


def required_files(present_files: DataFrame) -> DataFrame:
    """Return one row per required file for each run in `present_files`, with `feed`, `file_name` and `is_missing`."""

    def to_struct_array(files: list[tuple[str, str]]) -> Column:
        return array(
            *(
                struct(lit(feed).alias("feed"), lit(file).alias("file_name"))
                for feed, file in files
            )
        )

    export_files = to_struct_array([(feed.name, feed.export_file) for feed in FEEDS])
    increment_files = to_struct_array(
        [(feed.name, feed.increment_file) for feed in FEEDS if feed.in_increments]
    )
    runs = (
        present_files.distinct()
        .groupBy(*RUN_KEY)
        .agg(collect_set("file_name").alias("present"))
    )
    files = runs.select(
        "*",
        inline(when(col("source") == EXPORT, export_files).otherwise(increment_files)),
    )
    return files.selectExpr(
        *RUN_KEY,
        "feed",
        "file_name",
        "NOT array_contains(present, file_name) AS is_missing",
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header_row`, column `names` (excluding any index field) and field count (`width`).

    `names` and `width` are null if the header has malformed quoting.
    """
    indexed_files = [name for feed in FEEDS if feed.has_index for name in feed.files]
    header_keys = materialize(
        lines.groupBy(*FILE_KEY).agg(F.min("row_no").alias("row_no"))
    )
    first_lines = lines.join(header_keys, [*FILE_KEY, "row_no"]).withColumn(
        "fields", split_record(col("line_text"))
    )
    first_name_pos = when(col("file_name").isin(indexed_files), 2).otherwise(1)
    return first_lines.select(
        *FILE_KEY,
        col("row_no").alias("header_row"),
        transform(
            F.slice("fields", first_name_pos, array_size("fields")), unquote
        ).alias("names"),
        array_size("fields").alias("width"),
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line into a row with lineage, `file_name`, the feed's columns and a rejection `reason`.

    Only rejected lines keep their `line_text`. The result is materialized so that the text
    is parsed only once, however often staging reads the rows.
    """
    layout_df = (
        _with_header_layout(lines, feed)
        if feed.has_header
        else _with_fixed_layout(lines, feed)
    )
    split_df = layout_df.withColumn("_fields", split_record(col("line_text")))
    raw_df = split_df.withColumns(
        {f"_text_{name}": _field_text(feed, name) for name in feed.columns}
    )
    typed_df = raw_df.withColumns(
        {c: parse_value(col(f"_text_{c}"), dtype) for c, dtype in feed.columns.items()}
    )
    type_checks = " ".join(
        f"WHEN _text_{name} IS NOT NULL AND {name} IS NULL THEN 'unfit_{name}'"
        for name, dtype in feed.columns.items()
        if dtype != "string"
    )
    classified_df = typed_df.selectExpr(
        "*",
        f"""CASE WHEN width IS NULL THEN 'bad_header'
                 WHEN _fields IS NULL THEN 'bad_quoting'
                 WHEN array_size(_fields) != width THEN IF(line_text = '', 'blank_line', 'field_count')
                 {type_checks}
            END AS reason""",
    )
    rejected_text = "IF(reason IS NULL, NULL, line_text) AS line_text"
    return materialize(
        classified_df.selectExpr(
            *LINEAGE, *feed.columns, "file_name", rejected_text, "reason"
        )
    )


def _filter_deliveries(
    df: DataFrame, source: str | None, days: Collection[date] | None
) -> DataFrame:
    if days is not None:
        source = INCREMENT
        df = df.filter(col("batch_date").isin(list(days)))
    return df if source is None else df.filter(col("source") == source)


def _with_header_layout(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the data lines with their file's `width` and each column's position (null if not in the header)."""
    positions = (
        f"int(nullif(array_position(names, '{name}'), 0) + width - array_size(names)) AS _place_{name}"
        for name in feed.columns
    )
    layouts = materialize(
        file_headers(lines).selectExpr(*FILE_KEY, "header_row", "width", *positions)
    )
    return spread_join(lines, layouts, FILE_KEY, "inner").filter("row_no != header_row")


def _with_fixed_layout(lines: DataFrame, feed: Feed) -> DataFrame:
    positions = (
        f"{position} AS _place_{name}"
        for position, name in enumerate(feed.columns, start=1)
    )
    return lines.selectExpr("*", f"{len(feed.columns)} AS width", *positions)


def _field_text(feed: Feed, name: str) -> Column:
    text = field_text(expr(f"try_element_at(_fields, _place_{name})"))
    if name in feed.defaults:
        return when(isnull(f"_place_{name}"), feed.defaults[name]).otherwise(text)
    return text
