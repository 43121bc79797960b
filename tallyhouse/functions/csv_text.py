"""Strict RFC 4180 parsing with one record per line.

Spark's CSV reader matches the schema by position, uses one header for all files and tolerates
malformed quoting. Input files vary in column order and invalid lines must be rejected
individually, so they are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_INTEGER = r"\A[+-]?\d++(?:\.0)?\z"
_AMOUNT = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_text(field: Column) -> Column:
    """Unquote a field without trimming it. Empty fields, quoted or not, become null."""
    return when(~field.isin("", '""'), unquote(field))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse `text` as the Spark type `data_type`, returning null if it is invalid or out of range.

    Integers may end in '.0', timestamps may omit the time of day, and decimals are rounded to their
    scale, half away from zero.
    """
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return when(
            text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast(data_type)
        )
    if data_type == "timestamp_ntz":
        return when(text.rlike(_TIME), text.try_cast(data_type))
    if data_type.startswith("decimal"):
        return when(text.rlike(_AMOUNT), text.try_cast(data_type))
    raise ValueError(f"no CSV rule for the type {data_type}")
