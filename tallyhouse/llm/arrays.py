"""Array column expressions that are not available as Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    decode,
    encode,
    flatten,
    lit,
    sequence,
    size,
    substring,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` use it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of the integer array `values` with `combine`, starting from 0.

    Uses per-block totals, because appending to an accumulator array would copy it at every step.
    """

    def reduce_array(items: Column) -> Column:
        return aggregate(items, lit(0), lambda acc, x: combine(acc, x))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(0), size(items), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start + 1, _BLOCK_SIZE))

    def scan_block(block: Column, initial: Column) -> Column:
        return let(
            initial,
            lambda carry: transform(
                block, lambda _, i: combine(carry, reduce_array(F.slice(block, 1, i)))
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            transform(blocks, reduce_array),
            lambda totals: transform(
                blocks,
                lambda block, i: scan_block(block, reduce_array(F.slice(totals, 1, i))),
            ),
        )

    return flatten(let(let(values, split_into_blocks), scan_all_blocks))


def code_points(text: Column) -> Column:
    """Encode `text` as UTF-32, whose fixed four bytes per character allow random access to substrings."""
    return encode(text, "UTF-32")


def slice_code_points(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based character range [`start`, `end`) from the output of `code_points`."""
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))
    return decode(
        concat(byte_order_mark, substring(encoded, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )
