"""Amount and revenue expressions. `payment_amount` is a unit price, negative for refunds in the mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.schemas import REFUNDED, TOTAL


def is_refund() -> Column:
    """Check whether the order status is exactly 'refunded'. Any other status, including null, is a sale."""
    return col("status").eqNullSafe(REFUNDED)


def negate_if_refund(value: Column | str) -> Column:
    """Negate `value` for refunded orders."""
    value = col(value) if isinstance(value, str) else value
    return when(is_refund(), -value).otherwise(value)


def revenue() -> Column:
    """Return unit price times quantity, or null if either is null."""
    return col("payment_amount") * col("quantity")


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def units(quantity: Column | str = "quantity") -> Column:
    """Sum `quantity`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(quantity), lit(0)).cast("bigint")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is not positive."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def round_to_integer(amount: Column) -> Column:
    """Round `amount` to an integer, half away from zero. A cast alone would truncate."""
    return F.round(amount, 0).cast("bigint")
