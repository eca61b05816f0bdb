"""Exact decimal arithmetic. Results are rounded once, half away from zero."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    floor,
    lit,
    when,
)

from fareledger.functions.columns import ColumnOrName, col

MONEY_TYPE = "decimal(19,4)"
WIDE_MONEY_TYPE = "decimal(29,4)"
PERCENT_TYPE = "decimal(8,4)"

# Multiplying two MONEY_TYPE values needs precision 39, so Spark would round off the last decimal
# place. This narrower type keeps the product within the maximum precision of 38.
_FACTOR_TYPE = "decimal(18,4)"


def money(amount: ColumnOrName | Decimal | int | None) -> Column:
    """Cast a column or literal to ``MONEY_TYPE``."""
    return (col(amount) if isinstance(amount, ColumnOrName) else lit(amount)).cast(
        MONEY_TYPE
    )


def or_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0, preserving the amount's decimal type."""
    return coalesce(amount, lit(Decimal(0)))


def add(*amounts: ColumnOrName) -> Column:
    """Add amounts row-wise, treating nulls as 0."""
    return money(reduce(operator.add, map(or_zero, amounts)))


def total(amount: ColumnOrName) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(WIDE_MONEY_TYPE)


def sum_amounts(amounts: ColumnOrName, dtype: str = WIDE_MONEY_TYPE) -> Column:
    """Sum an array of amounts, treating null elements and a null array as 0."""
    zero = lit(0).cast(dtype)
    return or_zero(
        aggregate(amounts, zero, lambda acc, x: (acc + or_zero(x)).cast(dtype))
    )


def percent_of(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return ``amount * rate / 100`` without rounding."""
    return col(amount) * col(rate) * lit(Decimal("0.01"))


def multiply_money(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply two money values, keeping all eight decimal places."""
    return money(amount) * col(factor).cast(_FACTOR_TYPE)


def round_money(amount: Column, decimals: int) -> Column:
    """Round an amount half away from zero."""
    return money(F.round(amount, decimals))


def truncate_money(amount: Column, decimals: int) -> Column:
    """Truncate an amount towards zero."""
    return money(
        when(amount < 0, ceil(amount, decimals)).otherwise(floor(amount, decimals))
    )


def divide_money(dividend: Column, divisor: ColumnOrName, decimals: int) -> Column:
    """Return ``dividend / divisor``, avoiding double rounding.

    Spark rounds wide decimal division to six places, which can push a value just below a rounding
    midpoint onto it. Truncating the quotient to ``decimals + 1`` places avoids this, but the scaled
    quotient must fit in a long; quotients in the trillions fall back to plain division.
    """
    quantum = lit(Decimal(1).scaleb(-decimals - 1))
    scaled_divisor = col(divisor) * quantum
    truncated = call_function("div", dividend, scaled_divisor) * quantum
    fits_in_long = F.abs(dividend.cast("double") / scaled_divisor.cast("double")) < 1e18
    return round_money(
        when(fits_in_long, truncated).otherwise(dividend / col(divisor)), decimals
    )
