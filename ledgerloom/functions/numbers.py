"""Strict conversions between strings and numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    right,
    when,
)

# Strings are validated against these patterns before casting.
INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[-+.0-9eE]+\z"


def finite(number: Column) -> Column:
    """Replace infinity and NaN with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def to_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit int, or return null. A plain cast would also accept padding."""
    return when(text.rlike(INTEGER_PATTERN), text).try_cast("int")


def to_double(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``1d`` and hexadecimal."""
    return finite(when(text.rlike(DECIMAL_PATTERN), text).try_cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers as a percentage, rounded half up to two decimals using exact arithmetic."""
    basis_points = call_function(
        "div", 20000 * F.abs(numerator) + denominator, 2 * denominator
    )
    return when(numerator < 0, -basis_points).otherwise(basis_points) / 100


def money_text(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``, rounding its exact binary value half to even.

    Dollars and cents are formatted separately. Given the full amount, the formatter uses the shortest round-trip
    representation, which produces incorrect cents for amounts in the trillions.
    """
    abs_amount = F.abs(amount)
    cents = format_number(abs_amount % 1, 2)
    dollars = abs_amount.try_cast("bigint") + cents.startswith("1").cast("int")
    formatted = concat(format_number(dollars, 0), right(cents, lit(3)))
    return concat(
        when(amount < 0, "$-").otherwise("$"),
        coalesce(formatted, format_number(abs_amount, 2)),
    )
