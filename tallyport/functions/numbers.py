"""Helpers for parsing, validating and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyport.functions.columns import ColumnOrName, column

# Accepted numeric formats. Spark's cast alone would also accept "12d", "0x1p3" and "Infinity".
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def known(number: ColumnOrName) -> Column:
    """Convert NaN to null so that aggregates skip both kinds of missing value."""
    return F.nanvl(column(number), F.lit(None))


def is_finite(number: ColumnOrName) -> Column:
    """Check whether the number is neither NaN nor infinite; null input returns null."""
    return F.abs(column(number)) < math.inf


def finite_amount(amount: ColumnOrName = "export_value_usd") -> Column:
    """Return the absolute amount if it is finite, otherwise null."""
    return F.when(is_finite(amount), F.abs(column(amount)))


def positive(number: ColumnOrName) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    number = column(number)
    return F.when((number > 0) & (number < math.inf), number)


def sum_or_zero(number: ColumnOrName) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column(number)), F.lit(0))


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or 0."""
    return 100 * (F.try_divide(column(current), column(previous)) - 1)


def format_usd(amount: ColumnOrName) -> Column:
    """Text such as ``$1,234,567.80``, or null unless the amount is finite.

    Half cents go up, which ``format_number`` on its own would take to the even cent.
    """
    rounded = F.round(column(amount), 2)
    symbol = F.when(rounded < 0, "-$").otherwise("$")
    return F.when(
        is_finite(amount), F.concat(symbol, F.format_number(F.abs(rounded), 2))
    )
