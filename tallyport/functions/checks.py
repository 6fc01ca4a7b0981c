"""Data quality rules as null-safe predicates that always evaluate to true or false."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyport.functions.columns import ColumnOrName, column
from tallyport.schema import LAST_YEAR, UNIT_WORD


def is_negative(amount: ColumnOrName = "export_value_usd") -> Column:
    """Check whether the amount is negative."""
    amount = column(amount).try_cast("double")
    return amount.isNotNull() & (amount < 0)


def is_future_year(year: ColumnOrName = "year", max_year: int = LAST_YEAR) -> Column:
    """Check whether the year is after ``max_year``."""
    year = column(year).try_cast("int")
    return year.isNotNull() & (year > max_year)


def has_token(text: ColumnOrName = "quantity", token: str = UNIT_WORD) -> Column:
    """Check whether the value, cast to a string, contains ``token`` (case-sensitive)."""
    text = column(text).cast("string")
    return text.isNotNull() & text.contains(token)


def is_missing(number: ColumnOrName = "export_value_usd") -> Column:
    """Check whether the number is null or NaN."""
    return column(number).isNull() | F.isnan(column(number))


def record_rules(max_year: int = LAST_YEAR) -> dict[str, Column]:
    """Return the three independent rules for raw records, keyed by metric name."""
    return {
        "negative_values": is_negative(),
        "future_years": is_future_year(max_year=max_year),
        "bad_quantities": has_token(),
    }


def delivery_rules(max_year: int = LAST_YEAR) -> dict[str, Column]:
    """Return the record rules plus a check for missing amounts, a known issue in daily drops."""
    return {**record_rules(max_year), "missing_values": is_missing()}
