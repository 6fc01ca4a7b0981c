"""Parsing and type inference for CSV lines whose schema is not known in advance.

Fields are comma-separated and may be double-quoted, with inner quotes escaped by doubling. A
backslash is a literal character, and an unclosed quote extends to the end of the line.
``from_csv`` is unsuitable: it needs one schema for all lines and does not expose field counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from tallyport.functions.columns import ColumnOrName, column
from tallyport.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

_FIELD_AFTER_COMMA = r',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTED_CONTENT = r'\A"((?:[^"]++|"")*+)'

# Types from narrowest to widest; a column takes the widest that any of its fields needs.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into raw fields, preserving quotes."""
    line = column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its inner quotes."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_CONTENT, 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), content).otherwise(field)


def header_names(header_line: ColumnOrName) -> Column:
    """Parse the column names from a header line."""
    return F.transform(split_fields(header_line), unquote)


def has_open_quote(line: ColumnOrName) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    line = column(line)
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _is_integer(text: Column) -> Column:
    return text.rlike(rf"\A{INTEGER_PATTERN}\z")


def _is_double(text: Column) -> Column:
    return text.rlike(rf"\A(?:{DECIMAL_PATTERN}|NaN)\z")


def typed_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast an unquoted field to ``data_type``; empty or invalid values become null."""
    text = column(text)
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, IntegralType):
        return F.when(_is_integer(text), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(_is_double(text), text.try_cast(data_type))
    return text.try_cast(data_type)


def narrowest_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the field's narrowest valid type, or null if empty."""
    bigint_value = text.try_cast("bigint")
    integer_type = (
        F.when(bigint_value.isNull(), INFERRED_TYPES.index("double"))
        .when(bigint_value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .otherwise(INFERRED_TYPES.index("bigint"))
    )
    return (
        F.when(_is_integer(text), integer_type)
        .when(_is_double(text), INFERRED_TYPES.index("double"))
        .when(text != "", INFERRED_TYPES.index("string"))
    )
