"""Column-level cleaning of unit suffixes, signs, whitespace and case."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyport.functions.columns import ColumnOrName, column
from tallyport.functions.numbers import DECIMAL_PATTERN
from tallyport.schema import UNIT_SUFFIX, UNKNOWN


def parse_number(text: ColumnOrName, strip: str = UNIT_SUFFIX) -> Column:
    """Remove all occurrences of ``strip`` and parse a decimal number; invalid values become null.

    The match is exact, so ``20 units`` gives 20 while ``20units`` and ``20 Units`` give null.
    """
    stripped = F.replace(column(text).cast("string"), F.lit(strip), F.lit(""))
    return F.when(
        stripped.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), stripped.try_cast("double")
    )


def repair_sign(amount: ColumnOrName) -> Column:
    """Return the absolute amount. Exports cannot be negative, so a minus is treated as a typo."""
    return F.abs(column(amount))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim the name and capitalize each space-separated word: `` usA `` becomes ``Usa``."""
    return F.initcap(F.trim(column(name)))


def normalize_country(country: ColumnOrName = "country") -> Column:
    """Normalize a country name for reporting, replacing null with ``Unknown``."""
    return normalize_name(F.coalesce(column(country), F.lit(UNKNOWN)))


def normalize_label(label: ColumnOrName) -> Column:
    """Strip outer spaces and keep the case, which carries meaning in ``ICT Equipment``."""
    return F.trim(column(label))


def spelling(name: ColumnOrName) -> Column:
    """Return the trimmed, lowercase key used to match names."""
    return F.lower(F.trim(column(name)))
