"""Escaped column references for names that come from file headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(source: ColumnOrName) -> Column:
    """Reference a column by literal name, escaping dots and backticks; return a ``Column`` as is."""
    if isinstance(source, Column):
        return source
    return F.col("`" + source.replace("`", "``") + "`")
