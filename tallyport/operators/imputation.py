"""Missing value imputation with constants, medians and modes."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.numbers import known
from tallyport.operators.medians import column_medians
from tallyport.schema import DEFAULT_RANK_ERROR, UNKNOWN


def find_most_frequent_value(df: DataFrame, col_name: str) -> DataFrame:
    """Return the most frequent non-null value and its ``row_count``; ties go to the smallest value.

    Unlike ``mode``, which keeps all distinct values in one buffer, this scales to any cardinality.
    """
    counts_df = df.groupBy(column(col_name)).agg(F.count("*").alias("row_count"))
    non_null_df = counts_df.filter(column(col_name).isNotNull())
    return non_null_df.orderBy(F.desc("row_count"), column(col_name)).limit(1)


def compute_mode(df: DataFrame, col_name: str, fallback: Any = UNKNOWN) -> Any:
    """Collect the value from ``find_most_frequent_value``; return ``fallback`` if there is none."""
    rows = find_most_frequent_value(df, col_name).collect()
    return rows[0][0] if rows else fallback


def fill_constant(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with per-column ``fill_values``, preserving data types.

    Columns not in ``df`` are ignored. A fill value of ``None`` leaves missing values as null.
    """
    fill_exprs = {}
    for name, data_type in df.dtypes:
        if name in fill_values:
            value_col = (
                known(name) if data_type in ("float", "double") else column(name)
            )
            fill_exprs[name] = F.coalesce(
                value_col, F.lit(fill_values[name]).cast(data_type)
            )
    return df.withColumns(fill_exprs)


def fill_median(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Impute each numeric column with its global median; columns with no values stay null."""
    return fill_constant(df, column_medians(df, columns, rank_error))


def fill_mode(df: DataFrame, col_name: str, fallback: Any = UNKNOWN) -> DataFrame:
    """Impute a column with its mode, or with ``fallback`` if it has no non-null values."""
    return fill_constant(df, {col_name: compute_mode(df, col_name, fallback)})
