"""Exact duplicate detection and removal. Nulls compare equal, as do NaNs.

Deduplication uses grouped aggregates, so duplicates are combined map-side before the shuffle and
heavily duplicated rows do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.numbers import sum_or_zero


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return df.dropDuplicates()


def deduplicate_with_counts(
    df: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``.

    ``lineage_cols`` are excluded from the deduplication key. Their values all come from the one
    duplicate that sorts first by those columns, in the order given.
    """
    key_cols = [column(name) for name in df.columns if name not in lineage_cols]
    count_expr = F.count("*").alias("copies")
    if not lineage_cols:
        return df.groupBy(*key_cols).agg(count_expr)
    first_lineage = F.min(F.struct(*map(column, lineage_cols))).alias("_first")
    counts_df = (
        df.groupBy(*key_cols).agg(first_lineage, count_expr).select("*", "_first.*")
    )
    return counts_df.select(*map(column, df.columns), "copies")


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their occurrence count as ``copies``."""
    return deduplicate_with_counts(df).filter(F.col("copies") > 1)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the number of redundant duplicates; three identical rows count as 2."""
    return deduplicate_with_counts(df).agg(
        sum_or_zero(F.col("copies") - 1).alias("duplicate_rows")
    )


def hash_row(df: DataFrame) -> Column:
    """Return a SHA-256 row hash: a 32-byte fingerprint to store in place of the full row."""
    # Adding zero normalizes -0.0 to 0.0, so that equal values get the same hash.
    normalized_cols = [
        (column(name) + 0.0).alias(name) if data_type == "double" else column(name)
        for name, data_type in df.dtypes
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*normalized_cols)), 256))
