"""Data profiling: row, null and rule violation counts in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.numbers import sum_or_zero
from tallyport.operators.duplicates import deduplicate_with_counts


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_count`` of ``df``."""
    return df.agg(F.count("*").alias("row_count"))


def build_null_count_exprs(columns: Sequence[str]) -> list[Column]:
    """Build ``total_rows`` and ``nulls_<column>`` aggregates. NaN and blank text are not null."""
    null_counts = [
        F.count_if(column(name).isNull()).alias(f"nulls_{name}") for name in columns
    ]
    return [F.count("*").alias("total_rows"), *null_counts]


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with the total ``row_count`` and the column's ``null_count``."""
    row_count_expr = F.count("*").alias("row_count")
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count_expr,
            F.count_if(column(name).isNull()).alias("null_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def build_quality_metric_exprs(
    columns: Sequence[str], rules: Mapping[str, Column]
) -> list[Column]:
    """Build the ``build_quality_report`` aggregates over ``deduplicate_with_counts`` output.

    A job that already deduplicates can observe these metrics to get its report without extra scans.
    """
    copies = F.col("copies")
    conditions = {
        **rules,
        **{f"nulls_{name}": column(name).isNull() for name in columns},
    }
    return [
        sum_or_zero(copies).alias("total_rows"),
        sum_or_zero(copies - 1).alias("duplicate_rows"),
        *[
            sum_or_zero(F.when(cond, copies)).alias(name)
            for name, cond in conditions.items()
        ],
    ]


def build_quality_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows, duplicates, violations per rule and nulls per column in a single scan."""
    metrics_df = deduplicate_with_counts(df).agg(
        *build_quality_metric_exprs(df.columns, rules)
    )
    return metrics_df.unpivot([], None, "metric", "metric_value")
