"""Top-N row selection, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.columns import ColumnOrName, column


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only
    ``count`` rows per task. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def get_top_values(df: DataFrame, columns: Sequence[str], count: int = 10) -> DataFrame:
    """Return each column's most frequent values as strings. Nulls count, but rank last in ties."""
    strings_df = df.select(
        *[column(name).cast("string").alias(name) for name in columns]
    )
    counts_df = (
        strings_df.unpivot([], None, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    order_by = [F.desc("row_count"), F.asc_nulls_last("raw_value")]
    ranked_df = get_top_n_per_group(
        counts_df, ["column_name"], order_by, count, "value_rank"
    )
    return ranked_df.select("column_name", "value_rank", "raw_value", "row_count")


def preview(
    df: DataFrame, count: int = 10, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(count)
