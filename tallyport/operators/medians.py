"""Lower medians without sorting the data or shuffling a whole group to one task.

Spark's exact percentiles keep every distinct value of a group in one buffer. This module uses
iterative histogram refinement instead. The first pass counts values in bins about 1% wide and finds
the *bracket*: the bin containing the median rank. Each later pass splits the bracket into 65,536
bins, until it contains a single value. Amounts in cents typically need two passes, and no input
needs more than four. Counts are combined map-side, so neither skew nor partitioning affects the
cost or the result.

The lower median of n ascending values is the one at rank ceil(n/2), e.g. 2 for 1, 2, 3, 4. It is
always one of the input values. Nulls and NaN are ignored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.numbers import known
from tallyport.operators.joins import null_safe_join
from tallyport.runtime import frees_scratch, materialize

_BINS_PER_DOUBLING = 64
_LINEAR_BIN_COUNT = 65_536
# Exceeds the binary exponent of any finite double, so infinity gets its own bin.
_EXPONENT_LIMIT = 1_100


def column_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float | None]:
    """Return the lower median of each column, or ``None`` for columns with no numeric values.

    ``rank_error`` is the allowed distance from the median rank as a fraction of the row count. A
    nonzero value usually avoids the second pass. ``df`` is scanned once per pass, so it should be
    materialized.
    """
    medians = dict.fromkeys(columns)
    if not columns:
        return medians
    values_df = df.select(*[_cast_to_double(name).alias(name) for name in columns])
    binned_df = _build_log_bins(values_df.unpivot([], None, "name", "_value"))
    while True:
        brackets = _find_rank_bin(binned_df, ["name"]).collect()
        medians.update({row["name"]: row["_low"] for row in brackets})
        unconverged_dfs = [
            _join_bracket(values_df, row)
            for row in brackets
            if row["_low"] < row["_high"]
            and row["_inside"] > rank_error * row["_total"]
        ]
        if not unconverged_dfs:
            return medians
        binned_df = _build_linear_bins(reduce(DataFrame.unionByName, unconverged_dfs))


@frees_scratch
def group_medians(
    df: DataFrame, keys: Sequence[str], value: str, alias: str
) -> DataFrame:
    """Compute the exact lower median of ``value`` for each group that has numeric values.

    Null keys form groups too. Brackets stay in a DataFrame, so this scales to any number of groups.
    ``df`` is scanned once per pass, so it should be materialized.
    """
    values_df = df.select(*keys, _cast_to_double(value).alias("_value"))
    is_converged = F.col("_low") == F.col("_high")
    bracket_dfs = [materialize(_find_rank_bin(_build_log_bins(values_df), keys))]
    while not (unconverged_df := bracket_dfs[-1].filter(~is_converged)).isEmpty():
        bracket_dfs.append(
            materialize(
                _find_rank_bin(
                    _build_linear_bins(null_safe_join(values_df, unconverged_df, keys)),
                    keys,
                )
            )
        )
    converged_df = reduce(DataFrame.unionByName, bracket_dfs).filter(is_converged)
    return converged_df.select(*keys, F.col("_low").alias(alias))


def _cast_to_double(col_name: str) -> Column:
    return known(column(col_name).cast("double"))


def _join_bracket(values_df: DataFrame, bracket: Row) -> DataFrame:
    """Select the bracket's column as ``_value`` and add the bracket's fields as literal columns."""
    bracket_cols = [
        F.lit(value).alias(field) for field, value in bracket.asDict().items()
    ]
    return values_df.select(column(bracket["name"]).alias("_value"), *bracket_cols)


def _build_log_bins(values_df: DataFrame) -> DataFrame:
    """Assign non-null values to logarithmic bins, numbered in ascending value order."""
    exponent = f"least(log2(abs(_value)), {_EXPONENT_LIMIT}) + {_EXPONENT_LIMIT}"
    return values_df.filter("_value IS NOT NULL").selectExpr(
        "*",
        f"floor(signum(_value) * ({exponent}) * {_BINS_PER_DOUBLING}) AS _cell",
        "bigint(NULL) AS _rank",
        "bigint(NULL) AS _total",
    )


def _build_linear_bins(bracketed_df: DataFrame) -> DataFrame:
    """Assign the values within each group's bracket to equal-width bins."""
    return bracketed_df.filter("_value BETWEEN _low AND _high").selectExpr(
        "*", f"floor((_value - _low) / (_high - _low) * {_LINEAR_BIN_COUNT}) AS _cell"
    )


def _find_rank_bin(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin containing each group's target rank, with the rank relative to that bin."""
    histogram_df = binned_df.groupBy(*keys, "_cell").agg(
        F.count("*").alias("_inside"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.max("_rank").alias("_rank"),
        F.max("_total").alias("_total"),
    )
    running_window = Window.partitionBy(*keys).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.sum("_inside").over(running_window) - F.col("_inside")
    total_count = F.coalesce("_total", F.sum("_inside").over(group_window))
    rank_in_bin = F.coalesce("_rank", F.ceil(total_count / 2)) - preceding_count
    ranked_df = histogram_df.withColumns({"_rank": rank_in_bin, "_total": total_count})
    return ranked_df.filter("_rank BETWEEN 1 AND _inside").drop("_cell")
