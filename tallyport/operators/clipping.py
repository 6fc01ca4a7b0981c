"""Sigma clipping for an outlier-robust mean and standard deviation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.operators.joins import null_safe_join
from tallyport.runtime import frees_scratch, materialize

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


@frees_scratch
def clipped_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    deviations: float = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively remove values more than ``deviations`` standard deviations from the group mean.

    Returns, per group, the initial ``value_count``, the final ``kept_count``, ``mean`` and
    population ``stddev``, and ``pass_count``, the number of passes that removed outliers. Input
    values must be finite.

    A group's retained values always form an interval, so each pass needs one row of state per
    group. Each pass scans ``df``, which should be materialized, and aggregates only the groups that
    still have outliers.
    """
    value_col = F.col(value)
    stat_exprs = [
        F.count("*").alias("kept_count"),
        F.avg(value_col).alias("mean"),
        F.stddev_pop(value_col).alias("stddev"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    ]
    threshold = F.col("stddev") * (deviations * _BOUND_TOLERANCE_FACTOR)
    low = F.col("low")
    high = F.col("high")
    mean = F.col("mean")
    has_outliers = (low < high) & (F.greatest(high - mean, mean - low) > threshold)
    is_inlier = value_col.between(low, high) & (F.abs(value_col - mean) <= threshold)

    states = [
        materialize(
            df.groupBy(*keys).agg(F.count("*").alias("value_count"), *stat_exprs)
        )
    ]
    while (
        len(states) <= max_passes
        and not (active_df := states[-1].filter(has_outliers)).isEmpty()
    ):
        inliers_df = null_safe_join(df, active_df, keys).filter(is_inlier)
        states.append(
            materialize(inliers_df.groupBy(*keys, "value_count").agg(*stat_exprs))
        )

    final_states = [*(state.filter(~has_outliers) for state in states[:-1]), states[-1]]
    result_dfs = [
        state.withColumn("pass_count", F.lit(i)) for i, state in enumerate(final_states)
    ]
    return reduce(DataFrame.unionByName, result_dfs).drop("low", "high")
