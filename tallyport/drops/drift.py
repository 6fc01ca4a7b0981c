"""Measure distribution drift between the amounts in each drop and those in the extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.numbers import finite_amount
from tallyport.operators.running_totals import with_running_total
from tallyport.runtime import run_concurrently


def _select_finite_amounts(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(*extra_cols, finite_amount().alias("value")).filter(
        F.col("value").isNotNull()
    )


def compute_value_drift(deliveries: DataFrame, extract: DataFrame) -> DataFrame:
    """Compute each file's exact median amount and Kolmogorov-Smirnov ``distance`` from the extract.

    A file's empirical CDF is constant between its own values, so the largest difference from the
    extract's CDF occurs at or just below one of those values. The extract's CDF is therefore built
    once, with a point for every value in any file, and joined on the value.
    """
    file_amounts = _select_finite_amounts(deliveries, "source_file")
    file_counts = file_amounts.groupBy("source_file", "value").agg(
        F.count("*").alias("rows")
    )
    extract_counts = (
        _select_finite_amounts(extract)
        .withColumn("rows", F.lit(1))
        .unionByName(file_amounts.select("value", F.lit(0).alias("rows")))
        .groupBy("value")
        .agg(F.sum("rows").alias("rows"))
    )
    file_cumulative, extract_cumulative = run_concurrently(
        deliveries.sparkSession,
        lambda: with_running_total(file_counts, ["source_file"], "value", "rows"),
        lambda: with_running_total(extract_counts, [], "value", "rows"),
    )

    running_total = F.col("running_total")
    total = F.col("total")
    cdf_at = F.try_divide(running_total, total)
    cdf_below = F.try_divide(running_total - F.col("rows"), total)
    baseline = extract_cumulative.select(
        "value", cdf_at.alias("at"), cdf_below.alias("below")
    )
    cdf_diff = F.greatest(
        F.abs(cdf_at - F.col("at")), F.abs(cdf_below - F.col("below"))
    )
    return (
        file_cumulative.join(baseline, "value")
        .groupBy("source_file")
        .agg(
            F.max(total).alias("value_count"),
            F.min(F.when(2 * running_total >= total, F.col("value"))).alias(
                "median_value"
            ),
            F.max(cdf_diff).alias("distance"),
        )
    )
