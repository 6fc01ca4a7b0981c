"""The three trade measures, aggregated at the gold grain or any coarser grain.

They are total export value, the unweighted mean of reported growth, and the transaction count.
Averages are not additive, so data that is rolled up or merged later is stored as *subtotals*:
partial sums and counts from which ``aggregate_measures`` derives the measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.numbers import known
from tallyport.schema import GOLD_KEYS

MEASURE_INPUT_COLUMNS = ("export_value_usd", "growth_rate_pct")
GOLD_SCHEMA = (
    "country string, year int, product_category string,"
    " total_export_value double, avg_growth_rate double, transaction_count bigint"
)


def trade_summary(silver_df: DataFrame) -> DataFrame:
    """Build the gold measures per country, year and category, including null and future years."""
    return aggregate_measures(subtotals(silver_df))


def subtotals(records: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Compute sums and counts per group of cleaned or repaired records, ignoring null and NaN."""
    export_value, growth_rate = map(known, MEASURE_INPUT_COLUMNS)
    return records.groupBy(*keys).agg(
        F.sum(export_value).alias("value_sum"),
        F.count(export_value).alias("value_count"),
        F.sum(growth_rate).alias("growth_sum"),
        F.count(growth_rate).alias("growth_count"),
        F.count("*").alias("row_count"),
    )


def merge_subtotals(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str] = GOLD_KEYS
) -> DataFrame:
    """Merge two subtotal DataFrames by summing every non-key column per ``keys``."""
    sum_exprs = [
        F.sum(name).alias(name) for name in left_df.columns if name not in keys
    ]
    return left_df.unionByName(right_df).groupBy(*keys).agg(*sum_exprs)


def build_measure_exprs() -> list[Column]:
    """Build the aggregate expressions that derive the three measures from subtotals."""
    return [
        F.sum("value_sum").alias("total_export_value"),
        F.try_divide(F.sum("growth_sum"), F.sum("growth_count")).alias(
            "avg_growth_rate"
        ),
        F.sum("row_count").alias("transaction_count"),
    ]


def aggregate_measures(
    subtotals_df: DataFrame, keys: Sequence[str] = GOLD_KEYS
) -> DataFrame:
    """Compute the three measures per ``keys`` from subtotals at the same or a finer grain."""
    return subtotals_df.groupBy(*keys).agg(*build_measure_exprs())


def sum_export_value(gold_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the gold table's export value per ``keys``."""
    return gold_df.groupBy(*keys).agg(
        F.sum("total_export_value").alias("total_export_value")
    )


def build_cube(silver_df: DataFrame) -> DataFrame:
    """Compute the measures for all eight grouping sets of country, year and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (country 4, year 2, category 1), which
    distinguishes a null year from an all-years total. Records are pre-aggregated, so the cube
    expands only the subtotals.
    """
    rollup_level = F.grouping_id().cast("int").alias("rollup_level")
    cube_df = (
        subtotals(silver_df).cube(*GOLD_KEYS).agg(rollup_level, *build_measure_exprs())
    )
    return cube_df.select("rollup_level", *cube_df.drop("rollup_level").columns)
