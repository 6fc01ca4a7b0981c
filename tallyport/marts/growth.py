"""Year-over-year export growth and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.numbers import percent_change, sum_or_zero
from tallyport.schema import FIRST_YEAR, LAST_YEAR


def get_previous_year_value(col_name: str, partition_keys: Sequence[str]) -> Column:
    """Return a column's previous-year value within its partition, or null if that year is missing.

    Expects aggregated input with one row per partition and year.
    """
    window = Window.partitionBy(*partition_keys).orderBy("year")
    is_consecutive = F.lag("year").over(window) + 1 == F.col("year")
    return F.when(is_consecutive, F.lag(col_name).over(window))


def pivot_value_by_year(
    gold: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Pivot export value to one row per country and one column per year; empty cells are null.

    ``value_other`` covers null and out-of-range years, so each row adds up to its total.
    """
    value = F.col("total_export_value")
    year = F.col("year")
    conditions = {f"value_{y}": year == y for y in range(first_year, last_year + 1)}
    conditions["value_other"] = year.isNull() | ~year.between(first_year, last_year)
    return gold.groupBy("country").agg(
        *[
            F.sum(F.when(condition, value)).alias(name)
            for name, condition in conditions.items()
        ],
        F.sum(value).alias("value_total"),
    )


def compute_category_growth(
    silver: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute each category's CAGR and value-weighted reported growth over the period."""
    value = F.col("export_value_usd")
    year = F.col("year")
    first, last = (
        sum_or_zero(F.when(year == y, value)) for y in (first_year, last_year)
    )
    annual_factor = F.pow(F.try_divide(last, first), 1 / (last_year - first_year))
    weighted_growth = F.try_divide(
        F.sum(value * F.col("growth_rate_pct")), F.sum(value)
    )
    return (
        silver.filter(year.between(first_year, last_year))
        .groupBy("product_category")
        .agg(
            F.sum(value).alias("total_export_value"),
            first.alias(f"value_{first_year}"),
            last.alias(f"value_{last_year}"),
            (100 * (annual_factor - 1)).alias("compound_growth_pct"),
            weighted_growth.alias("weighted_growth_pct"),
        )
    )


def compare_growth(gold: DataFrame) -> DataFrame:
    """Compare reported growth with year-over-year growth computed from export values."""
    previous_value = get_previous_year_value(
        "total_export_value", ["country", "product_category"]
    )
    return gold.filter(F.col("year").isNotNull()).select(
        "country",
        "year",
        "product_category",
        "total_export_value",
        previous_value.alias("previous_value"),
        F.col("avg_growth_rate").alias("reported_growth_pct"),
        percent_change("total_export_value", previous_value).alias("actual_growth_pct"),
    )


def forecast_next_year(
    gold: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    min_years: int = 3,
) -> DataFrame:
    """Forecast exports in ``last_year + 1`` per country and category using linear regression.

    Missing years are excluded rather than treated as 0, and negative forecasts are clamped to 0.
    """
    # Measure years relative to the forecast year, so that the intercept is the forecast.
    year_offset = F.col("year") - (last_year + 1)
    forecast = F.regr_intercept("total_export_value", year_offset)
    return (
        gold.filter(F.col("year").between(first_year, last_year))
        .groupBy("country", "product_category")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.regr_slope("total_export_value", year_offset).alias("trend_per_year"),
            F.when(forecast < 0, 0.0)
            .otherwise(forecast)
            .alias(f"forecast_{last_year + 1}"),
        )
        .filter(F.col("year_count") >= min_years)
    )
