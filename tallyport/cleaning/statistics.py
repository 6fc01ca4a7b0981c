"""Fill values that are fitted once and stored, so later runs and streams impute consistently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import FillValues, fit_fills
from tallyport.schema import NUMERIC_COLUMNS
from tallyport.sources.lake import Lake

STATISTICS_TABLE = "silver/fill_statistics"
FITTED_COLUMNS = (*NUMERIC_COLUMNS, "product_category")

# Maps each imputed column to the name and data type of its stored statistic.
_STATISTICS = {
    "export_value_usd": ("median_export_value", "double"),
    "quantity": ("median_quantity", "double"),
    "growth_rate_pct": ("median_growth_rate", "double"),
    "product_category": ("category_mode", "string"),
}


def store_fill_statistics(repaired: DataFrame, lake: Lake) -> DataFrame:
    """Compute exact medians and the category mode, and write them to the lake.

    Expects the output of ``materialize_distinct_repaired``.
    """
    fills = fit_fills(repaired, rank_error=0)
    stat_cols = [
        F.lit(fills[name]).cast(dtype).alias(alias)
        for name, (alias, dtype) in _STATISTICS.items()
    ]
    statistics = repaired.agg(F.count("*").alias("row_count"), *stat_cols)
    return lake.table(STATISTICS_TABLE).replace(statistics)


def load_fill_values(lake: Lake) -> FillValues:
    """Load the fill values written to the lake by ``store_fill_statistics``."""
    statistics = lake.table(STATISTICS_TABLE).read().first()
    return {name: statistics[alias] for name, (alias, _) in _STATISTICS.items()}
