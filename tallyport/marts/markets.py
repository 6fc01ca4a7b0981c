"""Market share, rankings, export concentration and comparative advantage, computed from gold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.marts.growth import get_previous_year_value
from tallyport.marts.summary import sum_export_value
from tallyport.operators.joins import null_safe_join


def _share_within(*keys: str) -> Column:
    group_total = F.sum("total_export_value").over(Window.partitionBy(*keys))
    return F.try_divide("total_export_value", group_total)


def _rank_within(*keys: str, tie_break: str) -> Column:
    """Rank by value rounded to cents, so that floating-point summation order cannot break ties."""
    order = [F.round("total_export_value", 2).desc(), tie_break]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def rank_markets(gold: DataFrame) -> DataFrame:
    """Compute each country's yearly market share, rank and previous-year rank."""
    yearly_totals = sum_export_value(
        gold.filter(F.col("year").isNotNull()), "year", "country"
    )
    ranked = yearly_totals.withColumns(
        {
            "market_share": _share_within("year"),
            "market_rank": _rank_within("year", tie_break="country"),
        }
    )
    return ranked.withColumn(
        "previous_rank", get_previous_year_value("market_rank", ["country"])
    )


def get_top_categories(gold: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` categories by value per country and year, with their shares."""
    ranked = gold.select(
        "country",
        "year",
        _rank_within("country", "year", tie_break="product_category").alias(
            "category_rank"
        ),
        "product_category",
        "total_export_value",
        _share_within("country", "year").alias("value_share"),
    )
    return ranked.filter(F.col("category_rank") <= count)


def concentration(gold: DataFrame) -> DataFrame:
    """Compute export concentration across categories per country and year.

    ``concentration`` is the Herfindahl index, the sum of squared shares: 1 for a single category.
    """
    share = F.col("share")
    return (
        gold.withColumn("share", _share_within("country", "year"))
        .filter(share > 0)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("category_count"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("concentration"),
        )
    )


def compute_comparative_advantage(gold: DataFrame) -> DataFrame:
    """Compute the Balassa index: a category's share of a country's exports over its overall share.

    An ``advantage`` above 1 indicates a revealed comparative advantage.
    """
    keys = ["year", "product_category"]
    category_totals = sum_export_value(gold, *keys)
    overall_shares = category_totals.select(
        *keys, _share_within("year").alias("overall_share")
    )
    shares = gold.select(
        "country", *keys, _share_within("country", "year").alias("country_share")
    )
    advantage = F.try_divide("country_share", "overall_share")
    return null_safe_join(shares, overall_shares, keys).withColumn(
        "advantage", advantage
    )
