"""Transaction-level analyses of reported values. No imputed values are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import repair_records, with_unit_value
from tallyport.functions.numbers import finite_amount, is_finite, percent_change
from tallyport.marts.growth import get_previous_year_value
from tallyport.operators.clipping import clipped_statistics
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.joins import null_safe_join
from tallyport.operators.medians import group_medians
from tallyport.operators.ranking import get_top_n_per_group
from tallyport.operators.running_totals import with_running_total
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import FIRST_YEAR, LAST_YEAR


def get_largest_transactions(raw: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest transactions per country and year, with their share of the group total."""
    keys = ["country", "year"]
    detail_cols = ["record_id", "product_category", "export_value_usd"]
    reported_df = drop_exact_duplicates(raw.filter(is_finite("export_value_usd")))
    repaired_df = materialize(repair_records(reported_df.select(*keys, *detail_cols)))
    order_by = [
        F.desc("export_value_usd"),
        F.asc_nulls_last("record_id"),
        F.asc_nulls_last("product_category"),
    ]
    top_df = get_top_n_per_group(repaired_df, keys, order_by, count, "value_rank")
    totals_df = repaired_df.groupBy(*keys).agg(F.sum("export_value_usd").alias("total"))
    share = F.try_divide("export_value_usd", "total").alias("value_share")
    return null_safe_join(top_df, totals_df, keys).select(
        *keys, "value_rank", *detail_cols, share
    )


def compute_concentration_curve(raw: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute the cumulative value share over equal-frequency transaction bands, largest first.

    Transaction i of n is assigned to band ``ceil(num_bands * i / n)``. Tied amounts occupy one
    range of consecutive ranks, which is then split across the bands it overlaps.
    """
    amount_counts_df = (
        drop_exact_duplicates(raw.filter(is_finite("export_value_usd")))
        .groupBy(finite_amount().alias("value"))
        .agg(F.count("*").alias("places"))
    )
    rank_ranges_df = with_running_total(
        amount_counts_df, [], "value", "places"
    ).selectExpr(
        "value",
        "total",
        "total - running_total + 1 AS first_place",
        "total - running_total + places AS last_place",
    )
    band_sql = f"({num_bands} * {{}} + total - 1) DIV total".format
    band_counts_df = (
        rank_ranges_df.selectExpr(
            "*",
            f"explode(sequence({band_sql('first_place')}, {band_sql('last_place')})) AS band",
        )
        .selectExpr(
            "int(band) AS band",
            "value",
            f"least(last_place, band * total DIV {num_bands})"
            f" - greatest(first_place - 1, (band - 1) * total DIV {num_bands}) AS places",
        )
        .filter("places > 0")
    )
    band_stats_df = band_counts_df.groupBy("band").agg(
        F.sum("places").alias("transaction_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.col("value") * F.col("places")).alias("total_export_value"),
    )
    return band_stats_df.selectExpr(
        "*",
        "try_divide(sum(total_export_value) OVER (ORDER BY band),"
        " sum(total_export_value) OVER ()) AS cumulative_share",
    )


@frees_scratch
def robust_growth(
    raw: DataFrame, deviations: float = 3, max_passes: int = 10
) -> DataFrame:
    """Compute mean reported growth per category and year after sigma-clipping outliers."""
    keys = ["product_category", "year"]
    reported_df = drop_exact_duplicates(raw.filter(is_finite("growth_rate_pct")))
    repaired_df = materialize(
        repair_records(reported_df.select(*keys, "growth_rate_pct"))
    )
    stats_df = clipped_statistics(
        repaired_df, keys, "growth_rate_pct", deviations, max_passes
    )
    return stats_df.withColumnsRenamed(
        {"mean": "mean_growth", "stddev": "stddev_growth", "pass_count": "round_count"}
    )


@frees_scratch
def price_and_volume(
    raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Decompose each category's year-over-year value change into price and volume changes.

    Price is the median unit value, which is robust to misplaced decimal points. Volume is value at
    constant prices, so it also covers records whose quantity cannot be parsed.
    """
    keys = ["product_category", "year"]
    is_valid = is_finite("export_value_usd") & F.col("year").between(
        first_year, last_year
    )
    priced_df = with_unit_value(drop_exact_duplicates(raw.filter(is_valid)))
    values_df = materialize(priced_df.select(*keys, "export_value_usd", "unit_value"))
    totals_df = values_df.groupBy(*keys).agg(F.sum("export_value_usd").alias("value"))
    yearly_df = null_safe_join(
        totals_df, group_medians(values_df, keys, "unit_value", "price"), keys, "left"
    )

    def build_yoy_change_expr(col_name: str) -> Column:
        previous_value = get_previous_year_value(col_name, ["product_category"])
        return percent_change(col_name, previous_value).alias(f"{col_name}_change_pct")

    return yearly_df.withColumn("volume", F.try_divide("value", "price")).select(
        *keys,
        F.col("value").alias("total_export_value"),
        F.col("price").alias("median_unit_value"),
        *map(build_yoy_change_expr, ("value", "price", "volume")),
    )
