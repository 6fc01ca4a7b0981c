"""Audits of the changes made by standard cleaning and their impact on the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.checks import has_token, is_missing, is_negative
from tallyport.functions.numbers import known, sum_or_zero
from tallyport.functions.repairs import (
    normalize_country,
    normalize_label,
    normalize_name,
    parse_number,
    repair_sign,
)
from tallyport.operators.duplicates import (
    deduplicate_with_counts,
    drop_exact_duplicates,
)
from tallyport.operators.medians import column_medians
from tallyport.operators.profiling import profile_nulls
from tallyport.runtime import materialize
from tallyport.schema import UNIT_SUFFIX


def count_repairs(raw: DataFrame) -> DataFrame:
    """Count the duplicates removed and the distinct rows changed by each cleaning rule."""
    country = F.col("country")
    category = F.col("product_category")
    rule_conditions = {
        "quantity_unit_stripped": has_token("quantity", UNIT_SUFFIX),
        "quantity_filled": parse_number("quantity").isNull(),
        "value_sign_flipped": is_negative("export_value_usd"),
        "value_filled": is_missing("export_value_usd"),
        "growth_filled": is_missing("growth_rate_pct"),
        "country_filled": country.isNull(),
        "category_filled": category.isNull(),
        "category_trimmed": normalize_label(category) != category,
        "country_respelled": normalize_name(country) != country,
    }
    counts = deduplicate_with_counts(raw).agg(
        sum_or_zero(F.col("copies") - 1).alias("duplicate_removed"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in rule_conditions.items()
        ],
    )
    return counts.unpivot([], None, "rule_name", "row_count")


def compare_null_counts(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return row and null counts per column, before and after cleaning."""
    before = profile_nulls(raw).toDF("column_name", "rows_before", "nulls_before")
    after = profile_nulls(cleaned).toDF("column_name", "rows_after", "nulls_after")
    return before.join(after, "column_name")


def aggregate_value_by_origin(raw: DataFrame) -> DataFrame:
    """Split each country's yearly total into reported, sign-flipped and median-imputed value."""
    amounts = materialize(
        drop_exact_duplicates(raw).select(
            "country",
            "year",
            known(repair_sign("export_value_usd")).alias("value"),
            is_negative("export_value_usd").alias("flipped"),
        )
    )
    value = F.col("value")
    is_flipped = F.col("flipped")
    median = F.lit(column_medians(amounts, ["value"])["value"]).cast("double")
    totals = amounts.groupBy(normalize_country().alias("country"), "year").agg(
        F.count("*").alias("transaction_count"),
        F.count_if(value.isNull()).alias("filled_count"),
        sum_or_zero(F.when(~is_flipped, value)).alias("reported_value"),
        sum_or_zero(F.when(is_flipped, value)).alias("flipped_value"),
        sum_or_zero(F.when(value.isNull(), median)).alias("filled_value"),
    )
    total = F.col("reported_value") + F.col("flipped_value") + F.col("filled_value")
    return totals.withColumn("filled_share", F.try_divide("filled_value", total))
