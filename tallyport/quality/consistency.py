"""Cross-record consistency checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.cleaning.records import standardize_text, with_unit_value
from tallyport.operators.duplicates import drop_exact_duplicates, find_duplicate_rows
from tallyport.operators.joins import null_safe_join
from tallyport.operators.medians import group_medians
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import FIRST_YEAR, GOLD_KEYS, LAST_YEAR


def find_conflicting_ids(raw: DataFrame) -> DataFrame:
    """Return the ids that have multiple distinct rows, along with the columns that differ.

    A cheap count by id runs first, so only the few rows with duplicate ids are deduplicated and
    compared column by column. Materializing those rows in between lets Spark spread a skewed id
    across tasks in both steps.
    """

    def has_conflict(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    diff_exprs = [
        F.when(has_conflict(name), name) for name in raw.columns if name != "record_id"
    ]
    rows_with_id = raw.filter(F.col("record_id").isNotNull())
    duplicate_ids = materialize(
        find_duplicate_rows(rows_with_id.select("record_id")).drop("copies")
    )
    candidates = materialize(rows_with_id.join(duplicate_ids, "record_id", "left_semi"))
    return (
        drop_exact_duplicates(candidates)
        .groupBy("record_id")
        .agg(
            F.count("*").alias("version_count"),
            F.concat_ws(",", *diff_exprs).alias("differing_columns"),
        )
        .filter(F.col("version_count") > 1)
    )


def find_year_gaps(
    raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the ranges of missing years for each country and category pair seen in the period."""
    in_period = (
        F.col("year").between(first_year, last_year)
        & F.col("product_category").isNotNull()
    )
    covered = standardize_text(raw.filter(in_period).select(*GOLD_KEYS)).distinct()
    year = F.col("year")
    window = Window.partitionBy("country", "product_category").orderBy("year")

    def build_range(start: Column, end: Column) -> Column:
        return F.struct(start.alias("first_year"), end.alias("last_year"))

    gap_before = build_range(
        F.lag(year, default=first_year - 1).over(window) + 1, year - 1
    )
    gap_after = F.when(
        F.lead(year).over(window).isNull(), build_range(year + 1, F.lit(last_year))
    )
    gaps = covered.withColumn("runs", F.array(gap_before, gap_after)).select(
        "country", "product_category", F.inline("runs")
    )
    year_count = F.col("last_year") - F.col("first_year") + 1
    return gaps.withColumn("year_count", year_count).filter(year_count > 0)


@frees_scratch
def implausible_unit_values(raw: DataFrame, factor: float = 10) -> DataFrame:
    """Return records whose unit value is an outlier for their category and year.

    Outliers are above ``median * factor`` or below ``median / factor``, usually because the amount
    was reported in cents or in thousands.
    """
    group_keys = ["product_category", "year"]
    columns = ["record_id", "year", "product_category", "export_value_usd", "quantity"]
    unit_values_df = materialize(
        with_unit_value(drop_exact_duplicates(raw).select(*columns))
    )
    medians = group_medians(
        unit_values_df, group_keys, "unit_value", "median_unit_value"
    )
    unit_value = F.col("unit_value")
    median = F.col("median_unit_value")
    is_outlier = (unit_value > median * factor) | (unit_value < median / factor)
    return null_safe_join(unit_values_df, medians, group_keys).filter(is_outlier)
