"""Named data quality queries over the raw records in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.cleaning.records import repair_numbers
from tallyport.functions.checks import (
    has_token,
    is_future_year,
    is_negative,
    record_rules,
)
from tallyport.operators import duplicates, profiling, ranking
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.quality import consistency, rules, sampling, sketches
from tallyport.schema import NUMERIC_COLUMNS
from tallyport.sources.datasets import drop_records, export_records
from tallyport.sources.lake import Lake

CATEGORICAL_COLUMNS = ("country", "region", "product_category", "quantity")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the extract."""
    return profiling.row_count(export_records(spark, data_dir))


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the extract."""
    return profiling.profile_nulls(export_records(spark, data_dir))


def dq_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in the extract, excluding first occurrences."""
    return duplicates.count_duplicates(export_records(spark, data_dir))


def dq_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a negative amount."""
    return export_records(spark, data_dir).filter(is_negative())


def dq_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records dated after the reporting period."""
    return export_records(spark, data_dir).filter(is_future_year())


def dq_bad_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose quantity contains ``units``."""
    return export_records(spark, data_dir).filter(has_token())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates, rule violations and per-column nulls before cleaning."""
    return profiling.build_quality_report(
        export_records(spark, data_dir), record_rules()
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that violate a quality rule, with a flag for each rule."""
    return rules.flag_violations(export_records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated rows with their occurrence counts."""
    return duplicates.find_duplicate_rows(export_records(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent raw values of each categorical column."""
    records = drop_exact_duplicates(export_records(spark, data_dir))
    return ranking.get_top_values(records, CATEGORICAL_COLUMNS)


def quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality scorecard for each reporting country."""
    return rules.score_countries(export_records(spark, data_dir))


def quantity_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw quantity formats and count the parseable values in each."""
    return rules.profile_quantity_formats(export_records(spark, data_dir))


def conflicting_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record ids whose rows have conflicting values."""
    return consistency.find_conflicting_ids(export_records(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year ranges in which a country has no records for a category it exports."""
    return consistency.find_year_gaps(export_records(spark, data_dir))


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose unit value is an outlier for their category and year."""
    return consistency.implausible_unit_values(export_records(spark, data_dir))


def approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of the three numeric columns in a single pass."""
    records = repair_numbers(drop_exact_duplicates(export_records(spark, data_dir)))
    return sketches.estimate_medians(records, NUMERIC_COLUMNS)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of transaction amounts per category and year."""
    return sketches.estimate_value_quantiles(
        drop_exact_duplicates(export_records(spark, data_dir))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.estimate_distinct_values(export_records(spark, data_dir))


def approx_records_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct record ids delivered per day, week and month."""
    table = Lake.temporary(spark).table("gold/daily_delivery_summaries")
    summaries = sketches.store_daily_summaries(drop_records(spark, data_dir), table)
    return sketches.estimate_records_per_period(summaries)


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which amounts make up at least 0.1% of all values, such as placeholders."""
    return sketches.estimate_frequent_amounts(export_records(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty raw records per country."""
    return sampling.sample_per_country(export_records(spark, data_dir))
