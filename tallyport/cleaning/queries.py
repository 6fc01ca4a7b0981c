"""Named queries over a data directory: individual cleaning steps, audits and alternatives."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyport.cleaning import alternatives, audits, register, shipments
from tallyport.cleaning.records import clean_records, materialize_distinct_repaired
from tallyport.cleaning.statistics import FITTED_COLUMNS, store_fill_statistics
from tallyport.functions.repairs import (
    normalize_label,
    normalize_name,
    parse_number,
    repair_sign,
)
from tallyport.operators import imputation
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.schema import NUMERIC_COLUMNS, UNKNOWN
from tallyport.sources.datasets import country_register, export_records
from tallyport.sources.lake import Lake


def _select_raw_and_repaired(raw: DataFrame, name: str, repaired: Column) -> DataFrame:
    return raw.select("record_id", raw[name].alias(f"raw_{name}"), repaired.alias(name))


def clean_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the export records."""
    return drop_exact_duplicates(export_records(spark, data_dir))


def clean_parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quantity with its parsed numeric value."""
    return _select_raw_and_repaired(
        export_records(spark, data_dir), "quantity", parse_number("quantity")
    )


def clean_abs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its absolute value."""
    raw = export_records(spark, data_dir)
    return _select_raw_and_repaired(
        raw, "export_value_usd", repair_sign("export_value_usd")
    )


def clean_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw country with its normalized name."""
    return _select_raw_and_repaired(
        export_records(spark, data_dir), "country", normalize_name("country")
    )


def clean_category_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category with its trimmed label."""
    raw = export_records(spark, data_dir)
    return _select_raw_and_repaired(
        raw, "product_category", normalize_label("product_category")
    )


def category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent category among distinct records, used to impute missing ones."""
    return imputation.find_most_frequent_value(
        clean_dedupe(spark, data_dir), "product_category"
    )


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of distinct records, imputing missing values with exact medians."""
    repaired = materialize_distinct_repaired(
        export_records(spark, data_dir), ["record_id", *NUMERIC_COLUMNS]
    )
    return imputation.fill_median(repaired, NUMERIC_COLUMNS, rank_error=0)


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record's category, imputing missing values with the mode."""
    categories = materialize_distinct_repaired(
        export_records(spark, data_dir), ["record_id", "product_category"]
    )
    return imputation.fill_mode(categories, "product_category")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's country, filling missing values with ``Unknown``."""
    countries = export_records(spark, data_dir).select("record_id", "country")
    return imputation.fill_constant(countries, {"country": UNKNOWN})


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians and category mode, and store them for later runs."""
    repaired = materialize_distinct_repaired(
        export_records(spark, data_dir), FITTED_COLUMNS
    )
    return store_fill_statistics(repaired, Lake.temporary(spark))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records changed by each cleaning rule."""
    return audits.count_repairs(export_records(spark, data_dir))


def null_profile_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning."""
    raw = export_records(spark, data_dir)
    return audits.compare_null_counts(raw, clean_records(raw))


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's yearly total into reported, sign-flipped and imputed value."""
    return audits.aggregate_value_by_origin(export_records(spark, data_dir))


def dedupe_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate after repair, merging rows that differ only in repairable errors."""
    return alternatives.dedupe_repaired(export_records(spark, data_dir))


def group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts with the median for the same country and category."""
    return alternatives.fill_from_peers(export_records(spark, data_dir))


def silver_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver layer without imputation and return the accepted and quarantined records."""
    return alternatives.build_strict_silver(
        export_records(spark, data_dir), Lake.temporary(spark)
    )


def country_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct record with its official country name, region and income group."""
    records = clean_dedupe(spark, data_dir)
    return register.enrich_countries(records, country_register(spark, data_dir))


def country_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official name for each misspelled country using fuzzy matching."""
    raw = export_records(spark, data_dir)
    return register.fuzzy_match_countries(raw, country_register(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster record ids that refer to the same shipment."""
    return shipments.cluster_resubmissions(export_records(spark, data_dir))


def shipment_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all versions and resubmissions of each shipment into one master record."""
    return shipments.consolidate_shipments(
        export_records(spark, data_dir), Lake.temporary(spark)
    )
