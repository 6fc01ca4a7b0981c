"""Named queries over the daily drops in a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.drops import arrivals, corrections, drift, gate, lines, scale
from tallyport.sources.datasets import (
    drop_lines,
    drop_records,
    export_records,
    landing_files,
)
from tallyport.sources.lake import Lake

REPORTING_DATES = (date(2026, 2, 1), date(2026, 3, 1), date(2026, 4, 1))


def drop_arrival_audit(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2026, 1, 1),
    last_run: date = date(2026, 4, 30),
) -> DataFrame:
    """Return each scheduled run's file arrival status: ready, waited, late or missing."""
    parsed = drop_records(spark, data_dir)
    unparsed = drop_lines(spark, data_dir)
    deliveries = parsed.select("source_file").unionByName(
        unparsed.select("source_file")
    )
    return arrivals.audit_arrivals(
        landing_files(spark, data_dir), deliveries, first_run, last_run
    )


def drop_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drops whose header differs from the expected one."""
    return arrivals.detect_header_drift(
        landing_files(spark, data_dir), drop_lines(spark, data_dir)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its lines."""
    return lines.infer_column_types(
        drop_lines(spark, data_dir), landing_files(spark, data_dir)
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined by a validated load, with their rejection reasons."""
    unparsed = drop_lines(spark, data_dir)
    listing = landing_files(spark, data_dir)
    return lines.load_valid_lines(unparsed, listing, Lake.temporary(spark))


def drop_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's quality metrics and whether it is quarantined before silver."""
    return gate.apply_quality_gate(drop_records(spark, data_dir), Lake.temporary(spark))


def drop_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each drop's amount distribution drifts from the extract's."""
    return drift.compute_value_drift(
        drop_records(spark, data_dir), export_records(spark, data_dir)
    )


def drop_scale_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drop records, rescaling amounts reported in thousands or cents to dollars."""
    deliveries = drop_records(spark, data_dir)
    extract = export_records(spark, data_dir)
    return scale.rescale_amounts(deliveries, scale.scale_factors(deliveries, extract))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how corrections in the drops restate the figures published from the extract."""
    return corrections.compute_restatements(
        export_records(spark, data_dir), drop_records(spark, data_dir)
    )


def totals_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Compute point-in-time totals from the drops as of each reporting date."""
    return corrections.compute_totals_as_of(drop_records(spark, data_dir), days)
