"""Subcommand handlers. Each runs one job and prints its result."""

from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.cleaning.records import materialize_distinct_repaired
from tallyport.cleaning.statistics import (
    FITTED_COLUMNS,
    store_fill_statistics,
    load_fill_values,
)
from tallyport.drops.arrivals import audit_arrivals, detect_header_drift
from tallyport.drops.gate import apply_quality_gate
from tallyport.drops.lines import load_valid_lines
from tallyport.marts.dashboard import count_facet_values, build_widget_data
from tallyport.marts.kpis import refresh_kpi_tables
from tallyport.named_queries import discover_queries
from tallyport.plans import compaction
from tallyport.plans.current_gold import refresh_current_gold
from tallyport.plans.daily import run_backfill, run_daily
from tallyport.plans.evolving_bronze import EvolvingBronze
from tallyport.plans.history import RecordHistory
from tallyport.plans.incremental_gold import IncrementalGold
from tallyport.plans.intake import build_data_folder, read_deliveries, read_drop_lines
from tallyport.plans.layers import LayerReport
from tallyport.plans.reconciliation import layer_counts_match, summarize_layers
from tallyport.plans.refresh import RefreshOptions, rebuild_from_bronze, run_refresh
from tallyport.plans.upsert import RecordTable
from tallyport.schema import DELIVERY_SCHEMA, LINEAGE_COLUMNS, RECORD_SCHEMA
from tallyport.sources.catalog import publish_table, read_published
from tallyport.sources.csv_files import read_raw
from tallyport.sources.lake import Lake
from tallyport.streaming import layers, monitors
from tallyport.streaming.feed import read_csv_drop_stream, read_delivery_stream

STREAMS = {
    "bronze": layers.ingest_bronze,
    "silver": layers.clean_silver,
    "gold": layers.total_gold,
    "records": layers.upsert_records,
    "quality": monitors.monitor_quality,
    "lateness": monitors.monitor_lateness,
    "spells": monitors.monitor_spells,
}


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.format)


def _build_refresh_options(args: Namespace) -> RefreshOptions:
    return RefreshOptions(
        args.rank_error, args.max_year, args.retries, args.retry_delay
    )


def _load_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_deliveries(spark, args.landing, args.first, args.last, args.schedule)


def _print_reports(reports: Sequence[LayerReport]) -> None:
    print(
        "\n".join(report.describe() for report in reports)
        or "All layers were up to date."
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh bronze, silver and gold from a CSV extract, and publish gold."""
    reports = run_refresh(
        spark,
        args.source,
        args.lake,
        args.table,
        schema=None if args.infer_schema else RECORD_SCHEMA,
        multiline=args.multiline,
        run_id=args.run_id,
        options=_build_refresh_options(args),
        fmt=args.format,
    )
    _print_reports(reports)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Refresh the lake from the drop dated the day before the run date."""
    lake = _lake(spark, args)
    options = _build_refresh_options(args)
    report = run_daily(
        args.run_date,
        args.landing,
        lake,
        args.table,
        schedule=args.schedule,
        options=options,
    )
    if not report.succeeded:
        raise SystemExit(f"{report.file_name} {report.failure}; nothing was written.")
    print(f"Processed {report.file_name}.")
    _print_reports(report.layers)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show the arrival status of each run's drop and report any header drift."""
    first_drop, last_drop = (
        run_date - timedelta(days=1) for run_date in (args.first_run, args.last_run)
    )
    lines, listing = read_drop_lines(
        spark, args.landing, first_drop, last_drop, args.schedule
    )
    runs = audit_arrivals(listing, lines, args.first_run, args.last_run, args.schedule)
    runs.orderBy("run_date").show(args.rows, truncate=False)
    detect_header_drift(listing, lines, schedule=args.schedule).show(
        args.rows, truncate=False
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill bronze from a date range of drops, overwriting the rows for each drop date."""
    lake = _lake(spark, args)
    bronze = run_backfill(
        args.landing, lake, args.first, args.last, schedule=args.schedule
    )
    print(f"Bronze holds {bronze.count()} rows.")


def evolve(spark: SparkSession, args: Namespace) -> None:
    """Load drops with schema evolution, and show each column's coverage by day."""
    bronze = EvolvingBronze(_lake(spark, args), args.schedule)
    bronze.load(
        *read_drop_lines(spark, args.landing, args.first, args.last, args.schedule)
    )
    bronze.coverage().orderBy("drop_date", "column_name").show(args.rows)


def current(spark: SparkSession, args: Namespace) -> None:
    """Publish gold from the extract and all valid drops, with their corrections applied."""
    report = refresh_current_gold(
        read_raw(spark, args.extract, RECORD_SCHEMA),
        spark.createDataFrame([], DELIVERY_SCHEMA),
        *read_drop_lines(spark, args.landing, schedule=args.schedule),
        _lake(spark, args),
        args.table,
        args.schedule,
    )
    print(report)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze with the well-formed lines from the drops, and quarantine the rest."""
    lines, listing = read_drop_lines(
        spark, args.landing, args.first, args.last, args.schedule
    )
    load_valid_lines(lines, listing, _lake(spark, args)).groupBy(
        "reason"
    ).count().show()


def gate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze with the drops that pass the quality gate, and show those quarantined."""
    lake = _lake(spark, args)
    quality_results = apply_quality_gate(
        _load_deliveries(spark, args), lake, args.max_defective_share
    )
    quality_results.filter("is_held").show(truncate=False)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from the bronze table written by backfill, validate or gate."""
    _print_reports(
        rebuild_from_bronze(
            _lake(spark, args), args.table, _build_refresh_options(args), args.source
        )
    )


def merge_records(spark: SparkSession, args: Namespace) -> None:
    """Upsert drops into the current records table, so that corrections replace old rows."""
    record_table = RecordTable(_lake(spark, args), args.schedule)
    if args.extract:
        record_table.load_extract(read_raw(spark, args.extract, RECORD_SCHEMA))
    record_table.merge(_load_deliveries(spark, args))
    print("Merged the drops into the current records.")


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back bad drops from the current records table."""
    rollback_results = RecordTable(_lake(spark, args)).withdraw(args.files)
    rollback_results.groupBy("withdrawn_file", "rollback_action").count().show(
        truncate=False
    )


def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge drops into the transaction version history."""
    RecordHistory(_lake(spark, args), args.schedule).load(_load_deliveries(spark, args))
    print("Merged the drops into the history.")


def merge_gold(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new records from the drops into gold, and publish it."""
    gold = IncrementalGold(_lake(spark, args))
    if args.extract:
        gold.load_extract(read_raw(spark, args.extract, RECORD_SCHEMA))
    gold.merge(_load_deliveries(spark, args))
    print(f"Gold holds {gold.publish(args.table).count()} rows.")


def fit_fills(spark: SparkSession, args: Namespace) -> None:
    """Compute and store exact imputation values from bronze, as required by the silver stream."""
    lake = _lake(spark, args)
    repaired = materialize_distinct_repaired(
        lake.bronze.read().drop(*LINEAGE_COLUMNS), FITTED_COLUMNS
    )
    store_fill_statistics(repaired, lake).show(truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have landed since its last run."""
    lake, job = _lake(spark, args), STREAMS[args.job]
    if job is layers.clean_silver:
        job = partial(job, fills=load_fill_values(lake))
    elif job in (layers.upsert_records, monitors.monitor_lateness):
        job = partial(job, schedule=args.schedule)

    if args.parsed:
        source_stream = read_delivery_stream(spark, args.landing, args.files_per_batch)
    elif args.job == "records":
        raise SystemExit(
            "This stream needs line numbers: use --parsed files, or merge-records."
        )
    else:
        source_stream = read_csv_drop_stream(
            spark, args.landing, args.files_per_batch, args.schedule
        )
    print(f"The table holds {job(source_stream, lake).count()} rows.")


def kpis(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five KPI tables from the silver table."""
    refresh_kpi_tables(_lake(spark, args)).show(truncate=False)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the published table's country facets, and its chart data for one or all countries."""
    if args.lake:
        publish_table(_lake(spark, args).gold, args.table)
    gold = read_published(spark, args.table)
    count_facet_values(gold).drop("matching_count").orderBy("country").show(
        args.rows, truncate=False
    )
    build_widget_data(gold, args.country).show(args.rows, truncate=False)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Check that bronze, silver and gold represent the same number of records."""
    summary = summarize_layers(_lake(spark, args))
    summary.show()
    if not layer_counts_match(summary):
        raise SystemExit("The layers do not reconcile.")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table (bronze by default) into fewer, larger files."""
    table = _lake(spark, args).table(args.name)
    previous_location = compaction.compact(table, args.partition_by, args.file_bytes)
    print(f"The earlier files may now be expired: {previous_location}")


def intake(spark: SparkSession, args: Namespace) -> None:
    """Build a data folder for the named queries from delivered CSV files."""
    build_data_folder(
        spark, args.landing, args.register, args.data_dir, args.unparsed_since
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder, and preview the result or write it to Parquet."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
