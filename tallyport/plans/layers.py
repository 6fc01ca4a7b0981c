"""Bronze, silver and gold jobs. Each overwrites its layer and returns a report."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row

from tallyport.cleaning.records import finish_cleaning, fit_fills, repair_numbers
from tallyport.functions.checks import record_rules
from tallyport.marts.summary import trade_summary
from tallyport.operators.duplicates import deduplicate_with_counts
from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.operators.profiling import (
    build_null_count_exprs,
    build_quality_metric_exprs,
)
from tallyport.operators.ranking import preview
from tallyport.runtime import limit_partition_size, run_concurrently, temporary_copy
from tallyport.schema import DEFAULT_RANK_ERROR, LAST_YEAR, LINEAGE_COLUMNS
from tallyport.sources.catalog import publish_table
from tallyport.sources.lake import BRONZE_TABLE, Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerReport:
    """Summary of a layer job, with input metrics in ``before`` and output metrics in ``after``."""

    layer: str
    path: str
    input_schema: str
    row_count: int
    preview: list[Row] = field(repr=False)
    before: Mapping[str, int] = field(default_factory=dict)
    after: Mapping[str, int] = field(default_factory=dict)

    def describe(self) -> str:
        """Format the report as human-readable text."""
        details = [f"read {self.input_schema}"]
        for label, metrics in (("before", self.before), ("after", self.after)):
            if metrics:
                counts = ", ".join(f"{name}={count}" for name, count in metrics.items())
                details.append(f"{label}: {counts}")
        details += [" | ".join(map(str, row)) for row in self.preview]
        return "\n  ".join(
            [f"{self.layer}: {self.row_count} rows in {self.path}", *details]
        )


def _build_layer_report(
    layer: str, path: str, source: DataFrame, output: DataFrame, **metrics: Mapping
) -> LayerReport:
    row_count, rows = run_concurrently(
        output.sparkSession, output.count, preview(output).collect
    )
    report = LayerReport(
        layer, path, source.schema.simpleString(), row_count, rows, **metrics
    )
    log.info("Stored %s", report.describe())
    return report


def run_bronze(
    raw: DataFrame, source_file: str, lake: Lake, run_id: str | None = None
) -> LayerReport:
    """Overwrite bronze with the raw rows, adding only ingestion metadata."""
    has_uniform_lineage = not set(raw.columns) & set(LINEAGE_COLUMNS)
    output = lake.bronze.replace(add_ingestion_metadata(raw, source_file))
    lake.bronze.sign(run_id=run_id, has_one_lineage=has_uniform_lineage)
    return _build_layer_report("bronze", lake.bronze.path, raw, output)


def run_silver(
    lake: Lake,
    rank_error: float = DEFAULT_RANK_ERROR,
    max_year: int = LAST_YEAR,
    run_id: str | None = None,
    source: str = BRONZE_TABLE,
) -> LayerReport:
    """Clean the bronze table ``source`` and overwrite silver. Quality issues never fail the job.

    Rows are deduplicated across files, keeping the lineage of the first occurrence. Bronze is
    shuffled once, and both sets of metrics are observed during the writes, with no extra scan.
    """
    bronze = lake.table(source).read()
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in bronze.columns]
    record_columns = [name for name in bronze.columns if name not in lineage_columns]
    # Selecting the first lineage forces a sort aggregate instead of a hash aggregate.
    has_uniform_lineage = lake.table(source).receipt().get("has_one_lineage")
    with_counts = deduplicate_with_counts(
        bronze, [] if has_uniform_lineage else lineage_columns
    )

    before, after = Observation(), Observation()
    quality_metrics = build_quality_metric_exprs(record_columns, record_rules(max_year))
    deduplicated = with_counts.observe(before, *quality_metrics).drop("copies")
    with limit_partition_size(bronze), temporary_copy(
        repair_numbers(deduplicated)
    ) as repaired:
        fill_values = fit_fills(repaired, rank_error)
        log.info(
            "Quality before cleaning: %s; filling with %s", before.get, fill_values
        )
        silver = finish_cleaning(repaired, fill_values).observe(
            after, *build_null_count_exprs(bronze.columns)
        )
        output = lake.silver.replace(silver)
    lake.silver.sign(run_id=run_id)
    return _build_layer_report(
        "silver", lake.silver.path, bronze, output, before=before.get, after=after.get
    )


def run_gold(lake: Lake, table: str | None, run_id: str | None = None) -> LayerReport:
    """Overwrite gold with the summary of the silver table, and publish it if ``table`` is set."""
    silver = lake.silver.read()
    silver_count, output = run_concurrently(
        lake.spark, silver.count, lambda: lake.gold.replace(trade_summary(silver))
    )
    lake.gold.sign(run_id=run_id)
    if table:
        publish_table(lake.gold, table)
    return _build_layer_report(
        "gold", lake.gold.path, silver, output, before={"total_rows": silver_count}
    )
