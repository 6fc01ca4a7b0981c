"""Rebuild gold from the extract and the inserts and corrections in all drops."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import finish_cleaning, fit_fills, repair_numbers
from tallyport.drops.corrections import (
    dated,
    get_latest_records,
    filter_non_null_ids,
    unnumbered,
)
from tallyport.drops.gate import (
    QUARANTINED_FILES_TABLE,
    QUALITY_RESULTS_TABLE,
    evaluate_file_quality,
)
from tallyport.drops.lines import REJECTED_LINES_TABLE, validate_lines
from tallyport.functions.numbers import sum_or_zero
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.marts.summary import build_measure_exprs, subtotals
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.skew import is_crowded
from tallyport.runtime import (
    limit_partition_size,
    run_concurrently,
    frees_scratch,
    materialize,
)
from tallyport.schema import CONTENT_COLUMNS, GOLD_KEYS, RECORD_COLUMNS
from tallyport.sources.catalog import publish_table
from tallyport.sources.lake import Lake
from tallyport.sources.stored_table import RowCountMismatch

log = logging.getLogger(__name__)

CORRECTED_TABLE = "bronze/corrected_records"
MISSING_ID_TABLE = "quarantine/rows_without_id"


@dataclass(frozen=True)
class DeliveryRowCounts:
    """Delivered row counts by outcome; ``ignored`` counts rows from files with invalid names."""

    applied: int
    superseded: int
    quarantined: int
    ignored: int


@frees_scratch
def refresh_current_gold(
    extract: DataFrame,
    deliveries: DataFrame,
    lines: DataFrame,
    listing: DataFrame,
    lake: Lake,
    table: str | None,
    schedule: DropSchedule = DAILY,
) -> DeliveryRowCounts:
    """Rebuild silver and gold from the corrected records, and publish gold if ``table`` is set.

    Drops are passed as parsed ``deliveries`` or raw ``lines``. Malformed lines, files with mostly
    invalid rows and rows without an id are quarantined. The latest remaining row for each id then
    replaces all records with that id. Nothing is published unless delivered row counts reconcile.
    """
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    validated = materialize(
        validate_lines(lines, listing).withColumn("line_text", rejected_text)
    )
    columns = "source_file", "line_no", *RECORD_COLUMNS
    received = deliveries.select(
        *columns, F.lit(False).alias("came_as_text")
    ).unionByName(
        validated.filter(F.col("reason").isNull()).select(
            *columns, F.lit(True).alias("came_as_text")
        )
    )
    drops = dated(received, schedule)
    failed_files = (
        lake.table(QUALITY_RESULTS_TABLE)
        .replace(evaluate_file_quality(drops))
        .filter("is_held")
    )
    accepted = drops.join(failed_files, "source_file", "left_anti")

    def quarantine(table_name: str, df: DataFrame) -> int:
        return lake.table(table_name).replace(df).count()

    rejected = validated.filter(F.col("reason").isNotNull()).drop(*RECORD_COLUMNS)
    latest, ignored_count, total_count, *quarantine_counts = run_concurrently(
        lake.spark,
        partial(materialize, _get_latest_records(filter_non_null_ids(accepted))),
        received.filter(schedule.drop_date().isNull()).count,
        lambda: deliveries.count() + lines.count(),
        partial(quarantine, REJECTED_LINES_TABLE, rejected),
        partial(
            quarantine,
            QUARANTINED_FILES_TABLE,
            drops.join(failed_files, "source_file", "left_semi"),
        ),
        partial(quarantine, MISSING_ID_TABLE, unnumbered(accepted)),
    )
    applied_count, valid_count = latest.agg(
        F.count("*"), sum_or_zero("rows_received")
    ).first()
    counts = DeliveryRowCounts(
        applied_count,
        valid_count - applied_count,
        sum(quarantine_counts),
        ignored_count,
    )
    if valid_count + counts.quarantined + ignored_count != total_count:
        raise RowCountMismatch(
            f"{counts} does not add up to the {total_count} delivered rows."
        )

    with limit_partition_size(extract, latest):
        corrected = lake.table(CORRECTED_TABLE).replace(
            _apply_corrections(extract, latest)
        )
    _rebuild_layers(corrected, lake)
    if table:
        publish_table(lake.gold, table)
    log.info("Refreshed %s: %s", lake.gold.path, counts)
    return counts


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record per id, preferring a raw line over its pre-parsed counterpart."""
    with_tiebreaker = df.withColumn("line_no", F.struct("line_no", "came_as_text"))
    return get_latest_records(
        with_tiebreaker, CONTENT_COLUMNS, F.count("*").alias("rows_received")
    )


def _apply_corrections(extract: DataFrame, latest: DataFrame) -> DataFrame:
    """Deduplicate the extract and upsert the latest delivered records into it.

    Duplicates share an id, so deduplication reuses the join's shuffle. Rows with a hot or null id
    would skew the join, so they bypass it and are deduplicated separately.
    """
    extract = extract.select(*RECORD_COLUMNS)
    record_id = F.col("record_id")
    is_hot = record_id.isNull() | is_crowded(extract, record_id)
    regular_rows = drop_exact_duplicates(
        extract.filter(~is_hot).join(latest, "record_id", "left_anti")
    )
    hot_corrections = latest.filter(is_hot).select(record_id).collect()
    is_unchanged = record_id.isNull() | ~record_id.isin(
        [row.record_id for row in hot_corrections]
    )
    hot_key_rows = drop_exact_duplicates(extract.filter(is_hot & is_unchanged))
    unchanged = regular_rows.unionByName(hot_key_rows).withColumn(
        "from_drop", F.lit(False)
    )
    return unchanged.unionByName(
        latest.select(*RECORD_COLUMNS, F.lit(True).alias("from_drop"))
    )


def _rebuild_layers(records: DataFrame, lake: Lake) -> None:
    repaired = repair_numbers(records)
    silver = lake.silver.replace(
        finish_cleaning(repaired, fit_fills(repaired, rank_error=0))
    )
    delivered_count = sum_or_zero(F.when(F.col("from_drop"), F.col("row_count")))
    grouped = subtotals(silver, [*GOLD_KEYS, "from_drop"]).groupBy(*GOLD_KEYS)
    lake.gold.replace(
        grouped.agg(*build_measure_exprs(), delivered_count.alias("delivered_count"))
    )
