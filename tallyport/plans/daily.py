"""Load dated drops from the landing folder in scheduled daily runs and backfills."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.plans.layers import LayerReport
from tallyport.plans.refresh import RefreshOptions, refresh_lake
from tallyport.schema import RECORD_COLUMNS
from tallyport.sources.lake import Lake
from tallyport.sources.landing import (
    DropFile,
    find_drop_for_run,
    list_landing,
    get_drops_in_range,
    read_drops,
)

log = logging.getLogger(__name__)

DATED_TABLE = "bronze/dated_records"


@dataclass(frozen=True)
class DailyReport:
    """The result of a daily run: the layers written, or the failure reason."""

    run_date: date
    file_name: str
    failure: str | None = None
    layers: list[LayerReport] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        """Whether the day's file has been loaded into all layers and published."""
        return self.failure is None


def run_daily(
    run_date: date,
    landing: str,
    lake: Lake,
    table: str | None,
    listing: DataFrame | None = None,
    schedule: DropSchedule = DAILY,
    options: RefreshOptions = RefreshOptions(),
) -> DailyReport:
    """Refresh the lake from the previous day's drop if it arrived by the deadline.

    Nothing is written otherwise. The run id combines the file name and arrival time, so a retry
    resumes the incomplete layers, while a redelivered file is reloaded in full.
    """
    file_name = schedule.file_for_run(run_date)
    if listing is None:
        listing = list_landing(lake.spark, landing, lambda name: name == file_name)
    drop = find_drop_for_run(listing, run_date, schedule)
    if failure := _get_rejection_reason(drop, run_date, schedule):
        log.error("The run of %s failed: %s %s", run_date, file_name, failure)
        return DailyReport(run_date, file_name, failure)

    layer_reports = refresh_lake(
        lambda: read_drops(lake.spark, landing, [drop], schedule).select(
            *RECORD_COLUMNS
        ),
        file_name,
        lake,
        table,
        run_id=f"{file_name}@{drop.arrived_at.isoformat()}",
        options=options,
    )
    log.info(
        "The run of %s processed %s into %s",
        run_date,
        file_name,
        [r.path for r in layer_reports],
    )
    return DailyReport(run_date, file_name, layers=layer_reports)


def _get_rejection_reason(
    drop: DropFile | None, run_date: date, schedule: DropSchedule
) -> str | None:
    if drop is None:
        return "has not arrived"
    if drop.arrived_at > schedule.deadline_for_run(run_date):
        return "arrived too late"
    if drop.header_line is None:
        return "has no header"
    return None


def run_backfill(
    landing: str,
    lake: Lake,
    first: date | None = None,
    last: date | None = None,
    listing: DataFrame | None = None,
    schedule: DropSchedule = DAILY,
) -> DataFrame:
    """Load the drops dated ``first`` to ``last`` (all by default) and return their bronze table.

    The table is partitioned by drop date and is separate from the one that refreshes overwrite.
    All dates load in a single job. Each drop overwrites its own partition, even if it has no rows,
    and other partitions are unchanged.
    """
    if listing is None:
        listing = list_landing(
            lake.spark, landing, lambda n: schedule.is_drop(n, first, last)
        )
    drops = get_drops_in_range(listing, first, last, schedule)
    bronze = lake.table(DATED_TABLE)
    df = add_ingestion_metadata(read_drops(lake.spark, landing, drops, schedule))
    bronze.replace_partitions(df, "drop_date", [drop.drop_date for drop in drops])
    log.info("Loaded %d drops into %s", len(drops), bronze.path)
    return bronze.read().select(df.columns) if bronze.exists() else df
