"""Run a full refresh from raw rows to the published table, with retry and resume support."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyport.plans.layers import LayerReport, run_bronze, run_gold, run_silver
from tallyport.schema import DEFAULT_RANK_ERROR, LAST_YEAR
from tallyport.sources.catalog import publish_table
from tallyport.sources.csv_files import read_raw, read_records
from tallyport.sources.lake import BRONZE_TABLE, Lake

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class RefreshOptions:
    """Refresh settings: cleaning parameters, retry policy and the last layer to run."""

    rank_error: float = DEFAULT_RANK_ERROR
    max_year: int = LAST_YEAR
    retries: int = 2
    retry_delay_seconds: float = 0
    stop_after: str = "gold"


def run_refresh(
    spark: SparkSession,
    source: str,
    lake_root: str,
    table: str | None,
    schema: StructType | None = None,
    multiline: bool = False,
    run_id: str | None = None,
    options: RefreshOptions = RefreshOptions(),
    fmt: str = "parquet",
) -> list[LayerReport]:
    """Load the CSV at ``source`` through bronze, silver and gold, and publish gold as ``table``."""
    file_name = str(source).rstrip("/").rsplit("/", 1)[-1]
    read = partial(read_raw, schema=schema) if schema else read_records
    read_source = partial(read, spark, source, multiline=multiline)
    return refresh_lake(
        read_source, file_name, Lake(spark, lake_root, fmt), table, run_id, options
    )


def refresh_lake(
    read_source: Callable[[], DataFrame],
    source_file: str,
    lake: Lake,
    table: str | None,
    run_id: str | None = None,
    options: RefreshOptions = RefreshOptions(),
) -> list[LayerReport]:
    """Rebuild each layer from the stored upstream layer, and return reports for those written.

    Every layer records the ``run_id`` that wrote it. A retry, or a new process with the same id,
    resumes at the first incomplete layer. If retries are exhausted, downstream layers do not run.
    Readers of ``table`` see the previous gold data until the new data has been written.
    """
    run_id = run_id or uuid.uuid4().hex
    ingestion_jobs = {
        "bronze": lambda: run_bronze(read_source(), source_file, lake, run_id)
    }
    return _run_layers(ingestion_jobs, lake, table, run_id, options)


def rebuild_from_bronze(
    lake: Lake,
    table: str | None,
    options: RefreshOptions = RefreshOptions(),
    source: str = BRONZE_TABLE,
) -> list[LayerReport]:
    """Rebuild silver and gold from a bronze table loaded by another job."""
    return _run_layers({}, lake, table, uuid.uuid4().hex, options, source)


def _run_layers(
    ingestion_jobs: Mapping[str, Callable[[], LayerReport]],
    lake: Lake,
    table: str | None,
    run_id: str,
    options: RefreshOptions,
    source: str = BRONZE_TABLE,
) -> list[LayerReport]:
    jobs = {
        **ingestion_jobs,
        "silver": lambda: run_silver(
            lake, options.rank_error, options.max_year, run_id, source
        ),
        "gold": lambda: run_gold(lake, None, run_id),
    }
    target_layers = [
        layer
        for layer in jobs
        if LAYERS.index(layer) <= LAYERS.index(options.stop_after)
    ]
    reports = []

    def is_done(layer: str) -> bool:
        return getattr(lake, layer).receipt().get("run_id") == run_id

    def resume() -> None:
        for layer in dropwhile(is_done, target_layers):
            reports.append(jobs[layer]())
        if table and "gold" in target_layers:
            publish_table(lake.gold, table)

    _with_retries(resume, options)
    return reports


def _with_retries(operation: Callable[[], None], options: RefreshOptions) -> None:
    for retries_left in range(options.retries, 0, -1):
        try:
            return operation()
        except Exception:
            log.exception("The refresh failed; retries left: %d", retries_left)
            time.sleep(options.retry_delay_seconds)
    return operation()
