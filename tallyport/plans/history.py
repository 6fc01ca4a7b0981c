"""Persist the version history (SCD Type 2) of each transaction."""

from pyspark.sql import DataFrame

from tallyport.drops.corrections import RECENCY_COLUMNS, dated, filter_non_null_ids
from tallyport.drops.versions import build_version_history
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import RECORD_COLUMNS
from tallyport.sources.bucketed_table import BucketedTable
from tallyport.sources.lake import Lake

LOG_TABLE = "bronze/delivery_log"
HISTORY_TABLE = "silver/record_history"


class RecordHistory:
    """Maintains the version history of each id as batches of drops are loaded in any order.

    A late-arriving drop can split an existing version, so the history table alone is not enough
    to apply updates. A log stores every delivered line, and each load rebuilds history from it for
    only the ids in the batch. Both tables are bucketed by id and are never shuffled.
    """

    def __init__(
        self, lake: Lake, schedule: DropSchedule = DAILY, buckets: int | None = None
    ):
        self._schedule = schedule
        self._log = BucketedTable(lake.table(LOG_TABLE), "record_id", buckets)
        self._history = BucketedTable(lake.table(HISTORY_TABLE), "record_id", buckets)

    @frees_scratch
    def load(self, deliveries: DataFrame) -> None:
        """Merge a batch of drops into the history, skipping lines that were already loaded."""
        batch = filter_non_null_ids(dated(deliveries, self._schedule)).select(
            *RECENCY_COLUMNS, *RECORD_COLUMNS
        )
        if not self._history.exists():
            self._log.replace(batch)
            self._history.replace(build_version_history(self._log.read()))
            return
        ids = materialize(batch.select("record_id").distinct())
        with self._log.opened() as delivery_log, self._history.opened() as history:
            existing_lines = materialize(delivery_log.matching(ids))
            new_lines = materialize(
                batch.join(existing_lines, list(RECENCY_COLUMNS), "left_anti")
            )
            delivery_log.append(new_lines)
            history.replace_keys(
                ids, build_version_history(existing_lines.unionByName(new_lines))
            )

    def read(self) -> DataFrame:
        """Return all versions, with ``valid_from``, exclusive ``valid_to`` and ``is_current``."""
        return self._history.read()
