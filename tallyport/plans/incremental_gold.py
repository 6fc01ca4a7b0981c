"""Update gold incrementally, one batch at a time, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import finish_cleaning, repair_numbers
from tallyport.cleaning.statistics import store_fill_statistics, load_fill_values
from tallyport.marts.summary import (
    MEASURE_INPUT_COLUMNS,
    merge_subtotals,
    aggregate_measures,
    subtotals,
)
from tallyport.operators.duplicates import drop_exact_duplicates, hash_row
from tallyport.schema import GOLD_KEYS, RECORD_COLUMNS
from tallyport.sources.bucketed_table import BucketedTable
from tallyport.sources.catalog import publish_table
from tallyport.sources.lake import Lake

LEDGER_TABLE = "bronze/loaded_records"
SUBTOTALS_TABLE = "gold/trade_subtotals"


class IncrementalGold:
    """A gold table that counts each distinct raw record once, using the extract's fill values.

    A ledger stores the digest, numeric values and batch number of every loaded record. It is
    bucketed by digest, so a batch is deduplicated against that column without shuffling the ledger.
    The subtotals record the last batch they include, so if a merge fails between its two writes,
    the next merge completes it.
    """

    def __init__(self, lake: Lake, buckets: int | None = None):
        self._lake = lake
        self._ledger = BucketedTable(lake.table(LEDGER_TABLE), "digest", buckets)
        self._subtotals = lake.table(SUBTOTALS_TABLE)

    def load_extract(self, extract: DataFrame) -> None:
        """Reinitialize the ledger, fill values and subtotals from the extract."""
        self._ledger.replace(_build_ledger_entries(extract, batch_no=0))
        store_fill_statistics(self._ledger.read(), self._lake)
        self._subtotals.replace(
            self._summed(self._ledger.read()).withColumn("batch_no", F.lit(0))
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge a batch's new records into the subtotals. Replaying a batch is idempotent."""
        totals = self._subtotals.read()
        batch_no = (
            last.batch_no + 1 if (last := totals.select("batch_no").first()) else 1
        )
        with self._ledger.opened() as ledger:
            entries = ledger.aligned(_build_ledger_entries(deliveries, batch_no))
            ledger.append(entries.join(ledger.rows(), "digest", "left_anti"))

        pending = self._ledger.read().filter(F.col("batch_no") == batch_no)
        merged = merge_subtotals(totals.drop("batch_no"), self._summed(pending))
        self._subtotals.replace(merged.withColumn("batch_no", F.lit(batch_no)))

    def publish(self, table: str | None) -> DataFrame:
        """Overwrite gold from the subtotals, publish it if ``table`` is set, and return it."""
        gold = self._lake.gold.replace(aggregate_measures(self._subtotals.read()))
        if table:
            publish_table(self._lake.gold, table)
        return gold

    def _summed(self, entries: DataFrame) -> DataFrame:
        return subtotals(finish_cleaning(entries, load_fill_values(self._lake)))


def _build_ledger_entries(records: DataFrame, batch_no: int) -> DataFrame:
    deduplicated = drop_exact_duplicates(records.select(*RECORD_COLUMNS))
    columns = (
        hash_row(deduplicated).alias("digest"),
        *GOLD_KEYS,
        *MEASURE_INPUT_COLUMNS,
        "quantity",
    )
    return repair_numbers(
        deduplicated.select(*columns, F.lit(batch_no).alias("batch_no"))
    )
