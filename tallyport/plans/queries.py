"""Named queries on a data folder. Each runs a job in a temporary lake and returns the result."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.cleaning.records import clean_records
from tallyport.plans.batches import split_into_arrival_batches
from tallyport.plans.compaction import compact, summarize_by_year
from tallyport.plans.current_gold import refresh_current_gold
from tallyport.plans.evolving_bronze import EvolvingBronze
from tallyport.plans.history import RecordHistory
from tallyport.plans.incremental_gold import IncrementalGold
from tallyport.plans.layers import run_bronze, run_gold, run_silver
from tallyport.plans.reconciliation import summarize_layers
from tallyport.plans.refresh import refresh_lake
from tallyport.plans.upsert import RecordTable
from tallyport.runtime import frees_scratch
from tallyport.sources.catalog import read_published, generate_unique_table_name
from tallyport.sources.datasets import (
    EXTRACT_FILE,
    drop_lines,
    drop_records,
    export_records,
    landing_files,
)
from tallyport.sources.lake import Lake

BAD_DROPS = (
    "trade_raw_22_01_2026.csv",
    "trade_raw_10_02_2026.csv",
    "trade_raw_19_03_2026.csv",
)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver layer after deduplication, repair, imputation and standardization."""
    lake = Lake.temporary(spark)
    run_bronze(export_records(spark, data_dir), EXTRACT_FILE, lake)
    run_silver(lake)
    return lake.silver.read()


@frees_scratch
def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published gold table, aggregated from silver imputed with exact medians."""
    lake = Lake.temporary(spark)
    table = generate_unique_table_name()
    lake.silver.replace(clean_records(export_records(spark, data_dir), rank_error=0))
    run_gold(lake, table)
    return read_published(spark, table)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count after a refresh, reconciled from bronze to gold."""
    lake = Lake.temporary(spark)
    refresh_lake(
        lambda: export_records(spark, data_dir), EXTRACT_FILE, lake, table=None
    )
    return summarize_layers(lake)


def _build_merged_record_table(
    spark: SparkSession, data_dir: str, batches: int
) -> RecordTable:
    record_table = RecordTable(Lake.temporary(spark))
    record_table.load_extract(export_records(spark, data_dir))
    for batch in split_into_arrival_batches(drop_records(spark, data_dir), batches):
        record_table.merge(batch)
    return record_table


def record_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Return the extract after upserting all drops into it by transaction id."""
    return _build_merged_record_table(spark, data_dir, batches).read()


def drop_rollback(
    spark: SparkSession, data_dir: str, files: Collection[str] = BAD_DROPS
) -> DataFrame:
    """Merge all drops, roll back ``files``, and return the outcome per affected transaction."""
    return _build_merged_record_table(spark, data_dir, batches=1).withdraw(files)


def current_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published gold from the extract and all valid deliveries, with corrections applied."""
    readers = export_records, drop_records, drop_lines, landing_files
    lake = Lake.temporary(spark)
    table = generate_unique_table_name()
    refresh_current_gold(*(read(spark, data_dir) for read in readers), lake, table)
    return read_published(spark, table)


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return daily completeness statistics for every column seen in any drop."""
    bronze = EvolvingBronze(Lake.temporary(spark))
    bronze.load(drop_lines(spark, data_dir), landing_files(spark, data_dir), batches)
    return bronze.coverage()


def record_history(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Return every version of each transaction in the drops, with its validity period."""
    history = RecordHistory(Lake.temporary(spark))
    for batch in split_into_arrival_batches(drop_records(spark, data_dir), batches):
        history.load(batch)
    return history.read()


def gold_incremental_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return published gold after merging the drops into the extract's aggregates in batches."""
    gold = IncrementalGold(Lake.temporary(spark))
    table = generate_unique_table_name()
    gold.load_extract(export_records(spark, data_dir))
    for batch in split_into_arrival_batches(drop_records(spark, data_dir), batches):
        gold.merge(batch)
    gold.publish(table)
    return read_published(spark, table)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by source file, compact it by year, and return yearly statistics."""
    bronze = Lake.temporary(spark).bronze
    deliveries = drop_records(spark, data_dir)
    with_file_key = deliveries.withColumn("file_key", F.xxhash64("source_file"))
    # An explicit partition value keeps the table readable even when there are no drops.
    bronze.replace_partitions(with_file_key, "file_key", [0])
    compact(bronze, ["year"], columns=deliveries.columns)
    return summarize_by_year(bronze)
