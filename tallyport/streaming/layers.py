"""Incrementally update the bronze, silver and gold layers from a stream of deliveries.

Each job processes all available data, stops and returns its output table. Later calls, from the
same process or another, resume from the job's checkpoint in the lake.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import (
    FillValues,
    finish_cleaning,
    repair_records,
    repair_numbers,
)
from tallyport.drops.corrections import dated, get_latest_records, filter_non_null_ids
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.marts.summary import (
    MEASURE_INPUT_COLUMNS,
    build_measure_exprs,
    subtotals,
)
from tallyport.operators.duplicates import hash_row
from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import CONTENT_COLUMNS, GOLD_KEYS, RECORD_COLUMNS
from tallyport.sources.bucketed_table import BucketedTable
from tallyport.sources.lake import Lake
from tallyport.streaming.runner import (
    BATCH_ID,
    make_accumulating_writer,
    append,
    write_stream_to_tables,
)

# Keep unbounded state on executor disks, and upload only the changelog when checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Salting spreads a heavily duplicated record across up to this many tasks.
_SALT_BUCKETS = 256


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Emit ``columns`` once per distinct record, in the micro-batch where it first appears.

    The state stores hashes rather than full records. Records are deduplicated within each input
    split and then across splits, so a heavily duplicated record does not overload one task. There
    is no watermark, since duplicates can arrive arbitrarily late.
    """
    records = stream.select(*RECORD_COLUMNS)
    salt = F.spark_partition_id() % _SALT_BUCKETS
    salted = records.select(
        hash_row(records).alias("digest"), salt.alias("salt"), *columns
    )
    return (
        salted.dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .select(*columns)
    )


def ingest_bronze(stream: DataFrame, lake: Lake) -> DataFrame:
    """Append every newly landed row to bronze exactly once, with its ingestion metadata."""
    path = lake.path("bronze/streamed_records")
    bronze_df = add_ingestion_metadata(stream)
    writer = bronze_df.writeStream.format(lake.fmt).trigger(availableNow=True)
    writer.start(
        path, checkpointLocation=lake.checkpoint("ingest_bronze")
    ).awaitTermination()
    return lake.spark.read.load(path, format=lake.fmt, schema=bronze_df.schema)


def clean_silver(stream: DataFrame, lake: Lake, fills: FillValues) -> DataFrame:
    """Deduplicate new records, clean them with precomputed ``fills`` and append them to silver."""
    table = lake.table("silver/streamed_records")
    cleaned = finish_cleaning(repair_numbers(deduplicate_stream(stream)), fills)
    checkpoint = lake.checkpoint("clean_silver")
    write_stream_to_tables(
        cleaned, checkpoint, {table: append(table)}, settings=_ROCKSDB_STATE_SETTINGS
    )
    return table.read().drop(BATCH_ID)


def total_gold(stream: DataFrame, lake: Lake) -> DataFrame:
    """Aggregate new distinct records into a running summary, without imputing numeric values.

    ``missing_values`` counts the records whose amount is null and thus excluded from the total.
    """
    table = lake.table("gold/live_subtotals")
    writers = {table: make_accumulating_writer(table, subtotals, GOLD_KEYS)}
    records = repair_records(
        deduplicate_stream(stream, [*GOLD_KEYS, *MEASURE_INPUT_COLUMNS])
    )
    write_stream_to_tables(
        records,
        lake.checkpoint("total_gold"),
        writers,
        settings=_ROCKSDB_STATE_SETTINGS,
    )
    missing_count = F.sum(F.col("row_count") - F.col("value_count")).alias(
        "missing_values"
    )
    return table.read().groupBy(*GOLD_KEYS).agg(*build_measure_exprs(), missing_count)


def upsert_records(
    stream: DataFrame, lake: Lake, schedule: DropSchedule = DAILY
) -> DataFrame:
    """Upsert the latest record for each transaction, even if drops arrive out of order."""

    def select_latest(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, CONTENT_COLUMNS, F.sum("rows_received").alias("rows_received")
        )

    @frees_scratch
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= 0:
            table.replace(select_latest(batch_df).withColumn(BATCH_ID, F.lit(batch_id)))
            return
        changes = materialize(select_latest(batch_df))
        with table.opened() as buckets:
            existing = materialize(buckets.matching(changes))
            # On replay, skip IDs this batch already updated to avoid double-counting their rows.
            pending = changes.join(
                existing.filter(F.col(BATCH_ID) == batch_id), "record_id", "left_anti"
            )
            merged = select_latest(existing.drop(BATCH_ID).unionByName(pending))
            buckets.replace_keys(changes, merged.withColumn(BATCH_ID, F.lit(batch_id)))

    table = BucketedTable(lake.table("silver/live_records"), "record_id")
    records = filter_non_null_ids(dated(stream, schedule)).withColumn(
        "rows_received", F.lit(1)
    )
    write_stream_to_tables(
        records, lake.checkpoint("upsert_records"), {table.stored: upsert_batch}
    )
    return table.read().drop("line_no", BATCH_ID)
