"""Compact a layer's small files into fewer, larger files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.runtime import session_settings
from tallyport.sources.files import Folder, TemporaryFolder, unused_name
from tallyport.sources.stored_table import (
    StoredTable,
    invalidate_file_listings,
    require_row_count,
)

DEFAULT_FILE_BYTES = 256 * 2**20

# Approximate ratio of shuffle size to columnar file size for the same rows.
_SHUFFLE_INFLATION = 3


def compact(
    table: StoredTable,
    partition_by: Sequence[str] | None = None,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
    columns: Sequence[str] = ("*",),
) -> str:
    """Rewrite a table's ``columns`` into files near the target size, optionally repartitioning it.

    Rebalancing sends each small partition to one task and splits skewed partitions across tasks.
    The output is staged next to the table and swapped in once its row count has been validated.
    Returns the URI of the backup directory, which the caller must clean up. Do not partition by a
    column that may contain empty strings: Spark reads them back as null.
    """
    df = table.read().select(*columns)
    metadata = table.receipt()
    if "buckets" in metadata:
        raise ValueError(
            f"{table.path} is bucketed; its merges keep its files in order."
        )
    row_count, (parent, _, name) = df.count(), table.path.rpartition("/")
    keys = (
        _discover_partition_keys(table.folder) if partition_by is None else partition_by
    )
    task_bytes = target_file_bytes * _SHUFFLE_INFLATION
    aqe_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        # More tasks produce more files, unless the output is already split by partition.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": str(
            bool(keys)
        ).lower(),
    }
    staging = TemporaryFolder(table.spark, parent, "_compacting")
    try:
        staged_table = StoredTable(table.spark, f"{staging.path}/rows", table.fmt)
        # An empty table has no partitions, so write it unpartitioned to preserve the schema.
        writer = df.hint("rebalance", *keys).write.partitionBy(
            *keys if row_count else []
        )
        with session_settings(table.spark, aqe_conf):
            writer.save(staged_table.path, table.fmt)
        require_row_count(staged_table.read(), row_count)
        staged_table.sign(**metadata)
        backup = Folder(
            table.spark, f"{parent}/_{unused_name('uncompacted')}_{name.split('=')[-1]}"
        )
        _swap_table_dirs(table.folder, staged_table.folder, backup)
    finally:
        staging.remove()
    invalidate_file_listings(table.spark)
    return backup.uri()


def _discover_partition_keys(folder: Folder, subpath: str = "") -> list[str]:
    subdir = next(
        (entry.name for entry in folder.entries(subpath) if entry.is_folder), None
    )
    return (
        [subdir.split("=")[0], *_discover_partition_keys(folder, f"{subpath}/{subdir}")]
        if subdir
        else []
    )


def _swap_table_dirs(table: Folder, new: Folder, old: Folder) -> None:
    table.move_to(old)
    try:
        new.move_to(table)
    except BaseException:
        old.move_to(table)
        raise


def summarize_by_year(bronze: StoredTable) -> DataFrame:
    """Return row, source file and data file counts and the arrival time range per trade year."""
    df = bronze.read().select("*", F.input_file_name().alias("data_file"))
    file_stats = df.groupBy("year", "source_file", "data_file").agg(
        F.count("*").alias("rows"),
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
    )
    return file_stats.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("source_file").alias("source_file_count"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
        F.count_distinct("data_file").alias("data_file_count"),
    )
