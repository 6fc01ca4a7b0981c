"""List and read the landing folder, where senders deliver one dated CSV drop per day.

A drop is a single file or, if large, a folder of the same name whose part files each start with
the header. A listing (``file_name``, ``arrived_at``, ``header_line``) describes the landing folder
and comes from ``list_landing`` or from the storage service's inventory.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyport.drops.lines import parse_lines
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.runtime import run_concurrently
from tallyport.schema import LISTING_SCHEMA, RECORD_COLUMNS
from tallyport.sources.files import FileEntry, Folder, escape_glob_path


@dataclass(frozen=True)
class DropFile:
    """A listed file matching the drop naming pattern. An empty file has no ``header_line``."""

    file_name: str
    drop_date: date
    arrived_at: datetime
    header_line: str | None


def list_landing(
    spark: SparkSession, folder: str, name_filter: Callable[[str], bool] = bool
) -> DataFrame:
    """List landing entries that pass ``name_filter``, using modification time as arrival time.

    Each header is read with a separate scan, since a combined scan would read every file in full.
    """

    def build_row(entry: FileEntry) -> dict:
        header = _read_header_line(spark, escape_glob_path(folder, entry.name))
        return {
            "file_name": entry.name,
            "arrived_at": entry.modified_at,
            "header_line": header,
        }

    entries = [
        entry for entry in Folder(spark, folder).entries() if name_filter(entry.name)
    ]
    return _create_listing_df(
        spark,
        run_concurrently(spark, *[partial(build_row, entry) for entry in entries]),
    )


def _create_listing_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    # Spark knows the size of an Arrow table, so it can auto-broadcast a small listing in joins.
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(LISTING_SCHEMA))
    return spark.createDataFrame(arrow_table, LISTING_SCHEMA)


def _read_header_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a file, or of any part file in a folder, in a single task."""
    df = spark.read.text(path, recursiveFileLookup=True)
    row = (
        df.where("_metadata.file_block_start = 0")
        .select(F.make_valid_utf8("value"))
        .first()
    )
    return row[0] if row else None


def get_drops_in_range(
    listing: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    schedule: DropSchedule = DAILY,
) -> list[DropFile]:
    """Return the listed drops from ``start_date`` to ``end_date`` inclusive, sorted by date.

    The naming pattern allows at most one drop per day.
    """
    drop_date = F.col("drop_date")
    drops = listing.withColumn("drop_date", schedule.drop_date("file_name"))
    drops = drops.where(drop_date.isNotNull())
    if start_date:
        drops = drops.where(drop_date >= start_date)
    if end_date:
        drops = drops.where(drop_date <= end_date)
    rows = drops.select("file_name", "drop_date", "arrived_at", "header_line").collect()
    return sorted((DropFile(*row) for row in rows), key=lambda drop: drop.drop_date)


def read_drops(
    spark: SparkSession,
    folder: str,
    drops: Sequence[DropFile],
    schedule: DropSchedule = DAILY,
) -> DataFrame:
    """Read drops as typed records tagged with ``source_file`` and ``drop_date``.

    Fields are matched by exact header name, so column order may vary between files. Empty, missing
    and unparseable fields become null, and extra fields are ignored. Only lines that are empty or
    all spaces are skipped. All files are read in a single scan, which Spark splits by size.
    """
    drops = [drop for drop in drops if drop.header_line is not None]
    paths = [escape_glob_path(folder, drop.file_name) for drop in drops]
    lines = extract_data_lines(spark.read.text(paths, recursiveFileLookup=True), folder)
    records = parse_lines(lines, _create_listing_df(spark, list(map(asdict, drops))))
    return records.select(
        "source_file", schedule.drop_date().alias("drop_date"), *RECORD_COLUMNS
    )


def extract_data_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Return ``source_file`` and ``line_text`` from a text scan or stream, skipping file headers.

    Headers are identified by position, since a data line may equal the header. No built-in function
    exposes that position without a shuffle, and Spark's CSV reader discards tab-only lines.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.append(previous_hash, batch["opened_file"])
            is_header = (hashes[1:] != hashes[:-1]) & (hashes[1:] != 0)
            previous_hash = hashes[-1:]
            yield batch.drop_columns("opened_file").filter(~is_header)

    is_first_split = F.col("_metadata.file_block_start") == 0
    path_hash = F.when(is_first_split, F.xxhash64("_metadata.file_path").bitwiseOR(1))
    return text_df.select(
        Folder(text_df.sparkSession, folder).scanned_entry().alias("source_file"),
        F.col("value").alias("line_text"),
        path_hash.otherwise(0).alias("opened_file"),
    ).mapInArrow(skip_headers, "source_file string, line_text string")


def find_drop_for_run(
    listing: DataFrame, run_date: date, schedule: DropSchedule = DAILY
) -> DropFile | None:
    """Return the drop expected by the run on ``run_date``, or ``None`` if it is not listed."""
    expected = listing.where(F.col("file_name") == schedule.file_for_run(run_date))
    return next(iter(get_drops_in_range(expected, schedule=schedule)), None)


def read_dated_drop(
    spark: SparkSession, folder: str, run_date: date, schedule: DropSchedule = DAILY
) -> DataFrame:
    """Read the previous day's drop for ``run_date``; the result is empty if it has not landed."""
    listing = list_landing(
        spark, folder, lambda name: name == schedule.file_for_run(run_date)
    )
    drop = find_drop_for_run(listing, run_date, schedule)
    return read_drops(spark, folder, [drop] if drop else [], schedule)
