"""Ingest delivered CSV files as line-numbered records, and build a folder of queryable tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.drops.lines import parse_lines
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import RECORD_SCHEMA, REGISTER_SCHEMA
from tallyport.sources.csv_files import read_raw
from tallyport.sources.datasets import EXTRACT_FILE, get_table_path
from tallyport.sources.files import Folder
from tallyport.sources.landing import list_landing, get_drops_in_range
from tallyport.sources.numbered_lines import read_lines


def read_drop_lines(
    spark: SparkSession,
    landing: str,
    first: date | None = None,
    last: date | None = None,
    schedule: DropSchedule = DAILY,
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines and file listing of the drops dated ``first`` to ``last``."""
    listing = list_landing(
        spark, landing, lambda name: schedule.is_drop(name, first, last)
    )
    file_names = [
        drop.file_name for drop in get_drops_in_range(listing, first, last, schedule)
    ]
    return read_lines(spark, landing, file_names), listing


@frees_scratch
def read_deliveries(
    spark: SparkSession,
    landing: str,
    first: date | None = None,
    last: date | None = None,
    schedule: DropSchedule = DAILY,
) -> DataFrame:
    """Parse drops in the date range into merge-ready records with file, line and arrival time."""
    return materialize(
        parse_lines(*read_drop_lines(spark, landing, first, last, schedule))
    )


@frees_scratch
def build_data_folder(
    spark: SparkSession,
    landing: str,
    register: str,
    data_dir: str,
    unparsed_since: date = date.max,
) -> None:
    """Write the five source tables from a landing folder and the country register CSV.

    The landing folder's ``trade_raw.csv`` is the extract. All other files are treated as drops,
    regardless of name, and stored as parsed records. Those that arrived on or after
    ``unparsed_since`` are stored as raw lines instead, so that their format can be validated.
    The output tables must not already exist.
    """
    sources = {
        "export_records": (f"{landing}/{EXTRACT_FILE}", RECORD_SCHEMA),
        "country_register": (register, REGISTER_SCHEMA),
    }
    for name, (path, schema) in sources.items():
        read_raw(spark, path, schema).select(schema.names).write.parquet(
            get_table_path(data_dir, name)
        )

    listing = list_landing(spark, landing)
    listing.write.parquet(get_table_path(data_dir, "landing_files"))
    drops = [
        entry
        for entry in Folder(spark, landing).entries()
        if entry.name != EXTRACT_FILE
    ]
    recent_files = {
        entry.name for entry in drops if entry.modified_at.date() >= unparsed_since
    }
    read_lines(spark, landing, recent_files).write.parquet(
        get_table_path(data_dir, "drop_lines")
    )
    older_lines = read_lines(
        spark, landing, {entry.name for entry in drops} - recent_files
    )
    parse_lines(older_lines, listing).write.parquet(
        get_table_path(data_dir, "drop_records")
    )
