"""Readers for the named queries' trade tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.schema import (
    DELIVERY_SCHEMA,
    LINES_SCHEMA,
    LISTING_SCHEMA,
    RECORD_SCHEMA,
    REGISTER_SCHEMA,
)

# Source file name of the full extract.
EXTRACT_FILE = "trade_raw.csv"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract, parsed but not cleaned."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        get_table_path(data_dir, "export_records")
    )


def drop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uncleaned daily drop records with their source file, line number and arrival time."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        get_table_path(data_dir, "drop_records")
    )


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed data lines of the drops."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        get_table_path(data_dir, "drop_lines")
    )


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder listing: each file's name, arrival time and header line."""
    return spark.read.schema(LISTING_SCHEMA).parquet(
        get_table_path(data_dir, "landing_files")
    )


def country_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of official country names, regions and income groups."""
    return spark.read.schema(REGISTER_SCHEMA).parquet(
        get_table_path(data_dir, "country_register")
    )
