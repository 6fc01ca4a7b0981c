"""Streaming sources for landing folders. Spark's checkpoint tracks the processed files."""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyport.drops.lines import parse_lines
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.schema import DELIVERY_SCHEMA
from tallyport.sources.landing import extract_data_lines, list_landing

# By default Spark ignores files over a week older than the newest, which could skip late drops.
_MAX_FILE_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_delivery_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream parsed deliveries from Parquet files in ``folder`` and its subfolders."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(DELIVERY_SCHEMA)
        .parquet(str(folder))
    )


def read_csv_drop_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schedule: DropSchedule = DAILY,
) -> DataFrame:
    """Stream records from the dated CSV drops in ``folder``, with file name and arrival time.

    A CSV stream applies one schema to all files, so lines are streamed as text and parsed using
    their own file's header. Headers are read when the stream is created, so recreate it for every
    run. A drop that lands while a run is starting fails that run and is picked up by the next.
    There is no ``line_no``, because tasks reading splits of the same file cannot number its lines.
    """
    pattern = f"{schedule.prefix}_??_??_????.csv"
    listing = list_landing(spark, folder, lambda name: fnmatchcase(name, pattern))
    lines = extract_data_lines(
        _create_stream_reader(spark, files_per_batch).text(f"{folder}/{pattern}"),
        folder,
    )
    file_metadata = listing.select(
        F.col("file_name").alias("source_file"),
        "header_line",
        schedule.drop_date("file_name").isNotNull().alias("is_drop"),
    )
    unlisted_error = F.raise_error(
        F.concat("source_file", F.lit(" landed after the folder was listed."))
    )
    drop_lines = lines.join(file_metadata, "source_file", "left").filter(
        F.when(F.col("header_line").isNull(), unlisted_error).otherwise(
            F.col("is_drop")
        )
    )
    return parse_lines(drop_lines.select(lines.columns), listing)
