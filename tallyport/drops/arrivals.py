"""Pre-ingestion checks on the landing folder's file listing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.csv_fields import header_names
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.schema import RECORD_COLUMNS


def _with_row_count(files: DataFrame, rows: DataFrame, alias: str) -> DataFrame:
    counts = rows.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias(alias)
    )
    return files.join(counts, "file_name", "left").select(
        *files.columns, F.coalesce(alias, F.lit(0)).alias(alias)
    )


def audit_arrivals(
    listing: DataFrame,
    deliveries: DataFrame,
    first_run: date,
    last_run: date,
    schedule: DropSchedule = DAILY,
) -> DataFrame:
    """Return each run date's file status: ``ready``, ``waited``, ``late`` or ``missing``.

    The status ignores file contents, so a zero-byte file counts as arrived. Use ``row_count``,
    the number of ``deliveries`` rows with that ``source_file``, to detect empty files.
    """
    run_date = F.col("run_date")
    arrived_at = F.col("arrived_at")
    run_dates = listing.sparkSession.tvf.explode(
        F.sequence(F.lit(first_run), F.lit(last_run))
    )
    expected_file = schedule.file_name(F.date_sub(run_date, 1))
    runs = run_dates.toDF("run_date").withColumn("file_name", expected_file)
    status = (
        F.when(arrived_at.isNull(), "missing")
        .when(arrived_at <= schedule.run_start(run_date), "ready")
        .when(arrived_at <= schedule.deadline(run_date), "waited")
        .otherwise("late")
    )
    run_statuses = runs.join(listing, "file_name", "left").select(
        "run_date", "file_name", "arrived_at", status.alias("status")
    )
    return _with_row_count(run_statuses, deliveries, "row_count")


def detect_header_drift(
    listing: DataFrame,
    lines: DataFrame,
    expected_columns: Sequence[str] = RECORD_COLUMNS,
    schedule: DropSchedule = DAILY,
) -> DataFrame:
    """Return drops with missing, added or reordered header columns, and their line counts."""
    expected = F.lit(list(expected_columns))
    actual = F.col("found")
    added_columns = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    # array_intersect preserves the order of its first argument.
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    drifted_files = (
        listing.filter(schedule.drop_date("file_name").isNotNull())
        .withColumn("found", header_names("header_line"))
        .filter(actual != expected)
        .select(
            "file_name",
            F.array_join(F.array_except(expected, actual), ",").alias(
                "missing_columns"
            ),
            F.array_join(added_columns, ",").alias("added_columns"),
            is_reordered.alias("is_reordered"),
        )
    )
    return _with_row_count(drifted_files, lines, "line_count")
