"""Streaming monitors for the daily feed: data quality, late arrivals and per-country reporting gaps.

No monitor uses a watermark, so late rows are never dropped. State still stays small because it
grows with the number of days and senders rather than with the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.drops.corrections import dated
from tallyport.functions.checks import delivery_rules
from tallyport.functions.numbers import finite_amount, sum_or_zero
from tallyport.functions.repairs import normalize_country
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.schema import LAST_YEAR
from tallyport.sources.lake import Lake
from tallyport.streaming.runner import (
    BATCH_ID,
    make_accumulating_writer,
    append,
    write_stream_to_tables,
)

LATE_ROWS_TABLE = "quarantine/late_rows"

# Each micro-batch writes one checkpoint file per state partition, and Spark never coalesces these
# partitions. Rows are pre-aggregated before reaching the state store, so a few are enough. The
# partition count is fixed in the checkpoint on the first run.
STATE_PARTITIONS = 2


def monitor_quality(
    stream: DataFrame,
    lake: Lake,
    days: int = 7,
    max_year: int = LAST_YEAR,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Count rows and rule violations in sliding windows of ``days`` days, starting each midnight.

    The stream aggregates by arrival date and the sliding windows are built from those daily
    counts, so each row is aggregated once rather than once per overlapping window.
    """
    table = lake.table("gold/quality_windows")
    rules = delivery_rules(max_year)
    daily_counts = stream.groupBy(F.window("arrived_at", "1 day").alias("day")).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(condition).alias(name) for name, condition in rules.items()],
    )

    def write_windows(counts_df: DataFrame, _: int) -> None:
        windows_df = counts_df.groupBy(
            F.window("day.start", f"{days} days", "1 day")
        ).agg(*[F.sum(name).alias(name) for name in ("row_count", *rules)])
        bounds = [
            F.to_date(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        table.replace(windows_df.select(*bounds, "row_count", *rules))

    checkpoint = lake.checkpoint("monitor_quality")
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    write_stream_to_tables(
        daily_counts, checkpoint, {table: write_windows}, "complete", settings
    )
    return table.read()


def monitor_lateness(
    stream: DataFrame, lake: Lake, schedule: DropSchedule = DAILY
) -> DataFrame:
    """Aggregate on-time and late rows by drop week, and quarantine the late rows unchanged.

    A row is late if it arrived after the deadline of the run for its drop. No scheduled run has
    processed such a row, so it needs reprocessing.
    """
    weekly_table = lake.table("gold/weekly_punctuality")
    quarantine_table = lake.table(LATE_ROWS_TABLE)
    is_late = F.col("arrived_at") > schedule.deadline(F.date_add("drop_date", 1))

    def aggregate_by_week(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(F.trunc("drop_date", "week").alias("week_start")).agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            sum_or_zero(F.when(~is_late, finite_amount())).alias("on_time_value"),
            sum_or_zero(F.when(is_late, finite_amount())).alias("late_value"),
        )

    def quarantine_late_rows(batch_df: DataFrame, batch_id: int) -> None:
        append(quarantine_table)(batch_df.filter(is_late).drop("drop_date"), batch_id)

    writers = {
        weekly_table: make_accumulating_writer(
            weekly_table, aggregate_by_week, ["week_start"]
        ),
        quarantine_table: quarantine_late_rows,
    }
    write_stream_to_tables(
        dated(stream, schedule), lake.checkpoint("monitor_lateness"), writers
    )
    return weekly_table.read().drop(BATCH_ID)


def monitor_spells(
    stream: DataFrame,
    lake: Lake,
    max_gap_hours: int = 72,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Sessionize arrivals by country, ending a session after a gap longer than ``max_gap_hours``."""
    table = lake.table("gold/reporting_spells")
    sessions_df = (
        stream.withColumn("country", normalize_country())
        .groupBy("country", F.session_window("arrived_at", f"{max_gap_hours} hours"))
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.count("*").alias("row_count"),
        )
        .drop("session_window")
    )
    # Merge sessions before the shuffle so that a skewed country key does not overload one task.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    write_stream_to_tables(
        sessions_df,
        lake.checkpoint("monitor_spells"),
        {table: lambda batch_df, _: table.replace(batch_df)},
        "complete",
        local_merge_settings | {"spark.sql.shuffle.partitions": str(state_partitions)},
    )
    return table.read()
