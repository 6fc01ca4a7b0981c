"""Resolve corrections from later drops and compute their effect on aggregates.

A transaction's latest row is the one with the greatest drop date, then the greatest line number.
Arrival time does not affect this order, so a late-arriving older drop never reverts a correction.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import standardize_text
from tallyport.functions.numbers import finite_amount, sum_or_zero
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.runtime import materialize
from tallyport.schema import GOLD_KEYS

RECENCY_COLUMNS = ("drop_date", "line_no")


def dated(deliveries: DataFrame, schedule: DropSchedule = DAILY) -> DataFrame:
    """Add ``drop_date``, keeping only rows whose file name follows the drop naming convention."""
    return deliveries.withColumn("drop_date", schedule.drop_date()).dropna(
        subset="drop_date"
    )


def filter_non_null_ids(records: DataFrame) -> DataFrame:
    """Return rows with a non-null ``record_id``."""
    return records.filter(F.col("record_id").isNotNull())


def unnumbered(records: DataFrame) -> DataFrame:
    """Return rows with a null ``record_id``. These bypass ID joins to avoid null-key skew."""
    return records.filter(F.col("record_id").isNull())


def get_latest_records(
    drops: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each ID's latest ``columns``, drop date and line number, plus any extra aggregates.

    Uses an aggregation rather than a window, so each task shuffles only one row per hot key.
    """
    latest = F.max_by(
        F.struct(*columns, *RECENCY_COLUMNS), F.struct(*RECENCY_COLUMNS)
    ).alias("latest")
    grouped = drops.groupBy("record_id").agg(latest, *aggregates)
    return grouped.select("record_id", "latest.*", *grouped.columns[2:])


def compute_restatements(
    extract: DataFrame, deliveries: DataFrame, schedule: DropSchedule = DAILY
) -> DataFrame:
    """Return before and after counts and values for groups affected by corrections to the extract.

    IDs absent from the extract are not corrections and are ignored. Missing values are not imputed.
    """
    columns = [*GOLD_KEYS, "export_value_usd"]
    corrections = materialize(
        get_latest_records(
            filter_non_null_ids(dated(deliveries, schedule)), columns
        ).join(extract.select("record_id").distinct(), "record_id")
    )
    replaced_ids = corrections.select("record_id", F.lit(False).alias("after"))
    original_rows = (
        drop_exact_duplicates(filter_non_null_ids(extract))
        .join(replaced_ids, "record_id", "left")
        .unionByName(
            drop_exact_duplicates(unnumbered(extract)), allowMissingColumns=True
        )
        .select(
            *columns,
            F.lit(True).alias("before"),
            F.col("after").isNull().alias("after")
        )
    )
    replacement_rows = corrections.select(
        *columns, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    before, after = F.col("before"), F.col("after")
    return (
        standardize_text(original_rows.unionByName(replacement_rows))
        .groupBy(*GOLD_KEYS)
        .agg(
            F.count_if(before).alias("count_before"),
            F.count_if(after).alias("count_after"),
            sum_or_zero(F.when(before, finite_amount())).alias("value_before"),
            sum_or_zero(F.when(after, finite_amount())).alias("value_after"),
            F.bool_or(before != after).alias("is_touched"),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def compute_totals_as_of(
    deliveries: DataFrame, as_of_dates: Sequence[date], schedule: DropSchedule = DAILY
) -> DataFrame:
    """Compute point-in-time totals by year and category from drops received before each date.

    One aggregation finds each ID's latest row for all ``as_of_dates``, so rows are shuffled once.
    """
    row = F.struct("year", "product_category", finite_amount().alias("value"))

    def get_latest_as_of(as_of_date: date) -> Column:
        has_arrived = F.col("arrived_at") < F.lit(as_of_date).cast("timestamp_ntz")
        latest = F.max_by(row, F.when(has_arrived, F.struct(*RECENCY_COLUMNS)))
        return F.struct(F.lit(as_of_date).alias("as_of"), latest.alias("latest"))

    snapshots = (
        filter_non_null_ids(dated(deliveries, schedule))
        .groupBy("record_id")
        .agg(F.array(*map(get_latest_as_of, as_of_dates)).alias("states"))
        .select(F.inline("states"))
        .filter(F.col("latest").isNotNull())
        .select("as_of", "latest.*")
    )
    return (
        standardize_text(snapshots)
        .groupBy("as_of", "year", "product_category")
        .agg(
            F.count("*").alias("record_count"),
            sum_or_zero("value").alias("total_export_value"),
        )
    )
