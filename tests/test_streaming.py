"""Tests that streaming jobs process rows exactly once across batches, restarts and failures."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyport.schema import DELIVERY_SCHEMA
from tallyport.streaming import layers, monitors
from tallyport.streaming.feed import read_csv_drop_stream, read_delivery_stream
from tallyport.streaming.runner import BATCH_ID, append, write_stream_to_tables
from tests.comparison import assert_same_rows, collect_tuples, values
from tests.failures import failing_writes, remove_last_checkpoint_commit
from tests.made_up import (
    HEADER,
    create_deliveries_df,
    drop,
    write_landing_file,
    record,
    write_table,
)

FILL_VALUES = {
    "export_value_usd": 7.0,
    "quantity": 8.0,
    "growth_rate_pct": None,
    "product_category": " Ores",
}
INCOMPLETE_RECORD = record(
    2,
    country=None,
    product_category=None,
    export_value_usd=None,
    quantity="n/a",
    year=None,
)
CORRECTED_RECORD = record(
    1, country=" QUELMARA", export_value_usd=-50.0, quantity="5 units"
)

# Monday's file arrives exactly at the deadline and Thursday's exactly 72 hours later. The file
# for the previous Sunday arrives 72 hours and one second after Thursday's.
MONDAY_BATCH = drop(
    "trade_raw_05_01_2026.csv",
    "2026-01-06 12:00",
    [record(1), record(1), INCOMPLETE_RECORD],
)
THURSDAY_BATCH = drop(
    "trade_raw_08_01_2026.csv", "2026-01-09 12:00", [record(1), CORRECTED_RECORD]
)
LATE_BATCH = drop(
    "trade_raw_04_01_2026.csv",
    "2026-01-12 12:00:01",
    [record(1), INCOMPLETE_RECORD, record(None)],
)


@pytest.fixture
def eventful_run(spark, landing, lake):
    """Run a job over the three batches, replaying the second to simulate a crash before commit."""

    def run(job):
        for i, rows in enumerate((MONDAY_BATCH, THURSDAY_BATCH)):
            write_table(landing / f"{i}.parquet", "drop_records", rows)
        job(read_delivery_stream(spark, landing, files_per_batch=1), lake)
        remove_last_checkpoint_commit(lake)
        write_table(landing / "late.parquet", "drop_records", LATE_BATCH)
        return job(read_delivery_stream(spark, landing), lake)

    return run


def test_bronze_ingests_each_row_exactly_once(spark, eventful_run):
    bronze_df = eventful_run(layers.ingest_bronze)
    expected_df = create_deliveries_df(spark, MONDAY_BATCH, THURSDAY_BATCH, LATE_BATCH)
    assert_same_rows(bronze_df.select(DELIVERY_SCHEMA.names), expected_df)
    assert len(set(values(bronze_df, "ingestion_timestamp"))) == 3
    assert set(values(bronze_df, "layer")) == {"bronze"}


def test_silver_deduplicates_and_applies_fill_values(eventful_run):
    expected = [
        record(1, quantity=10.0),
        record(None, quantity=10.0),
        record(1, export_value_usd=50.0, quantity=5.0),
        INCOMPLETE_RECORD
        | dict(
            country="Unknown",
            product_category="Ores",
            export_value_usd=7.0,
            quantity=8.0,
        ),
    ]
    silver_df = eventful_run(partial(layers.clean_silver, fills=FILL_VALUES))
    assert_same_rows(silver_df, [tuple(row.values()) for row in expected])


def test_gold_aggregates_distinct_records_without_imputation(eventful_run):
    complete_row = ("Quelmara", 2024, "Machinery", 250.0, 1.0, 3, 0)
    null_amount_row = (
        "Unknown",
        None,
        None,
        None,
        INCOMPLETE_RECORD["growth_rate_pct"],
        1,
        1,
    )
    assert_same_rows(eventful_run(layers.total_gold), [complete_row, null_amount_row])


def test_state_store_size_is_independent_of_description_length(spark, landing, lake):
    rows = [
        record(i, description=random.Random(i).randbytes(20_000).hex())
        for i in range(100)
    ]
    write_table(
        landing / "0.parquet", "drop_records", drop("x.csv", "2026-01-01", rows)
    )
    assert (
        layers.clean_silver(
            read_delivery_stream(spark, landing), lake, FILL_VALUES
        ).count()
        == 100
    )
    state_files = Path(lake.checkpoint("clean_silver"), "state").rglob("*")
    assert sum(file.stat().st_size for file in state_files if file.is_file()) < 200_000


def test_upsert_of_late_file_does_not_overwrite_newer_correction(eventful_run):
    assert_same_rows(
        eventful_run(layers.upsert_records),
        [
            (*CORRECTED_RECORD.values(), date(2026, 1, 8), 5),
            (*INCOMPLETE_RECORD.values(), date(2026, 1, 5), 2),
        ],
    )


def test_quality_monitor_counts_each_row_in_seven_sliding_windows(eventful_run):
    daily_counts = {6: (3, 0, 0, 0, 1), 9: (2, 1, 0, 1, 0), 12: (3, 0, 0, 0, 1)}
    expected = []
    for first_day in range(13):
        window_counts = [
            counts
            for day, counts in daily_counts.items()
            if first_day <= day < first_day + 7
        ]
        start = date(2025, 12, 31) + timedelta(days=first_day)
        expected.append(
            (start, start + timedelta(days=7), *map(sum, zip(*window_counts)))
        )
    assert_same_rows(eventful_run(monitors.monitor_quality), expected)


def test_late_rows_count_in_week_of_file_date_and_are_stored_separately(
    spark, lake, eventful_run
):
    assert_same_rows(
        eventful_run(monitors.monitor_lateness),
        [(date(2025, 12, 29), 0, 3, 0.0, 200.0), (date(2026, 1, 5), 5, 0, 350.0, 0.0)],
    )
    late_df = lake.table(monitors.LATE_ROWS_TABLE).read().drop(BATCH_ID)
    assert_same_rows(late_df, create_deliveries_df(spark, LATE_BATCH))


def test_session_ends_only_when_gap_exceeds_72_hours(eventful_run):
    monday_ts, thursday_ts, late_ts = (
        rows[0]["arrived_at"] for rows in (MONDAY_BATCH, THURSDAY_BATCH, LATE_BATCH)
    )
    assert_same_rows(
        eventful_run(monitors.monitor_spells),
        [
            ("Quelmara", monday_ts, thursday_ts, 4),
            ("Quelmara", late_ts, late_ts, 2),
            ("Unknown", monday_ts, monday_ts, 1),
            ("Unknown", late_ts, late_ts, 1),
        ],
    )


def test_restart_completes_batch_written_to_only_one_of_two_tables(
    spark, landing, lake
):
    write_table(landing / "late.parquet", "drop_records", LATE_BATCH)
    late_rows_table = lake.table(monitors.LATE_ROWS_TABLE)
    with failing_writes(late_rows_table), pytest.raises(StreamingQueryException):
        monitors.monitor_lateness(read_delivery_stream(spark, landing), lake)
    weekly_df = monitors.monitor_lateness(read_delivery_stream(spark, landing), lake)
    assert (values(weekly_df, "late_rows"), late_rows_table.read().count()) == ([3], 3)


def test_lost_checkpoint_raises_instead_of_loading_duplicates(spark, landing, lake):
    write_table(landing / "0.parquet", "drop_records", MONDAY_BATCH)
    writers = {lake.bronze: append(lake.bronze)}
    write_stream_to_tables(
        read_delivery_stream(spark, landing), lake.checkpoint("lost"), writers
    )
    write_table(landing / "1.parquet", "drop_records", THURSDAY_BATCH)
    with pytest.raises(StreamingQueryException, match="kept or reset together"):
        write_stream_to_tables(
            read_delivery_stream(spark, landing), lake.checkpoint("new"), writers
        )


def test_empty_landing_dir_produces_empty_tables(spark, landing, lake):
    assert layers.total_gold(read_delivery_stream(spark, landing), lake).isEmpty()
    assert layers.ingest_bronze(read_delivery_stream(spark, landing), lake).isEmpty()


def test_csv_stream_uses_per_file_headers_and_includes_old_files(spark, landing, lake):
    write_landing_file(
        landing / "trade_raw_02_03_2026.csv", [HEADER, record(1), ""], "2026-03-03"
    )
    write_landing_file(landing / "trade_raw_31_02_2026.csv", [HEADER, record(2)])
    write_landing_file(landing / "handover.txt", ["The feed was down", "for four days"])
    layers.ingest_bronze(read_csv_drop_stream(spark, landing), lake)
    write_landing_file(
        landing / "trade_raw_01_01_2026.csv",
        ["country,record_id", "Peru,3"],
        "2026-01-02",
    )
    for _ in range(2):
        bronze_df = layers.ingest_bronze(read_csv_drop_stream(spark, landing), lake)
    assert sorted(
        collect_tuples(
            bronze_df.select("record_id", "country", "source_file", "arrived_at")
        )
    ) == [
        (1, "Quelmara", "trade_raw_02_03_2026.csv", datetime(2026, 3, 3)),
        (3, "Peru", "trade_raw_01_01_2026.csv", datetime(2026, 1, 2)),
    ]


def test_csv_file_arriving_during_startup_is_ingested_by_next_run(spark, landing, lake):
    write_landing_file(landing / "trade_raw_01_03_2026.csv", [HEADER, record(1)])
    stream_df = read_csv_drop_stream(spark, landing)
    write_landing_file(landing / "trade_raw_02_03_2026.csv", [HEADER, record(2)])
    with pytest.raises(
        StreamingQueryException, match="landed after the folder was listed"
    ):
        layers.ingest_bronze(stream_df, lake)
    bronze_df = layers.ingest_bronze(read_csv_drop_stream(spark, landing), lake)
    assert values(bronze_df, "record_id") == [1, 2]
