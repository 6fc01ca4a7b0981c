"""Tests for the scheduled daily run and backfills, using on-disk landing directories."""

from datetime import date

import pytest

from tallyport.plans.daily import DATED_TABLE, run_backfill, run_daily
from tallyport.plans.refresh import rebuild_from_bronze
from tallyport.runtime import session_settings
from tallyport.sources.catalog import read_published
from tallyport.sources.landing import read_dated_drop
from tallyport.streaming.feed import read_csv_drop_stream
from tallyport.streaming.layers import ingest_bronze
from tests.comparison import assert_same_rows, collect_tuples, values
from tests.made_up import HEADER, write_landing_file, record

RUN_DATE = date(2026, 4, 1)
EXPECTED = "trade_raw_31_03_2026.csv"


def test_daily_run_is_idempotent_and_reprocesses_resent_file(
    spark, landing, lake, table_name
):
    write_landing_file(
        landing / "trade_raw_30_03_2026.csv", [HEADER, record(9)], "2026-03-31 08:00"
    )
    write_landing_file(
        landing / EXPECTED,
        [HEADER, record(1), record(1), "", record(2)],
        "2026-04-01 08:00",
    )
    run = run_daily(RUN_DATE, landing, lake, table_name)
    assert (run.succeeded, run.file_name) == (True, EXPECTED)
    assert [layer.row_count for layer in run.layers] == [3, 2, 1]
    assert values(lake.silver.read(), "source_file") == [EXPECTED, EXPECTED]

    retry = run_daily(RUN_DATE, landing, lake, table_name)
    assert (retry.succeeded, retry.layers) == (True, [])
    assert values(read_published(spark, table_name), "transaction_count") == [2]

    write_landing_file(
        landing / EXPECTED, [HEADER, *map(record, range(5))], "2026-04-01 12:00"
    )
    assert run_daily(RUN_DATE, landing, lake, table_name).succeeded
    assert values(read_published(spark, table_name), "transaction_count") == [5]


@pytest.mark.parametrize(
    ("name", "lines", "arrived_at", "failure"),
    [
        (EXPECTED.upper(), [HEADER, record()], "2026-04-01 08:00", "has not arrived"),
        (EXPECTED, [HEADER, record()], "2026-04-01 12:00:01", "arrived too late"),
        (EXPECTED, [], "2026-04-01 08:00", "has no header"),
    ],
)
def test_daily_run_writes_nothing_without_valid_file(
    spark, landing, lake, table_name, name, lines, arrived_at, failure
):
    write_landing_file(landing / name, lines, arrived_at)
    assert run_daily(RUN_DATE, landing, lake, table_name).failure == failure
    assert not lake.bronze.exists()
    assert not spark.catalog.tableExists(table_name)


def test_backfill_overwrites_only_reloaded_dates(landing, lake):
    days = [date(2026, 4, day) for day in (1, 2, 3)]
    for day in days:
        write_landing_file(
            landing / f"trade_raw_{day:%d_%m_%Y}.csv",
            ["country,record_id", f"Peru,{day.day}"],
        )
    write_landing_file(landing / "trade_raw_31_04_2026.csv", [HEADER, record(31)])
    assert values(run_backfill(landing, lake), "record_id") == [1, 2, 3]

    write_landing_file(landing / "trade_raw_01_04_2026.csv", [HEADER, record(10)])
    write_landing_file(
        landing / "trade_raw_02_04_2026.csv", [HEADER, record(20), record(20)]
    )
    write_landing_file(landing / "trade_raw_03_04_2026.csv", [])
    bronze_df = run_backfill(landing, lake, first=days[1])
    expected = [(days[0], 1), (days[1], 20), (days[1], 20)]
    assert_same_rows(bronze_df.select("drop_date", "record_id"), expected)


def test_daily_run_preserves_backfilled_data(landing, lake):
    write_landing_file(
        landing / "trade_raw_30_03_2026.csv", [HEADER, record(1)], "2026-03-31 08:00"
    )
    run_backfill(landing, lake)
    write_landing_file(landing / EXPECTED, [HEADER, record(2)], "2026-04-01 08:00")
    assert run_daily(RUN_DATE, landing, lake, None).succeeded
    assert values(
        run_backfill(landing, lake, first=date(2026, 3, 31)), "record_id"
    ) == [1, 2]


def test_all_loaders_read_the_same_lines(spark, landing, lake):
    # The malformed lines are synthetic.
    lines = [
        record(1),
        "\t",
        "\x01",
        HEADER,
        "  ",
        "2" + "," * 600_000,
        *map(record, range(3, 40)),
    ]
    write_landing_file(
        landing / EXPECTED, [f"\N{BYTE ORDER MARK}{HEADER}", *lines], "2026-04-01 08:00"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        run_daily(RUN_DATE, landing, lake, None)
        for loaded_df in (
            lake.bronze.read(),
            run_backfill(landing, lake),
            read_dated_drop(spark, landing, RUN_DATE),
            ingest_bronze(read_csv_drop_stream(spark, landing), lake),
        ):
            assert values(loaded_df, "record_id") == [None] * 3 + list(range(1, 40))


def test_silver_deduplicates_across_files_and_keeps_earliest_lineage(landing, lake):
    for file_name in ("trade_raw_31_03_2026.csv", "trade_raw_01_04_2026.csv"):
        write_landing_file(landing / file_name, [HEADER, record()])
    assert run_backfill(landing, lake).count() == 2
    silver_result, gold_result = rebuild_from_bronze(
        lake, table=None, source=DATED_TABLE
    )
    assert (silver_result.before["duplicate_rows"], gold_result.row_count) == (1, 1)
    lineage_df = lake.silver.read().select("source_file", "drop_date")
    assert collect_tuples(lineage_df) == [
        ("trade_raw_31_03_2026.csv", date(2026, 3, 31))
    ]
