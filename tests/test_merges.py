"""Tests that incremental merges are idempotent and independent of batch order."""

import pytest
from pyspark.sql import functions as F

from tallyport.drops.corrections import dated, filter_non_null_ids
from tallyport.drops.sql import DATED
from tallyport.drops.versions import build_version_history
from tallyport.plans import sql
from tallyport.plans.batches import split_into_arrival_batches
from tallyport.plans.current_gold import refresh_current_gold
from tallyport.plans.evolving_bronze import EvolvingBronze
from tallyport.plans.history import HISTORY_TABLE, LOG_TABLE, RecordHistory
from tallyport.plans.incremental_gold import SUBTOTALS_TABLE, IncrementalGold
from tallyport.plans.upsert import RecordTable
from tallyport.runtime import session_settings
from tallyport.schema import LINES_SCHEMA, LISTING_SCHEMA
from tallyport.sources.datasets import drop_records, export_records
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    collect_tuples,
    values,
)
from tests.failures import failing_writes, expect_injected_failure
from tests.made_up import create_deliveries_df, drop, create_df, record, records
from tests.plans import bucketed_scans, stages_run


@pytest.fixture(scope="module")
def batches(spark, awkward_dir):
    """Split the edge-case drops by line parity so both batches contain late-arriving rows."""
    drops_df = drop_records(spark, awkward_dir)
    is_odd = F.col("line_no") % 2 == 1
    return drops_df.filter(is_odd), drops_df.filter(~is_odd)


@pytest.mark.parametrize("count", [1, 3])
def test_arrival_batches_contain_each_row_once_in_order(spark, awkward_dir, count):
    drops_df = drop_records(spark, awkward_dir)
    arrival_times = [
        values(batch_df, "arrived_at")
        for batch_df in split_into_arrival_batches(drops_df, count)
    ]
    assert len(arrival_times) == count
    assert sum(arrival_times, []) == values(drops_df, "arrived_at")


def test_upsert_is_idempotent_for_records_and_quarantine(
    spark, lake, awkward_dir, batches
):
    RecordTable(lake).load_extract(export_records(spark, awkward_dir))
    for batch_df in (*batches, batches[0]):
        RecordTable(lake).merge(batch_df)
    assert_matches_sql(RecordTable(lake).read(), sql.RECORD_UPSERT, awkward_dir)
    null_id_sql = f"WITH {DATED} SELECT * FROM dated WHERE record_id IS NULL"
    assert_same_rows(
        RecordTable(lake).quarantined(), fetch_sql_rows(null_id_sql, awkward_dir)
    )


@pytest.mark.parametrize("unlucky", [LOG_TABLE, HISTORY_TABLE])
def test_history_load_can_be_retried_after_partial_failure(
    lake, awkward_dir, batches, unlucky
):
    history = RecordHistory(lake)
    history.load(batches[0])
    with failing_writes(lake.table(unlucky)), expect_injected_failure():
        history.load(batches[1])
    history.load(batches[1])
    assert_matches_sql(history.read(), sql.RECORD_HISTORY, awkward_dir)


def test_chunking_hot_keys_preserves_version_history(spark, awkward_dir):
    drops_df = filter_non_null_ids(dated(drop_records(spark, awkward_dir)))
    assert_matches_sql(
        build_version_history(drops_df, max_window_rows=6),
        sql.RECORD_HISTORY,
        awkward_dir,
    )


def test_next_gold_merge_recovers_from_failure_between_writes(
    spark, lake, awkward_dir, batches, table_name
):
    IncrementalGold(lake).load_extract(export_records(spark, awkward_dir))
    with failing_writes(lake.table(SUBTOTALS_TABLE)), expect_injected_failure():
        IncrementalGold(lake).merge(batches[0])
    for _ in range(2):
        IncrementalGold(lake).merge(batches[1])
    IncrementalGold(lake).publish(table_name)
    assert_matches_sql(spark.table(table_name), sql.GOLD_INCREMENTAL_MERGE, awkward_dir)


def test_merges_do_not_shuffle_target_table(spark, lake, awkward_dir, batches):
    table = RecordTable(lake, buckets=2)
    gold = IncrementalGold(lake, buckets=2)
    history = RecordHistory(lake, buckets=2)
    table.load_extract(export_records(spark, awkward_dir))
    gold.load_extract(export_records(spark, awkward_dir))
    history.load(batches[0])

    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for merge in table.merge, history.load, gold.merge:
        with session_settings(spark, static_plan_conf), bucketed_scans() as scans:
            merge(batches[1])
        assert scans and not any(scan.is_shuffled for scan in scans)
    assert [scan.columns for scan in scans] == [["digest"]]


def test_load_extract_shuffles_once_for_bucketed_write(spark, lake):
    rows = [
        record(record_id, year=year)
        for record_id in [None, *range(1000)]
        for year in (2023, 2024)
    ]
    with stages_run(spark) as stages:
        RecordTable(lake).load_extract(records(spark, rows + rows[:9]))
    assert RecordTable(lake).read().count() == len(rows)
    assert sum(stage.shuffled >= 2000 for stage in stages) == 1


def test_load_extract_deduplicates_hot_keys_before_shuffle(spark, lake):
    table = RecordTable(lake)
    rows = [record(7)] * 60_000 + [record(7, year=1), record(8)]
    with stages_run(spark) as stages:
        table.load_extract(records(spark, rows))
    assert_same_rows(
        table.read().select("record_id", "year"), [(7, 2024), (7, 1), (8, 2024)]
    )
    assert sum(stage.shuffled for stage in stages) < 100


def test_small_batch_rewrites_only_affected_bucket(spark, lake):
    table = RecordTable(lake, buckets=8)
    table.load_extract(records(spark, map(record, [None, *range(100)])))
    files_before = set(table.read().inputFiles())
    table.merge(
        create_deliveries_df(
            spark, drop("trade_raw_01_01_2026.csv", "2026-01-02", [record(7)])
        )
    )
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        9,
        1,
    )


def test_current_gold_shuffles_extract_once_without_hot_key_duplicates(spark, lake):
    rows = [
        record(record_id, year=year)
        for record_id in [None, *range(1000)]
        for year in (2022, 2023, 2024)
    ]
    extract_df = records(spark, rows + rows[:9] + [record(7), record(8)] * 60_000)
    drops_df = create_deliveries_df(
        spark, drop("trade_raw_01_01_2026.csv", "2026-01-02", [record(7, year=1)])
    )
    lines_df = create_df(spark, [], LINES_SCHEMA)
    listing_df = create_df(spark, [], LISTING_SCHEMA)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, no_broadcast_conf), stages_run(spark) as stages:
        refresh_current_gold(
            extract_df, drops_df, lines_df, listing_df, lake, table=None
        )
    counts_df = lake.gold.read().select("year", "transaction_count")
    assert_same_rows(counts_df, [(1, 1), (2022, 1000), (2023, 1000), (2024, 1000)])
    [shuffled_count] = [stage.shuffled for stage in stages if stage.shuffled > 2000]
    assert shuffled_count < 4000


def test_successive_withdrawals_permanently_roll_back_files(spark, lake):
    first_file = "trade_raw_01_01_2026.csv"
    second_file = "trade_raw_02_01_2026.csv"
    drops_df = create_deliveries_df(
        spark,
        drop(first_file, "2026-01-02", [record(1, year=2001)]),
        drop(second_file, "2026-01-03", [record(1, year=2002), record(2, year=2002)]),
    )
    table = RecordTable(lake, buckets=8)
    table.load_extract(records(spark, [record(1, year=1998), record(1, year=1999)]))
    table.merge(drops_df)

    def withdraw(file_name: str) -> list[tuple]:
        return collect_tuples(
            table.withdraw([file_name]).select("record_id", "year", "rollback_action")
        )

    assert_same_rows(
        withdraw(second_file), [(1, 2001, "reverted"), (2, None, "deleted")]
    )
    assert_same_rows(
        withdraw(first_file), [(1, 1998, "restored"), (1, 1999, "restored")]
    )
    assert withdraw(first_file) == []
    table.merge(drops_df)
    assert_same_rows(
        table.read().select("year", "merge_action"), [(1998, "kept"), (1999, "kept")]
    )


def test_bronze_supports_schema_evolution_and_idempotent_reloads(spark, lake):
    def load(day: int, header: str, line: str) -> None:
        file_name = f"trade_raw_0{day}_01_2026.csv"
        listing_df = create_df(
            spark, [{"file_name": file_name, "header_line": header}], LISTING_SCHEMA
        )
        EvolvingBronze(lake).load(
            create_df(spark, [(file_name, 2, line)], LINES_SCHEMA), listing_df
        )

    load(1, "year", "2024")
    for _ in range(2):
        load(2, "Layer, YEAR ,net.weight", 'top,2023,"1,5"')
    bronze_df = (
        EvolvingBronze(lake)
        .read()
        .select("year", "sent_layer", "`net.weight`", "layer")
    )
    assert_same_rows(
        bronze_df, [("2024", None, None, "bronze"), ("2023", "top", "1,5", "bronze")]
    )
