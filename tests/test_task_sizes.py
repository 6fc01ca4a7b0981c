"""Tests that larger inputs increase the task count rather than the task size."""

import pytest

from tallyport import runtime
from tallyport.plans.layers import run_bronze, run_silver
from tallyport.plans.refresh import RefreshOptions, refresh_lake
from tallyport.runtime import session_settings
from tallyport.sources import stored_table
from tallyport.sources.lake import Lake
from tests.made_up import record, records
from tests.plans import StageMetrics, stages_run

ROW_COUNT = 40_000


@pytest.fixture
def extract(spark, monkeypatch):
    """Yield synthetic rows in one partition, with task and row group limits scaled down to match."""
    monkeypatch.setattr(runtime, "_TASK_BYTES", 128 << 10, raising=False)
    monkeypatch.setattr(stored_table, "_ROW_GROUP_BYTES", 64 << 10, raising=False)
    defaults_df = records(spark, [record()]).drop("record_id", "description")
    unique_df = spark.range(ROW_COUNT).selectExpr(
        "id AS record_id", "md5(string(id)) AS description"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    ):
        yield unique_df.crossJoin(defaults_df).coalesce(1)


def assert_deduplication_tasks_are_small(stages: list[StageMetrics]) -> None:
    """Assert that no task on either side of the single full shuffle reads over 30% of the rows."""
    [shuffle_index] = [
        i for i, stage in enumerate(stages) if stage.shuffled == ROW_COUNT
    ]
    assert stages[shuffle_index + 1].stored == ROW_COUNT
    assert (
        max(stage.most_read for stage in stages[shuffle_index : shuffle_index + 2])
        <= 0.3 * ROW_COUNT
    )


def test_silver_splits_a_large_bronze_file(spark, lake, extract):
    run_bronze(extract, "extract.csv", lake)
    with stages_run(spark) as stages:
        assert run_silver(lake).row_count == ROW_COUNT
    assert_deduplication_tasks_are_small(stages)


def test_silver_splits_a_large_orc_file(spark, tmp_path, extract):
    lake = Lake(spark, str(tmp_path), "orc")
    run_bronze(extract, "extract.csv", lake)
    with stages_run(spark) as stages:
        assert run_silver(lake).row_count == ROW_COUNT
    assert_deduplication_tasks_are_small(stages)


def test_resumed_refresh_sizes_tasks_from_stored_bronze(spark, lake, extract):
    refresh_args = lambda: extract, "extract.csv", lake, None, "run"
    refresh_lake(*refresh_args, RefreshOptions(stop_after="bronze"))
    with stages_run(spark) as stages:
        assert [report.layer for report in refresh_lake(*refresh_args)] == [
            "silver",
            "gold",
        ]
    assert_deduplication_tasks_are_small(stages)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_union_is_written_without_buffering_rows(spark, tmp_path, extract, fmt):
    lake = Lake(spark, str(tmp_path), fmt)
    union_df = extract.unionByName(extract)
    # Use Spark's default to simulate a session not created by ``build_session``.
    single_writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    with session_settings(spark, single_writer_conf), stages_run(spark) as stages:
        assert run_bronze(union_df, "extract.csv", lake).row_count == 2 * ROW_COUNT
    [write_stage] = [stage for stage in stages if stage.stored]
    assert (write_stage.stored, write_stage.most_bytes_held) == (2 * ROW_COUNT, 0)
