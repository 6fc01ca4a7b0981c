"""Tests for materializing DataFrames in the shared directory and restoring session settings."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyport.named_queries import discover_queries
from tallyport.runtime import (
    frees_scratch,
    materialize,
    session_settings,
    get_shared_dir,
    temporary_copy,
)
from tests.comparison import collect_tuples, values


def get_input_file_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialized_dataframe_is_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert values(materialized_df, "id") == list(range(5))
    files = get_input_file_paths(materialized_df)
    assert files
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_temporary_copy_is_deleted_on_failure(spark):
    source_df = materialize(spark.range(5))
    with pytest.raises(ZeroDivisionError), temporary_copy(source_df) as temp_df:
        files = get_input_file_paths(temp_df)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)
    assert all(file.exists() for file in get_input_file_paths(source_df))


@pytest.mark.parametrize(
    "name", ["duplicate_clusters", "export_complexity", "record_history"]
)
def test_job_keeps_only_scratch_dirs_referenced_by_result(spark, small_dir, name):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(shared_dir.glob("*/step_*"))
    result_df = discover_queries()[name](spark, small_dir)
    referenced_dirs = {file.parents[1] for file in get_input_file_paths(result_df)}
    assert set(shared_dir.glob("*/step_*")) - existing_dirs <= referenced_dirs
    assert collect_tuples(result_df)


def test_scratch_dir_referenced_only_by_subquery_is_kept(spark):
    job = frees_scratch(
        lambda: spark.range(1).select(materialize(spark.range(7, 8)).scalar())
    )
    assert collect_tuples(job()) == [(7,)]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_session_settings_restores_set_and_unset_keys(spark):
    settings = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = spark.conf.getAll
    with session_settings(spark, settings):
        assert settings.items() <= spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf


def test_overlapping_session_settings_contexts_can_exit_in_any_order(spark):
    key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session_settings(spark, {key: "17"}))
        with session_settings(spark, {key: "19"}):
            outer_stack.close()
            assert spark.conf.get(key) == "19"
    assert spark.conf.getAll == original_conf
