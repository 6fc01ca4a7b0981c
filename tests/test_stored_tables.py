"""Tests for directory-backed tables: writes, failure recovery, publishing and compaction."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyport.plans import compaction, queries
from tallyport.plans.compaction import compact, summarize_by_year
from tallyport.sources import catalog
from tallyport.sources.catalog import publish_table, read_published
from tallyport.sources.datasets import drop_records
from tallyport.sources.files import Folder
from tallyport.sources.stored_table import (
    RowCountMismatch,
    read_layer,
    require_row_count,
    write_layer,
)
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_tuples, values
from tests.failures import inject_call_failure, expect_injected_failure
from tests.made_up import drop, create_df, record, write_data_dir


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_write_layer_overwrites_existing_data(spark, tmp_path, fmt):
    write_layer(spark.range(5), tmp_path, fmt)
    write_layer(spark.range(2).toDF("other"), tmp_path, fmt)
    assert values(spark.read.load(str(tmp_path), format=fmt), "other") == [0, 1]


def test_transactional_format_uses_native_overwrite(spark, lake):
    with patch.object(DataFrameWriter, "save") as mock_save:
        write_layer(spark.range(1), lake.gold.path, "delta")
    mock_save.assert_called_once_with(
        lake.gold.path, "delta", "overwrite", overwriteSchema=True
    )


def test_overwrite_with_empty_dataframe_clears_rows_and_receipt(spark, lake):
    lake.gold.replace(spark.range(5))
    lake.gold.sign(run_id="first")
    lake.gold.replace(spark.range(5).filter("id < 0").toDF("other"))
    assert (
        values(spark.read.parquet(lake.gold.path), "other") == []
        and lake.gold.receipt() == {}
    )


def test_read_layer_supports_externally_written_data(spark, tmp_path):
    spark.range(3).write.json(str(tmp_path / "theirs"))
    assert values(read_layer(spark, tmp_path / "theirs", "json"), "id") == [0, 1, 2]


def test_reading_missing_table_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError, match=lake.silver.path):
        lake.silver.read()


@pytest.fixture(params=["in a lake", "anywhere"])
def layer(request, spark, lake, tmp_path) -> str:
    path = lake.bronze.path if request.param == "in a lake" else str(tmp_path / "layer")
    write_layer(spark.range(3), path)
    return path


def test_write_layer_can_overwrite_its_source_path(spark, layer):
    write_layer(read_layer(spark, layer).withColumn("id", F.col("id") + 10), layer)
    assert values(spark.read.parquet(layer), "id") == [10, 11, 12]


def test_failed_write_preserves_existing_rows(spark, layer):
    with expect_injected_failure():
        write_layer(
            spark.range(9).filter("assert_true(id < 8, 'made to fail') IS NULL"), layer
        )
    assert values(spark.read.parquet(layer), "id") == [0, 1, 2]


def test_row_count_mismatch_raises(spark):
    with pytest.raises(RowCountMismatch):
        require_row_count(spark.range(9), 10)


def test_append_rejects_schema_mismatch(spark, lake):
    lake.bronze.replace(spark.range(3))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        lake.bronze.append(spark.range(3).toDF("other"))


def test_replace_partitions_preserves_other_partitions(spark, lake):
    day1, day2, day3 = (date(2026, 1, day) for day in (1, 2, 3))
    rows = [(day1, "old"), (day2, "old"), (day3, "old")]
    lake.bronze.replace_partitions(
        create_df(spark, rows, "day date, age string"), "day"
    )
    updates_df = create_df(spark, [(day2, "new")], "day date, age string")
    lake.bronze.replace_partitions(updates_df, "day", [day2, day3])
    assert_same_rows(
        spark.read.parquet(lake.bronze.path), [("old", day1), ("new", day2)]
    )


def test_catalog_table_reflects_overwrites_and_survives_failed_publish(
    spark, lake, table_name
):
    lake.gold.replace(spark.range(1))
    publish_table(lake.gold, table_name)
    assert values(read_published(spark, table_name), "id") == [0]
    lake.gold.replace(spark.range(2))
    lake.silver.replace(spark.range(7))
    for step in ("_create", "_rename"):
        with inject_call_failure(
            catalog, step, number=step == "_rename"
        ), expect_injected_failure():
            publish_table(lake.silver, table_name)
        assert values(spark.sql(f"SELECT * FROM {table_name}"), "id") == [0, 1]

    lake.gold.replace(spark.range(3).toDF("other"))
    publish_table(lake.gold, table_name)
    assert values(read_published(spark, table_name), "other") == [0, 1, 2]


def test_publish_handles_special_characters_in_path(spark, lake, table_name):
    table = lake.table("o'clock 100% gold")
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
        publish_table(table, table_name)
        assert read_published(spark, table_name).count() == row_count


def test_publish_does_not_replace_managed_table(spark, lake, table_name):
    spark.range(5).write.saveAsTable(table_name)
    lake.gold.replace(spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(lake.gold, table_name)
    assert spark.table(table_name).count() == 5


def test_published_table_can_be_compacted(spark, lake, table_name):
    lake.gold.replace(spark.range(4).withColumn("year", F.lit(2024)))
    publish_table(lake.gold, table_name)
    assert read_published(spark, table_name).count() == 4
    backup_path = compact(lake.gold)
    assert Path(backup_path).name not in str(spark.table(table_name).inputFiles())
    compact(lake.gold, ["year"])
    publish_table(lake.gold, table_name)
    assert values(read_published(spark, table_name), "year") == [2024] * 4


def test_compaction_preserves_empty_source_file_name(spark, tmp_path):
    rows = [
        *drop("", "2026-01-01", [record()]),
        *drop("x.csv", "2026-01-01", [record()]),
    ]
    summary_df = queries.bronze_compaction(
        spark, write_data_dir(tmp_path, {"drop_records": rows})
    )
    assert values(summary_df, "source_file_count") == [2]


def test_empty_layer_can_be_compacted(spark, empty_dir):
    assert queries.bronze_compaction(spark, empty_dir).isEmpty()


def test_compaction_preserves_rows_and_writes_one_file_per_year(
    spark, lake, awkward_dir
):
    deliveries_df = drop_records(spark, awkward_dir)
    lake.bronze.replace_partitions(deliveries_df, "source_file")
    lake.bronze.sign(run_id="kept")
    for failure_point in (compaction, "require_row_count", 0), (Folder, "move_to", 1):
        with inject_call_failure(*failure_point), expect_injected_failure():
            compact(lake.bronze, ["year"])
        assert_same_rows(
            lake.bronze.read().select(deliveries_df.columns), deliveries_df
        )

    compact(lake.bronze, ["year"])
    compact(lake.bronze)
    assert_same_rows(
        spark.read.parquet(lake.bronze.path).select(deliveries_df.columns),
        deliveries_df,
    )
    assert lake.bronze.receipt() == {"run_id": "kept"}
    assert all(
        Path(file).parent.name[:5] == "year="
        for file in lake.bronze.read().inputFiles()
    )
    expected_sql = """
        SELECT year, count(*), count(DISTINCT source_file), min(arrived_at), max(arrived_at), 1
        FROM drop_records GROUP BY year"""
    assert_same_rows(
        summarize_by_year(lake.bronze), fetch_sql_rows(expected_sql, awkward_dir)
    )


def test_compaction_merges_appended_batches_into_one_file(spark, lake):
    for batch in range(3):
        lake.silver.append(
            spark.range(200_000).selectExpr(f"xxhash64(id, {batch}) AS x")
        )
    compact(lake.silver)
    compacted_df = lake.silver.read()
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (600_000, 1)


def test_compaction_splits_skewed_partition_by_target_file_size(spark, lake):
    df = spark.range(60_000, numPartitions=8)
    lake.bronze.replace(df.selectExpr("xxhash64(id) AS x", "int(id > 9) AS year"))
    compact(lake.bronze, ["year"], target_file_bytes=50_000)
    compacted_df = lake.bronze.read()
    file_counts_df = (
        compacted_df.select("year", F.input_file_name())
        .distinct()
        .groupBy("year")
        .count()
    )
    small_partition_files, skewed_partition_files = (
        count for _, count in sorted(collect_tuples(file_counts_df))
    )
    assert small_partition_files == 1 < skewed_partition_files
