"""Tests for query plan properties that do not affect results but determine performance at scale."""

import re

import pytest

from tallyport.drops.corrections import dated, get_latest_records
from tallyport.drops.lines import validate_lines
from tallyport.marts.dashboard import filter_by_country, value_by_year
from tallyport.marts.summary import trade_summary
from tallyport.quality.queries import quality_report, review_sample
from tallyport.runtime import session_settings
from tallyport.schema import CONTENT_COLUMNS
from tallyport.sources.datasets import (
    drop_lines,
    drop_records,
    export_records,
    landing_files,
)
from tests.plans import get_query_plan

# Methods larger than this many bytes are interpreted by the JVM instead of JIT-compiled.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def static_plans(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def test_quality_report_scans_once(spark, small_dir):
    assert (
        get_query_plan(quality_report(spark, small_dir), "simple").count("FileScan")
        == 1
    )


def test_gold_reads_five_columns_and_shuffles_once(spark, small_dir):
    gold_df = trade_summary(export_records(spark, small_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", get_query_plan(gold_df))
    assert len(read_schema.split(",")) == 5
    assert get_query_plan(gold_df, "simple").count("Exchange") == 1


def test_country_filter_is_pushed_down(spark, small_dir, lake):
    gold_df = lake.gold.replace(trade_summary(export_records(spark, small_dir)))
    plan = get_query_plan(value_by_year(filter_by_country(gold_df, "Quelmara")))
    assert re.search(r"PushedFilters: .*EqualTo\(country,Quelmara\)", plan)


def test_review_sample_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_query_plan(review_sample(spark, small_dir), "simple")
    assert re.search(
        r"Exchange hashpartitioning\(stratum.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_get_latest_records_partially_aggregates_before_shuffle(spark, small_dir):
    plan = get_query_plan(
        get_latest_records(dated(drop_records(spark, small_dir)), CONTENT_COLUMNS),
        "simple",
    )
    assert re.search(r"Exchange hashpartitioning\(record_id.*\n.*partial_max_by", plan)


def test_validation_splits_each_line_once_and_stays_under_jit_limit(spark, small_dir):
    validated_df = validate_lines(
        drop_lines(spark, small_dir), landing_files(spark, small_dir)
    )
    accepted_df = validated_df.filter("reason IS NULL")
    assert get_query_plan(accepted_df, "simple").count("split(line_text") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(accepted_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
