"""Tests that each named query with an exact result matches its independent reference SQL."""

from importlib import import_module

import pytest

from tallyport.named_queries import discover_queries
from tests.comparison import assert_matches_sql, check_each_data_dir
from tests.plans import assert_scalable, written_frames


def _generate_query_cases():
    for name, query in discover_queries().items():
        package = query.__module__.removesuffix(".queries")
        if package != "tallyport.learning":
            if sql := getattr(import_module(f"{package}.sql"), name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_generate_query_cases()))
def test_query_matches_reference_sql_and_has_scalable_plans(
    spark, data_dirs, query, sql
):
    def check(data_dir):
        captured_dfs.append(result_df := query(spark, data_dir))
        assert_matches_sql(result_df, sql, data_dir)

    with written_frames() as captured_dfs:
        check_each_data_dir(spark, data_dirs, check)
    assert_scalable(captured_dfs)
