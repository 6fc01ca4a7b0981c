"""Tests that the exact corpus queries match their independent reference SQL in DuckDB."""

import duckdb
import pytest

from tallyport.llm import queries, sql
from tallyport.sources.datasets import get_table_path
from tests.comparison import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "name, table",
    [("highest_inner_products", "embeddings"), ("near_duplicate_classes", "documents")],
)
def test_query_matches_reference_sql(spark, small_dir, name, table):
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(get_table_path(small_dir, table)).create_view(table)
    expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, small_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
