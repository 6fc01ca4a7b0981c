"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyport.runtime import run_concurrently

TABLES = (
    "export_records",
    "drop_records",
    "drop_lines",
    "landing_files",
    "country_register",
)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        source_sql = f"read_parquet('{files}', can_have_nan=true)"
        connection.execute(f"CREATE VIEW {table} AS FROM {source_sql}")
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run ``sql`` in DuckDB against ``data_dir`` and return the rows."""
    return collect_tuples(connect(data_dir).sql(sql).to_arrow_table())


def check_each_data_dir(
    spark: SparkSession, data_dirs: Iterable[str], check: Callable[[str], None]
) -> None:
    """Run ``check`` on each data directory concurrently, annotating errors with the directory."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    run_concurrently(spark, *[partial(run_check, data_dir) for data_dir in data_dirs])


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in collect_tuples(df.select(column).orderBy(column))]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with doubles last and rounded, so floating-point error cannot reorder rows."""
    doubles = [value for value in row if isinstance(value, float)]
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [f"{value + 0.0:.6e}" for value in doubles]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_is_close, left, right))
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_near_rank(
    estimate: float, samples: list[float], quantile: float, rank_error: float = 0.01
):
    """Assert that ``estimate`` is in ``samples`` and ranks within ``rank_error`` of ``quantile``."""
    assert estimate in samples
    assert sum(sample < estimate for sample in samples) <= (
        quantile + rank_error
    ) * len(samples)
    assert sum(sample <= estimate for sample in samples) >= (
        quantile - rank_error
    ) * len(samples)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path):
    """Assert that ``df`` has the same columns, types and rows as ``sql`` run against ``data_dir``."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
