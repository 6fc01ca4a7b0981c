"""Tests for the refresh pipeline from CSV to the published table, including failure handling."""

import logging
from collections import Counter
from pathlib import Path

import pytest

from tallyport.cleaning.sql import QUANTITY, RECORD, WITH_CLEANING
from tallyport.plans import layers, queries
from tallyport.plans.reconciliation import layer_counts_match, summarize_layers
from tallyport.plans.refresh import RefreshOptions, run_refresh
from tallyport.schema import NUMERIC_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from tallyport.sources.catalog import read_published
from tests.comparison import (
    assert_near_rank,
    assert_same_rows,
    fetch_sql_rows,
    collect_tuples,
    values,
)
from tests.failures import (
    fail_first_task_attempt,
    failing_writes,
    expect_injected_failure,
)
from tests.made_up import HEADER, write_landing_file, record

# Designed so that reordering the cleaning steps changes the results.
SAMPLE_CSV_LINES = [
    "record_id,country,year,product_category,export_value_usd,quantity,growth_rate_pct",
    "1,USA,2023,Machinery,100.0,10,2.0",
    "1,USA,2023,Machinery,100.0,10,2.0",
    '2," usa ",2023,"Machinery ",-700.0,20 units,4.0',
    "3,south KOREA,2024,Textiles,,30,-1.0",
    "4,,2024,,200.0,,",
    "5,guinea-bissau,2030,Machinery,400.0,40units,6.0",
    "6,India,,Textiles,500.0,-5,0.0",
    "7,India,2024,Machinery,600.0,50,8.0",
    "7,INDIA,2024,Machinery,600.0,50 units,8.0",
]
SAMPLE_EXPECTED_GOLD = [
    ("Guinea-bissau", 2030, "Machinery", 400.0, 6.0, 1),
    ("India", 2024, "Machinery", 1200.0, 8.0, 2),
    ("India", None, "Textiles", 500.0, 0.0, 1),
    ("South Korea", 2024, "Textiles", 500.0, -1.0, 1),
    ("Unknown", 2024, "Machinery", 200.0, 4.0, 1),
    ("Usa", 2023, "Machinery", 800.0, 3.0, 2),
]
SINGLE_RECORD_INPUT = [HEADER, record()]
SINGLE_RECORD_EXPECTED_GOLD = [("Quelmara", 2024, "Machinery", 100.0, 1.0, 1)]


@pytest.fixture
def refresh(spark, lake, table_name, tmp_path):
    """Return a function that writes lines to the extract CSV and refreshes the lake from it."""

    def run(lines, **kwargs):
        source = write_landing_file(tmp_path / "extract.csv", lines)
        return run_refresh(spark, source, lake.root, table_name, **kwargs)

    return run


@pytest.fixture
def published(spark, table_name):
    return lambda: collect_tuples(read_published(spark, table_name))


def test_sample_refresh_matches_hand_computed_results(refresh, lake, published):
    bronze_report, silver_report, gold_report = refresh(SAMPLE_CSV_LINES)

    assert_same_rows(published(), SAMPLE_EXPECTED_GOLD)
    assert values(lake.silver.read(), "quantity") == [-5, 10, 20, 20, 20, 30, 50, 50]
    lineage_df = (
        lake.silver.read()
        .select("source_file", "layer", "ingestion_timestamp")
        .distinct()
    )
    assert [row[:2] for row in collect_tuples(lineage_df)] == [
        ("extract.csv", "bronze")
    ]

    assert (
        "year:int,product_category:string,export_value_usd:double"
        in bronze_report.input_schema
    )
    for report, expected_count in (
        (bronze_report, 9),
        (silver_report, 8),
        (gold_report, 6),
    ):
        assert report.row_count == len(report.preview) == expected_count
    assert silver_report.before == {
        "total_rows": 9,
        "duplicate_rows": 1,
        "negative_values": 1,
        "future_years": 1,
        "bad_quantities": 3,
        **{
            f"nulls_{name}": name != "record_id"
            for name in SAMPLE_CSV_LINES[0].split(",")
        },
    }
    assert {name: count for name, count in silver_report.after.items() if count} == {
        "total_rows": 8,
        "nulls_year": 1,
    }
    assert gold_report.before == {"total_rows": 8}


def test_reruns_add_no_rows_or_files_to_any_layer(spark, refresh, lake, published):
    file_counts = set()
    for _ in range(3):
        reports = refresh(SAMPLE_CSV_LINES, schema=RECORD_SCHEMA)
        assert [spark.read.parquet(report.path).count() for report in reports] == [
            9,
            8,
            6,
        ]
        file_counts.add(len(list(Path(lake.root).rglob("*"))))
    assert len(file_counts) == 1
    assert_same_rows(published(), SAMPLE_EXPECTED_GOLD)
    assert_same_rows(
        summarize_layers(lake), [("bronze", 9, 8), ("silver", 8, 8), ("gold", 6, 8)]
    )


@pytest.mark.parametrize("schema", [RECORD_SCHEMA, None], ids=["declared", "inferred"])
def test_header_only_csv_produces_empty_layers(refresh, published, schema):
    reports = refresh([HEADER], schema=schema)
    assert [report.row_count for report in reports] == [0, 0, 0]
    assert set(reports[1].before.values()) == set(reports[1].after.values()) == {0}
    assert published() == []


def test_schema_inference_preserves_record_column_types(refresh, lake):
    refresh([f"{HEADER},weight", record(1, weight=5), record(2, year="FY21", weight=6)])
    assert lake.bronze.read().select("year", "quantity", "weight").dtypes == [
        ("year", "int"),
        ("quantity", "string"),
        ("weight", "int"),
    ]


def test_extra_columns_are_kept_in_silver_and_used_for_deduplication(refresh, lake):
    rows = [record(**{"port.code": port}) for port in ("A", "B", "B")]
    refresh([f"{HEADER},port.code", *rows], schema=RECORD_SCHEMA)
    assert values(lake.silver.read(), "`port.code`") == ["A", "B"]


def test_category_mode_is_computed_before_trimming(refresh, lake):
    labels = ["a", "a", " a", " a", "b", "b", "b", None]
    refresh(
        [HEADER, *(record(i, product_category=label) for i, label in enumerate(labels))]
    )
    assert values(lake.silver.read(), "product_category") == list("aaaabbbb")


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(
    refresh, published, monkeypatch
):
    for name in ("repair_numbers", "finish_cleaning"):
        step = getattr(layers, name)
        monkeypatch.setattr(
            layers, name, lambda *args, step=step: fail_first_task_attempt(step(*args))
        )
    _, silver_report, _ = refresh(SAMPLE_CSV_LINES, options=RefreshOptions(retries=0))
    assert (silver_report.before["total_rows"], silver_report.after["total_rows"]) == (
        9,
        8,
    )
    assert_same_rows(published(), SAMPLE_EXPECTED_GOLD)


def test_failed_layer_is_retried_without_rerunning_upstream_layers(
    refresh, lake, published
):
    with failing_writes(lake.gold, times=2):
        reports = refresh(SINGLE_RECORD_INPUT)
    assert [report.layer for report in reports] == ["bronze", "silver", "gold"]
    assert published() == SINGLE_RECORD_EXPECTED_GOLD


def test_exhausted_retries_stop_downstream_layers(refresh, lake, published):
    refresh(SINGLE_RECORD_INPUT)
    with failing_writes(lake.bronze, times=3), expect_injected_failure():
        refresh(SAMPLE_CSV_LINES)
    assert [
        layer.read().count() for layer in (lake.bronze, lake.silver, lake.gold)
    ] == [1, 1, 1]
    assert published() == SINGLE_RECORD_EXPECTED_GOLD


def test_partial_run_fails_reconciliation_until_resumed(
    refresh, lake, published, caplog
):
    refresh(SINGLE_RECORD_INPUT)
    refresh(
        SAMPLE_CSV_LINES, run_id="second", options=RefreshOptions(stop_after="silver")
    )
    assert published() == SINGLE_RECORD_EXPECTED_GOLD
    with caplog.at_level(logging.ERROR):
        assert not layer_counts_match(summarize_layers(lake))
    assert "do not reconcile" in caplog.text

    assert [report.layer for report in refresh(SAMPLE_CSV_LINES, run_id="second")] == [
        "gold"
    ]
    assert_same_rows(published(), SAMPLE_EXPECTED_GOLD)
    assert layer_counts_match(summarize_layers(lake))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_silver_matches_reference_sql_except_for_approximate_median_fills(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    silver_df = queries.silver_clean(spark, data_dir)
    expected_sql = (
        f"{WITH_CLEANING} SELECT * EXCLUDE ({', '.join(NUMERIC_COLUMNS)}) FROM silver"
    )
    exact_columns_df = silver_df.select(*RECORD_COLUMNS).drop(*NUMERIC_COLUMNS)
    assert_same_rows(exact_columns_df, fetch_sql_rows(expected_sql, data_dir))

    repair_exprs = ("abs(export_value_usd)", QUANTITY, "growth_rate_pct")
    for column, repair_expr in zip(NUMERIC_COLUMNS, repair_exprs):
        observed_sql = f"""
            SELECT {repair_expr} AS x FROM (SELECT DISTINCT {RECORD} FROM export_records)
            WHERE NOT isnan(x)"""
        observed_values = [value for (value,) in fetch_sql_rows(observed_sql, data_dir)]
        (fill_value,) = Counter(values(silver_df, column)) - Counter(observed_values)
        assert_near_rank(fill_value, observed_values, 0.5)
