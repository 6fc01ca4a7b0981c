"""Tests for job side outputs: quarantine tables, statistics and KPI tables."""

from tallyport.cleaning.alternatives import UNUSABLE_TABLE, build_strict_silver
from tallyport.cleaning.records import materialize_distinct_repaired
from tallyport.cleaning.statistics import store_fill_statistics, load_fill_values
from tallyport.drops.gate import QUARANTINED_FILES_TABLE, apply_quality_gate
from tallyport.drops.lines import load_valid_lines
from tallyport.marts.dashboard import build_widget_data
from tallyport.marts.kpis import KPI_TABLES, refresh_kpi_tables
from tallyport.marts.summary import GOLD_SCHEMA
from tallyport.schema import LINES_SCHEMA, LISTING_SCHEMA, RECORD_COLUMNS
from tests.comparison import assert_same_rows, collect_tuples, values
from tests.made_up import (
    HEADER,
    format_csv_line,
    create_deliveries_df,
    drop,
    create_df,
    record,
    records,
)


def test_quality_gate_quarantines_entire_file_above_defect_threshold(spark, lake):
    valid_row = record()
    invalid_row = record(export_value_usd=None, year=2030)
    half_invalid = drop("half.csv", "2026-01-01", [valid_row, invalid_row])
    mostly_invalid = drop(
        "most.csv", "2026-01-02", [valid_row, invalid_row, invalid_row]
    )
    deliveries_df = create_deliveries_df(spark, half_invalid, mostly_invalid)
    apply_quality_gate(deliveries_df, lake)
    assert_same_rows(lake.bronze.read(), create_deliveries_df(spark, half_invalid))
    assert_same_rows(
        lake.table(QUARANTINED_FILES_TABLE).read(),
        create_deliveries_df(spark, mostly_invalid),
    )

    assert values(
        apply_quality_gate(deliveries_df, lake, max_defective_share=0.7), "is_held"
    ) == [False, False]
    assert lake.table(QUARANTINED_FILES_TABLE).read().isEmpty()


def test_well_formed_lines_are_parsed_into_bronze_despite_rule_violations(spark, lake):
    parseable_row = record(export_value_usd=-5.0, year=2030, description='a "b", c')
    csv_lines = [format_csv_line(parseable_row.values()), "1,cut short"]
    lines_df = create_df(
        spark,
        [("x.csv", line_no, line) for line_no, line in enumerate(csv_lines, 2)],
        LINES_SCHEMA,
    )
    listing_df = create_df(
        spark, [{"file_name": "x.csv", "header_line": HEADER}], LISTING_SCHEMA
    )
    rejected_df = load_valid_lines(lines_df, listing_df, lake)
    assert collect_tuples(rejected_df) == [
        ("x.csv", 3, "1,cut short", "too_few_fields")
    ]
    bronze_df = lake.bronze.read().select(
        "source_file", "line_no", *RECORD_COLUMNS, "layer"
    )
    assert collect_tuples(bronze_df) == [
        ("x.csv", 2, *parseable_row.values(), "bronze")
    ]


def test_strict_silver_quarantines_records_with_their_raw_values(spark, lake):
    usable_row = record(1, country=" PERU", export_value_usd=-5.0, quantity="2 units")
    unusable_row = record(
        2, country=" PERU", export_value_usd=-5.0, quantity="2 kg", year=None
    )
    build_strict_silver(records(spark, [usable_row, usable_row, unusable_row]), lake)
    repaired_row = record(1, country="Peru", export_value_usd=5.0, quantity=2.0)
    assert collect_tuples(lake.silver.read()) == [(*repaired_row.values(),)]
    quarantined_df = lake.table(UNUSABLE_TABLE).read()
    assert collect_tuples(quarantined_df) == [
        (*unusable_row.values(), "bad_year,no_quantity")
    ]


def test_stored_fill_values_can_be_read_by_a_later_run(spark, lake):
    rows = [
        record(i, export_value_usd=-float(i), growth_rate_pct=None)
        for i in (1, 2, 3, 4)
    ]
    store_fill_statistics(materialize_distinct_repaired(records(spark, rows)), lake)
    assert load_fill_values(lake) == {
        "export_value_usd": 2.0,
        "quantity": 10.0,
        "growth_rate_pct": None,
        "product_category": "Machinery",
    }


def test_kpi_tables_are_overwritten_and_use_row_level_averages(spark, lake):
    rows = [record(1, growth_rate_pct=9.0), record(2, year=2023), record(3, year=2023)]
    for silver_rows in (rows[:1], rows):
        lake.silver.replace(records(spark, silver_rows))
        summary_df = refresh_kpi_tables(lake)
    assert values(summary_df, "table_name") == sorted(KPI_TABLES)
    assert values(summary_df, "transaction_count") == [3] * len(KPI_TABLES)
    assert_same_rows(
        lake.table("gold/kpi_by_country").read(), [("Quelmara", 300.0, 11 / 3, 3)]
    )


def test_widgets_include_all_countries_by_default(spark):
    rows = [("Peru", 2024, "Ores", 1.0, 0.0, 7), ("Chad", 2024, "Ores", 2.0, 0.0, 7)]
    gold_df = create_df(spark, rows, GOLD_SCHEMA)
    assert_same_rows(
        build_widget_data(gold_df),
        [
            ("value_by_country", "Peru", None, None, 1.0, None),
            ("value_by_country", "Chad", None, None, 2.0, None),
            ("value_by_country_category", "Peru", None, "Ores", 1.0, None),
            ("value_by_country_category", "Chad", None, "Ores", 2.0, None),
            ("value_by_year", None, 2024, None, 3.0, None),
            ("groups_by_year", None, 2024, None, None, 2),
        ],
    )
    assert build_widget_data(gold_df, "Mali").isEmpty()
