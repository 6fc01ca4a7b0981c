"""Tests for analytical queries on a small synthetic dataset with hand-computed expected rows.

Chad and Peru tie in 2024, as do Peru's Fish and Wool, and its Salt and Tea. Mali's totals are 0,
and one of its years is null.
"""

import math
from datetime import date

import pytest

from tallyport.named_queries import discover_queries
from tests.comparison import assert_same_rows
from tests.made_up import drop, record, write_data_dir


def make_shipment(record_id, country, year, category, value, growth=0.0) -> dict:
    measures = {"export_value_usd": value, "growth_rate_pct": growth}
    return record(
        record_id, country=country, year=year, product_category=category, **measures
    )


EXTRACT_ROWS = [
    make_shipment(1, "Chad", 2018, "Ores", 1.0, 10.0),
    make_shipment(2, "Chad", 2023, "Ores", 30.0),
    make_shipment(2, "Chad", 2023, "Ores", 30.0),
    make_shipment(3, "Chad", 2024, "Ores", 64.0, 5.0),
    make_shipment(4, " CHAD", 2024, "Wool ", 16.0),
    make_shipment(5, "Peru", 2023, "Wool", 10.0, 2.0),
    make_shipment(6, "Peru", 2024, "Wool", 40.0, 4.0),
    make_shipment(7, "Peru", 2024, "Fish", -40.0, 1.0),
    make_shipment(8, "Peru", 2024, "Salt", 0.0),
    make_shipment(9, "Peru", 2024, "Tea", 0.0),
    make_shipment(10, "Mali", None, "Ores", 0.0, 8.0),
    make_shipment(None, "Mali", 2020, "Ores", 0.0),
]
INCOMPLETE_RECORD = make_shipment(20, "Peru", None, None, math.nan)
NEWER = "trade_raw_10_01_2026.csv"
OLDER = "trade_raw_05_01_2026.csv"
ON_TIME_ROWS = [
    make_shipment(3, "Chad", 2024, "Wool", 4.0),
    INCOMPLETE_RECORD,
    record(None),
]
LATE_ROWS = [
    make_shipment(3, "Chad", 2024, "Ores", 999.0),
    make_shipment(21, "Chad", 2024, "Wool", 6.0),
]
INGESTED_ROWS = [
    *drop(NEWER, "2026-01-11", ON_TIME_ROWS),
    *drop("copy.csv", "2026-01-12", [INCOMPLETE_RECORD]),
    *drop(
        OLDER, "2026-02-01 00:00", [*LATE_ROWS, INCOMPLETE_RECORD, INCOMPLETE_RECORD]
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    country_rows = [{"country_name": name} for name in ("Chad", "Mali", "Peru")]
    tables = {
        "export_records": EXTRACT_ROWS,
        "drop_records": INGESTED_ROWS,
        "country_register": country_rows,
    }
    return write_data_dir(tmp_path_factory.mktemp("worked"), tables)


def test_cube_distinguishes_null_year_from_grand_total(spark, data_dir):
    assert_same_rows(
        discover_queries()["trade_cube"](spark, data_dir).filter(
            "rollup_level IN (5, 7)"
        ),
        [
            (7, None, None, None, 201.0, 30 / 11, 11),
            (5, None, None, None, 0.0, 8.0, 1),
            (5, None, 2018, None, 1.0, 10.0, 1),
            (5, None, 2020, None, 0.0, 0.0, 1),
            (5, None, 2023, None, 40.0, 1.0, 2),
            (5, None, 2024, None, 160.0, 10 / 6, 6),
        ],
    )
