"""Unit tests for column expressions. All edge-case and malformed strings are synthetic."""

import csv
import math
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tallyport.functions import checks, csv_fields, numbers, repairs
from tallyport.functions.columns import column
from tallyport.functions.schedule import DAILY, DropSchedule
from tests.comparison import collect_tuples
from tests.made_up import format_csv_line, create_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that maps each input to the result of an expression on column ``x``."""

    def evaluate_expression(expression, inputs, data_type="string") -> dict:
        df = create_df(spark, enumerate(inputs), f"position int, x {data_type}")
        results_by_position = dict(collect_tuples(df.select("position", expression)))
        return {
            value: results_by_position[position]
            for position, value in enumerate(inputs)
        }

    return evaluate_expression


def test_parse_number_strips_only_exact_units_suffix(evaluate):
    valid_cases = {
        "20": 20,
        "20 units": 20,
        "5 units units": 5,
        "-20": -20,
        "2e1": 20,
        " .5 ": 0.5,
    }
    invalid_inputs = [
        "20units",
        "20 Units",
        "2,000 units",
        "n/a",
        "",
        None,
        "7\t",
        "1_000",
        "٣",
    ]
    java_only_literals = ["12d", "0x1p3", "Infinity", "NaN"]
    expected = valid_cases | dict.fromkeys(invalid_inputs + java_only_literals)
    assert evaluate(repairs.parse_number("x"), expected) == expected


def test_parse_number_and_has_token_accept_numeric_input(evaluate):
    assert evaluate(repairs.parse_number("x"), [7, None], "int") == {7: 7.0, None: None}
    assert evaluate(checks.has_token("x"), [7, None], "int") == {7: False, None: False}


def test_normalize_country_capitalizes_only_space_delimited_words(evaluate):
    expected = {
        " USA ": "Usa",
        "guinea-BISSAU": "Guinea-bissau",
        "côte D'IVOIRE": "Côte D'ivoire",
        "éire  nua": "Éire  Nua",
        "peru\t": "Peru\t",
        "\xa0Peru": "\xa0peru",
        "   ": "",
        None: "Unknown",
    }
    assert evaluate(repairs.normalize_country("x"), expected) == expected


def test_normalize_label_preserves_case(evaluate):
    expected = {" ICT Equipment  ": "ICT Equipment", "  ": "", None: None}
    assert evaluate(repairs.normalize_label("x"), expected) == expected


def test_checks_never_return_null_or_flag_missing_values(evaluate):
    negative_cases = {
        -0.01: True,
        -0.0: False,
        3.0: False,
        math.nan: False,
        None: False,
    }
    assert evaluate(checks.is_negative("x"), negative_cases, "double") == negative_cases
    future_year_cases = {2024: False, 2025: True, None: False}
    assert (
        evaluate(checks.is_future_year("x"), future_year_cases, "int")
        == future_year_cases
    )
    token_cases = {"12units": True, "12 units": True, "12 Units": False, None: False}
    assert evaluate(checks.has_token("x"), token_cases) == token_cases


def test_max_year_is_configurable(evaluate):
    expected = {2025: False, 2031: True}
    assert (
        evaluate(checks.is_future_year("x", max_year=2030), expected, "int") == expected
    )


def test_format_usd_shows_full_amount_and_rounds_half_up(evaluate):
    expected = {
        1234567.8: "$1,234,567.80",
        0.0: "$0.00",
        0.125: "$0.13",
        -0.001: "$0.00",
        -1500.0: "-$1,500.00",
        2.5e15: "$2,500,000,000,000,000.00",
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert evaluate(numbers.format_usd("x"), expected, "double") == expected


def test_column_escapes_dots_and_backticks(spark):
    df = spark.range(1).select(F.lit(1).alias("net.weight"), F.lit(2).alias("a`b"))
    assert collect_tuples(df.select(column("net.weight"), column("a`b"))) == [(1, 2)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
def test_csv_writer_output_round_trips(evaluate, rows):
    expected = {format_csv_line(fields): fields for fields in rows}
    assert evaluate(csv_fields.header_names("x"), expected) == expected


def test_unclosed_quote_extends_to_end_of_line(evaluate):
    lines = ['a,"b,c', 'a,"b"",c', '"', 'a,"']
    assert evaluate(csv_fields.header_names("x"), lines) == {
        line: next(csv.reader([line])) for line in lines
    }
    assert all(evaluate(csv_fields.has_open_quote("x"), lines).values())


def test_long_quoted_field_is_not_truncated(evaluate):
    fields = ["a", 'long "text", ' * 50_000, "b"]
    assert list(
        evaluate(csv_fields.header_names("x"), [format_csv_line(fields)]).values()
    ) == [fields]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7, "2147483648": None, "7.0": None, " 7": None},
        ),
        (LongType(), {"2147483648": 2**31, "9223372036854775808": None, "FY21": None}),
        (
            DoubleType(),
            {"1e3": 1000, "5.": 5, "$1,250.00": None, "Infinity": None, "": None},
        ),
        (StringType(), {" a ": " a ", "": None}),
    ],
)
def test_typed_field_returns_null_for_invalid_values(evaluate, data_type, expected):
    assert evaluate(csv_fields.typed_field("x", data_type), expected) == expected


def test_drop_date_accepts_only_valid_calendar_dates(evaluate):
    def parse_file_date(file_name: str) -> date | None:
        try:
            return datetime.strptime(file_name, "trade_raw_%d_%m_%Y.csv").date()
        except ValueError:
            return None

    date_parts = product(range(33), range(14), ["0000", "2024", "2026", "2100"])
    file_names = [
        f"trade_raw_{day:02}_{month:02}_{year}.csv" for day, month, year in date_parts
    ]
    assert evaluate(DAILY.drop_date("x"), file_names) == {
        name: parse_file_date(name) for name in file_names
    }


def test_drop_date_is_null_for_nonmatching_file_names(evaluate):
    file_names = [
        "trade_raw.csv",
        "trade_raw_1_03_2026.csv",
        "trade_raw_2026_03_01.csv",
        "TRADE_RAW_01_03_2026.CSV",
        "trade_raw_01_03_2026.csv.tmp",
        "trade_raw_01_03_2026.csv\n",
        "old_trade_raw_01_03_2026.csv",
    ]
    assert evaluate(DAILY.drop_date("x"), file_names) == dict.fromkeys(file_names)


def test_schedule_expects_previous_day_file_with_custom_prefix(evaluate):
    schedule = DropSchedule("exports.eu")
    assert schedule.file_for_run(date(2024, 3, 1)) == "exports.eu_29_02_2024.csv"
    assert schedule.deadline_for_run(date(2024, 3, 1)) == datetime(2024, 3, 1, 12)
    expected = {
        "exports.eu_29_02_2024.csv": date(2024, 2, 29),
        "exports-eu_29_02_2024.csv": None,
    }
    assert evaluate(schedule.drop_date("x"), expected) == expected
