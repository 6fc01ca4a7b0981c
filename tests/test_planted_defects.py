"""Tests for repairs and analyses on injected defects. All typos and unit errors are synthetic."""

from tallyport.cleaning.register import canonicalize_country_names
from tallyport.drops.scale import rescale_amounts, scale_factors
from tallyport.marts.transactions import price_and_volume
from tallyport.schema import REGISTER_SCHEMA
from tests.comparison import assert_same_rows, collect_tuples, values
from tests.made_up import create_deliveries_df, drop, create_df, record, records


def test_rescales_only_files_with_mostly_misscaled_prices(spark):
    amounts_by_file = {
        "thousands": [0.1] * 6 + [100.0],
        "cents": [-10_000.0] * 5,
        "half_in_cents": [10_000.0] * 5 + [100.0] * 5,
        "too_short_to_tell": [0.1] * 4,
    }
    files = [
        drop(
            file_name,
            "2026-01-01",
            [record(export_value_usd=amount) for amount in amounts],
        )
        for file_name, amounts in amounts_by_file.items()
    ]
    bulk_file = drop(
        "bulk", "2026-01-01", [record(export_value_usd=1e5, quantity="10000")] * 9
    )
    deliveries_df = create_deliveries_df(spark, *files, bulk_file)
    factors_df = scale_factors(deliveries_df, records(spark, [record()]))
    assert_same_rows(factors_df, [("thousands", 1000.0), ("cents", 0.01)])
    rescaled_df = rescale_amounts(deliveries_df, factors_df).filter(
        "source_file IN ('cents', 'bulk')"
    )
    assert values(rescaled_df, "export_value_usd") == [-100.0] * 5 + [1e5] * 9


def test_corrects_only_unambiguous_country_misspellings(spark):
    canonical_names = ["UFV", "Ostrel-Vanneth", "Tavronia", "Tavrolia"]
    register_df = create_df(
        spark, [{"country_name": name} for name in canonical_names], REGISTER_SCHEMA
    )
    corrections = {
        "Ufv": "UFV",
        "Ostrel-vaneth\t": "Ostrel-Vanneth",
        "Tavroniaa": "Tavronia",
    }
    expected = corrections | {
        name: name for name in ("Tavrosia", "U", "Unknown", "", None)
    }
    df = create_df(spark, zip(expected, expected), "reported string, country string")
    assert dict(collect_tuples(canonicalize_country_names(df, register_df))) == expected


def test_decomposes_growth_into_price_and_volume(spark):
    base_year_rows = [record(i, year=2020) for i in range(2)]
    higher_price_rows = [record(i, year=2021, export_value_usd=110.0) for i in range(2)]
    invalid_row = record(year=2021, export_value_usd=110.0, quantity="n/a")
    growth_df = price_and_volume(
        records(
            spark, [*base_year_rows, *higher_price_rows, invalid_row, record(year=2023)]
        )
    )
    assert_same_rows(
        growth_df.drop("product_category"),
        [
            (2020, 200.0, 10.0, None, None, None),
            (2021, 330.0, 11.0, 65.0, 10.0, 50.0),
            (2023, 100.0, 10.0, None, None, None),
        ],
    )
