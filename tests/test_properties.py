"""Property-based tests of pipeline invariants, using records generated by Hypothesis."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyport.cleaning.records import clean_records
from tallyport.marts.dashboard import (
    value_by_country,
    value_by_country_category,
    value_by_year,
)
from tallyport.marts.summary import trade_summary
from tallyport.runtime import materialize
from tests.comparison import assert_same_rows, values
from tests.made_up import record, records

NUMBERS = (
    st.none()
    | st.just(math.nan)
    | st.integers(-500, 500).map(lambda cents: cents / 100)
)
TEXTS = st.none() | st.text("aB \t", max_size=3)
RECORDS = st.builds(
    record,
    st.none() | st.integers(0, 3),
    country=TEXTS,
    year=st.sampled_from([None, 2023, 2030]),
    product_category=TEXTS,
    export_value_usd=NUMBERS,
    quantity=st.sampled_from([None, "2", "-3 units", "4units"]),
    growth_rate_pct=NUMBERS,
)
given_random_records = given(rows=st.lists(RECORDS, min_size=10, max_size=40))
property_test_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given_random_records
def test_cleaning_is_invariant_to_row_order_and_duplicates(spark, rows):
    duplicated_df = records(spark, [*reversed(rows), *rows[:2] * 20]).repartition(3)
    assert_same_rows(clean_records(duplicated_df), clean_records(records(spark, rows)))


@property_test_settings
@given_random_records
def test_dashboard_totals_reconcile_with_silver(spark, rows):
    rows = [record(), *rows]
    silver_df = clean_records(records(spark, rows))
    gold_df = materialize(trade_summary(silver_df))
    amounts = values(silver_df, "export_value_usd")
    assert all(amount >= 0 for amount in amounts)
    assert (
        sum(values(gold_df, "transaction_count"))
        == len(amounts)
        == len(set(map(repr, rows)))
    )
    for chart_query in (value_by_country, value_by_country_category, value_by_year):
        assert sum(values(chart_query(gold_df), "total_export_value")) == pytest.approx(
            sum(amounts)
        )
