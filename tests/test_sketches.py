"""Tests that estimates stay within their error bounds and sampling is uniform and reproducible."""

import math
from collections import Counter

import pytest

from tallyport.cleaning.sql import CATEGORY, COUNTRY, FINITE_VALUE, REPAIRED
from tallyport.quality import queries
from tallyport.quality.sampling import sample_per_country
from tallyport.quality.sketches import (
    PERCENTILES,
    PERIODS,
    estimate_frequent_amounts,
    estimate_records_per_period,
    store_daily_summaries,
)
from tallyport.schema import NUMERIC_COLUMNS, RECORD_COLUMNS
from tests.comparison import (
    assert_near_rank,
    assert_same_rows,
    check_each_data_dir,
    fetch_sql_rows,
    collect_tuples,
    values,
)
from tests.made_up import create_deliveries_df, drop, record, records

DISTINCT_RECORDS_SUBQUERY = "(SELECT DISTINCT * FROM export_records)"


@pytest.fixture
def on_all_folders(spark, data_dirs, medium_dir):
    return lambda check: check_each_data_dir(spark, [*data_dirs, medium_dir], check)


def assert_count_is_close(estimate: int, exact: int):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_median_rank_error_is_within_one_percent(spark, on_all_folders):
    repaired_subquery = f"(SELECT {REPAIRED} FROM {DISTINCT_RECORDS_SUBQUERY})"

    def check(data_dir):
        estimates = collect_tuples(queries.approx_median(spark, data_dir))
        assert tuple(column for column, _, _ in estimates) == NUMERIC_COLUMNS
        for column, count, median in estimates:
            observed_sql = (
                f"SELECT {column} FROM {repaired_subquery} WHERE NOT isnan({column})"
            )
            observed_values = [
                value for (value,) in fetch_sql_rows(observed_sql, data_dir)
            ]
            assert count == len(observed_values)
            if observed_values:
                assert_near_rank(median, observed_values, 0.5)
            else:
                assert median is None

    on_all_folders(check)


def test_quantile_rank_error_is_within_one_percent(spark, on_all_folders):
    amounts_sql = f"""
        SELECT {CATEGORY}, year, list(abs(export_value_usd)) FROM {DISTINCT_RECORDS_SUBQUERY}
        WHERE isfinite(export_value_usd) GROUP BY 1, 2"""

    def check(data_dir):
        groups = {
            tuple(key): amounts
            for *key, amounts in fetch_sql_rows(amounts_sql, data_dir)
        }
        for category, year, count, *quantiles in collect_tuples(
            queries.approx_value_quantiles(spark, data_dir)
        ):
            amounts = groups.pop((category, year))
            assert (count, quantiles) == (len(amounts), sorted(quantiles))
            for percentile, estimate in zip(PERCENTILES, quantiles, strict=True):
                assert_near_rank(estimate, amounts, percentile / 100)
        assert not groups

    on_all_folders(check)


def test_distinct_counts_are_estimated_within_five_percent(spark, on_all_folders):
    def check(data_dir):
        profile = collect_tuples(queries.approx_distinct_profile(spark, data_dir))
        assert tuple(column for column, _, _ in profile) == RECORD_COLUMNS
        for column, non_null_count, estimate in profile:
            counts_sql = (
                f"SELECT count({column}), count(DISTINCT {column}) FROM export_records"
            )
            ((exact_non_null, exact_distinct),) = fetch_sql_rows(counts_sql, data_dir)
            assert non_null_count == exact_non_null
            assert_count_is_close(estimate, exact_distinct)

    on_all_folders(check)


def test_id_delivered_on_multiple_days_counts_once_per_period(spark, on_all_folders):
    rollup_sql = " UNION ALL ".join(
        f"""SELECT '{period}', date_trunc('{period}', arrived_at)::DATE, count(*),
                   count(DISTINCT record_id) FROM drop_records GROUP BY 2"""
        for period in PERIODS
    )

    def check(data_dir):
        estimates = sorted(
            collect_tuples(queries.approx_records_rollup(spark, data_dir))
        )
        for estimated, exact in zip(
            estimates, sorted(fetch_sql_rows(rollup_sql, data_dir)), strict=True
        ):
            assert estimated[:3] == exact[:3]
            assert_count_is_close(estimated[3], exact[3])

    on_all_folders(check)


def test_rerunning_daily_summary_overwrites_only_that_day(spark, lake):
    monday_batch = drop("a.csv", "2026-01-05 08:00", map(record, [1, 2]))
    tuesday_batch = drop("b.csv", "2026-01-06 08:00", map(record, [2, 3, None]))
    for batch in (monday_batch, tuesday_batch, tuesday_batch):
        summaries_df = store_daily_summaries(
            create_deliveries_df(spark, batch), lake.table("summaries")
        )
    weekly_df = estimate_records_per_period(summaries_df).filter("period_type = 'week'")
    assert collect_tuples(weekly_df.select("row_count", "record_estimate")) == [(5, 3)]


def assert_frequent_amounts(estimates: list[tuple], exact_counts: dict[float, int]):
    total = sum(exact_counts.values())
    heavy_hitters = {
        amount for amount, count in exact_counts.items() if count >= 0.001 * total
    }
    assert heavy_hitters <= {amount for amount, _, _ in estimates}
    for amount, estimate, value_count in estimates:
        assert value_count == total
        assert (
            exact_counts[amount]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[amount])
        )


def test_frequent_amounts_include_all_heavy_hitters_and_no_rare_values(
    spark, on_all_folders
):
    counts_sql = f"SELECT {FINITE_VALUE} AS x, count(*) FROM export_records WHERE x >= 0 GROUP BY 1"

    def check(data_dir):
        estimates = collect_tuples(queries.approx_frequent_amounts(spark, data_dir))
        assert_frequent_amounts(estimates, dict(fetch_sql_rows(counts_sql, data_dir)))

    on_all_folders(check)


def test_amount_at_frequency_threshold_is_reported_when_sketch_overflows(spark):
    amount_expr = "double(CASE WHEN id % 1000 = 0 THEN -0.5 WHEN id % 2001 = 1 THEN 1.5 ELSE id END)"
    raw_df = spark.range(400_000, numPartitions=5).selectExpr(
        f"{amount_expr} AS export_value_usd"
    )
    exact_counts = Counter(map(abs, values(raw_df, "export_value_usd")))
    assert_frequent_amounts(
        collect_tuples(estimate_frequent_amounts(raw_df)), exact_counts
    )


def test_sample_has_up_to_twenty_distinct_raw_rows_per_country(spark, on_all_folders):
    def make_comparison_key(row: tuple) -> str:
        return repr(
            [value + 0.0 if isinstance(value, float) else value for value in row]
        )

    def check(data_dir):
        population = fetch_sql_rows(
            f"SELECT {COUNTRY}, * FROM {DISTINCT_RECORDS_SUBQUERY}", data_dir
        )
        sample = collect_tuples(queries.review_sample(spark, data_dir))
        stratum_sizes = Counter(stratum for stratum, *_ in population)
        expected_ranks = [
            (key, i + 1, size)
            for key, size in stratum_sizes.items()
            for i in range(min(size, 20))
        ]
        assert_same_rows([row[:3] for row in sample], expected_ranks)
        sampled_keys = {
            make_comparison_key((stratum, *fields)) for stratum, _, _, *fields in sample
        }
        assert len(sampled_keys) == len(sample)
        assert sampled_keys <= set(map(make_comparison_key, population))

    on_all_folders(check)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    rows = [record(i, export_value_usd=math.nan) for i in range(200)]
    raw_df = records(spark, rows)
    reordered_df = records(spark, [*reversed(rows), *rows[:5] * 50]).repartition(5)
    assert_same_rows(sample_per_country(raw_df), sample_per_country(reordered_df))
    samples = [
        values(sample_per_country(raw_df, seed=seed), "record_id") for seed in (0, 1)
    ]
    assert samples[0] != samples[1]


def test_rows_are_sampled_uniformly(spark):
    rows = [
        record(i, country=f"c{country}") for country in range(1000) for i in range(5)
    ]
    selection_counts = Counter(
        values(sample_per_country(records(spark, rows), size=1), "record_id")
    )
    assert all(150 < selection_counts[i] < 250 for i in range(5))
