"""Tests comparing generic operators with brute-force results on small datasets with edge cases."""

import math
import random
import statistics
import sys
from collections import defaultdict
from itertools import accumulate

import pytest

from tallyport.operators import duplicates, imputation, profiling, ranking
from tallyport.operators.clipping import clipped_statistics
from tallyport.operators.components import connected_components
from tallyport.operators.fuzzy import fuzzy_join
from tallyport.operators.joins import null_safe_join
from tallyport.operators.medians import column_medians, group_medians
from tallyport.operators.running_totals import with_running_total
from tallyport.runtime import session_settings
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import create_df

NAN = math.nan
EDGE_CASE_SAMPLES = {
    "even": [4.0, 1.0, 3.0, 2.0],
    "gaps": [None, NAN, NAN, 7.0],
    "nothing": [None, NAN],
    "signs": [-5.0, -0.0, 0.0, -1e-300, 5e-324, 3.0, -2.0],
    "infinite": [math.inf, math.inf, math.inf, -math.inf, 1.0],
    "largest": [sys.float_info.max, math.nextafter(sys.float_info.max, 0), math.inf],
    "neighbours": [1 + step * 2**-52 for step in range(40)] + [1.001, 1 + 2**-30],
    "one_hot_value": [1000.0] * 60 + [1000.01, 999.99, 5.0],
    None: [-1.5, -1.51, -1.505],
}


def lower_median(values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    return statistics.median_low(valid_values) if valid_values else None


def test_group_medians_are_exact_for_edge_cases(spark):
    rows = [
        (key, value) for key, values in EDGE_CASE_SAMPLES.items() for value in values
    ]
    medians_df = group_medians(
        create_df(spark, rows, "key string, x double"), ["key"], "x", "median"
    )
    expected = {key: lower_median(values) for key, values in EDGE_CASE_SAMPLES.items()}
    del expected["nothing"]
    assert dict(collect_tuples(medians_df)) == expected


def test_column_medians_are_exact_for_edge_cases(spark):
    samples = {name: values for name, values in EDGE_CASE_SAMPLES.items() if name}
    rows = [{name: value} for name, values in samples.items() for value in values]
    df = create_df(spark, rows, ", ".join(f"{name} double" for name in samples))
    assert column_medians(df, list(samples)) == {
        n: lower_median(x) for n, x in samples.items()
    }


@pytest.mark.parametrize("spread", [3, 1e-6])
def test_approximate_median_is_within_rank_error_and_independent_of_partitioning(
    spark, spread
):
    rng = random.Random(3)
    values = sorted(rng.lognormvariate(9, spread) for _ in range(5000))
    df = create_df(spark, zip(values), "x double")
    median = column_medians(df, ["x"], rank_error=0.01)["x"]
    assert 0.49 <= values.index(median) / len(values) <= 0.51
    assert column_medians(df.repartition(7), ["x"], rank_error=0.01)["x"] == median


def test_fill_median_imputes_nan_and_leaves_all_missing_column_null(spark):
    rows = [(1.0, 4, None), (NAN, None, NAN), (None, 2, None)]
    df = create_df(spark, rows, "a double, b int, c double")
    imputed_df = imputation.fill_median(df, df.columns)
    assert imputed_df.dtypes == df.dtypes
    assert_same_rows(imputed_df, [(1.0, 4, None), (1.0, 2, None), (1.0, 2, None)])


@pytest.mark.parametrize(
    ("labels", "mode"),
    [
        (["b", "b", "a", "a", None, None, None], "a"),
        ([None], "Unknown"),
        ([], "Unknown"),
    ],
)
def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark, labels, mode):
    assert (
        imputation.compute_mode(create_df(spark, zip(labels), "x string"), "x") == mode
    )


def test_top_values_count_nulls_and_rank_them_last_in_ties(spark):
    df = create_df(spark, zip(["b", "b", "a", "a", None, None, "c"]), "x string")
    expected = [("x", 1, "a", 2), ("x", 2, "b", 2), ("x", 3, None, 2)]
    assert_same_rows(ranking.get_top_values(df, ["x"], count=3), expected)


def test_duplicate_detection_is_null_and_nan_safe(spark):
    rows = [(None, NAN)] * 3 + [(None, None), ("a", 1.0), ("a ", 1.0)]
    df = create_df(spark, rows, "a string, b double")
    assert collect_tuples(duplicates.count_duplicates(df)) == [(2,)]
    assert_same_rows(duplicates.find_duplicate_rows(df), [(None, NAN, 3)])
    assert_same_rows(profiling.profile_nulls(df), [("a", 6, 4), ("b", 6, 1)])


def test_deduplication_takes_all_lineage_columns_from_same_row(spark):
    df = create_df(
        spark,
        [("x", 2, 1), ("x", 1, 9), ("x", 1, 8)],
        "value string, day int, line int",
    )
    assert collect_tuples(duplicates.deduplicate_with_counts(df, ["day", "line"])) == [
        ("x", 1, 8, 3)
    ]


def test_row_hashes_match_iff_rows_are_duplicates(spark):
    rows = [
        ("x", None, 1.0),
        (None, "x", 1.0),
        ("", "x", 1.0),
        ("y", None, None),
        ("y", None, NAN),
    ]
    signed_zero_rows = [("z", None, 0.0), ("z", None, -0.0)]
    df = create_df(spark, rows * 2 + signed_zero_rows, "a string, b string, c double")
    assert (
        df.select(duplicates.hash_row(df)).distinct().count()
        == df.distinct().count()
        == 6
    )


def test_null_safe_join_matches_null_and_nan_keys(spark):
    left_df = create_df(
        spark, [(None, "null"), (NAN, "nan"), (1.0, "one")], "key double, name string"
    )
    right_df = create_df(spark, [(None, 1), (NAN, 2)], "key double, number int")
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"]), [(None, "null", 1), (NAN, "nan", 2)]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_range_partitions(spark, keys):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", None]), i, rng.randint(0, 9))
        for i in range(300)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[: len(keys)]].append(row)
    expected = []
    for group_rows in groups.values():
        running_totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, running_totals[-1], total)
            for row, total in zip(group_rows, running_totals)
        ]

    df = create_df(
        spark, rng.sample(rows, len(rows)), "key string, position int, amount int"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(with_running_total(df, keys, "position", "amount"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 300)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(4900, 5100))]
    edges += [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)]
    edges += [(7000, 7000), (2**63 - 1, -(2**63))]
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    components_df = connected_components(
        create_df(spark, [*edges, (None, 1)], "left long, right long")
    )
    assert_same_rows(components_df, expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[i] + (source_char != target_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_join_matches_brute_force_comparison(spark, max_edits):
    rng = random.Random(max_edits)
    probes, targets = (
        {"".join(rng.choices("ab é𝒜", k=rng.randint(0, 8))) for _ in range(120)}
        for _ in range(2)
    )
    distances = [
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    ]
    join_args = (
        create_df(spark, zip(probes), "a string"),
        "a",
        create_df(spark, zip(targets), "b string"),
        "b",
    )
    expected = [pair for pair in distances if pair[2] <= max_edits]
    assert_same_rows(fuzzy_join(*join_args, max_edits), expected)


@pytest.mark.parametrize("max_passes", [2, 10])
def test_sigma_clipping_matches_reference_implementation(spark, max_passes):
    rng = random.Random(6)
    samples = {
        "spiky": [rng.gauss(2, 1) for _ in range(200)]
        + [30.0**power for power in range(1, 6)],
        "equal": [0.1] * 50,
        "single": [5.0],
        None: [0.0] * 30 + [1.0],
    }
    expected = []
    for key, retained in samples.items():
        passes = 0
        while passes < max_passes:
            mean, threshold = statistics.mean(retained), 3 * statistics.pstdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, passes = inliers, passes + 1
        moments = statistics.mean(retained), statistics.pstdev(retained)
        expected.append((key, len(samples[key]), len(retained), *moments, passes))

    rows = [(key, value) for key, values in samples.items() for value in values]
    df = create_df(spark, rows, "key string, x double")
    assert_same_rows(
        clipped_statistics(df, ["key"], "x", max_passes=max_passes), expected
    )
