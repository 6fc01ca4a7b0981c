"""Tests that evaluate the models on held-out rows or injected anomalies."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyport.cleaning.sql import CATEGORY, OFFICIAL_NAMES
from tallyport.learning import category_fill, queries
from tallyport.learning.anomalies import score_records
from tallyport.learning.category_fill import predict_categories
from tallyport.learning.segments import segment_exporters
from tallyport.learning.value_fill import predict_values
from tallyport.sources.datasets import export_records
from tests.comparison import (
    assert_same_rows,
    connect,
    check_each_data_dir,
    fetch_sql_rows,
    collect_tuples,
    values,
)
from tests.made_up import drop, create_df, record, records
from tests.plans import stages_run

DISTINCT_RECORDS_SQL = "(SELECT DISTINCT * FROM export_records)"
UNIT_PRICES = {"Ores": 2, "Textiles": 30, "Machinery": 900}


def generate_synthetic_records(count: int, seed: int, first_id: int = 0) -> list[dict]:
    """Generate synthetic shipments whose export values depend on quantity and category."""
    rng = random.Random(seed)
    rows = []
    for record_id in range(first_id, first_id + count):
        category = rng.choice(list(UNIT_PRICES))
        units = math.ceil(rng.lognormvariate(5, 0.7))
        cents = int(100 * units * UNIT_PRICES[category] * rng.uniform(0.8, 1.2))
        fields = {
            "country": rng.choice(
                ["Quelmara", "Tavronia", "Eskarond", "Hulvodis", "Bralunund"]
            ),
            "year": rng.randint(2022, 2024),
            "product_category": category,
            "export_value_usd": cents / 100,
            "quantity": str(units),
            "growth_rate_pct": rng.randint(-900, 900) / 100,
            "description": f"{category} {rng.choice(['in bulk', 'boxed', 'on pallets', 'sealed'])}",
        }
        rows.append(record(record_id, **fields))
    return rows


def test_category_predictions_cover_exactly_missing_and_held_out_rows(spark, data_dirs):
    labelled_sql = f"""(
        SELECT *, nullif({CATEGORY}, '') AS label,
               label IS NULL OR coalesce(record_id % 5 = 0, false) AS is_unseen
        FROM {DISTINCT_RECORDS_SQL})"""
    unseen_sql = f"""
        SELECT record_id, description, if(label IS NULL, 'missing', 'held_out'), label
        FROM {labelled_sql} WHERE is_unseen"""

    def check(data_dir):
        predictions_df = queries.learned_category_fill(spark, data_dir)
        assert_same_rows(
            predictions_df.drop("predicted_category"),
            fetch_sql_rows(unseen_sql, data_dir),
        )
        training_labels = set(
            fetch_sql_rows(
                f"SELECT label FROM {labelled_sql} WHERE NOT is_unseen", data_dir
            )
        )
        assert set(collect_tuples(predictions_df.select("predicted_category"))) <= (
            training_labels or {("Unknown",)}
        )

    check_each_data_dir(spark, data_dirs, check)


def test_category_model_beats_majority_baseline_without_label_leakage(spark, small_dir):
    raw_df = export_records(spark, small_dir)
    result = predict_categories(raw_df)
    held_out = collect_tuples(result.predictions.where("row_role = 'held_out'"))
    accuracy = statistics.mean(
        actual == predicted for *_, actual, predicted in held_out
    )
    assert result.model_score == pytest.approx(accuracy)
    assert accuracy > result.baseline_score + 0.3

    is_held_out = (F.col("record_id") % 5 == 0) & (F.trim("product_category") != "")
    corrupted_label = F.when(is_held_out, F.reverse("product_category")).otherwise(
        raw_df.product_category
    )
    corrupted_result = predict_categories(
        raw_df.withColumn("product_category", corrupted_label)
    )
    assert_same_rows(
        *(run.predictions.drop("actual_category") for run in (corrupted_result, result))
    )


def test_category_model_handles_high_cardinality_labels(spark):
    def encode_as_letters(number: int) -> str:
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    rows = [
        record(
            i,
            product_category=f"label {i // 5}",
            description=f"crates of {encode_as_letters(i // 5)}",
        )
        for i in range(10_000)
    ]
    assert predict_categories(records(spark, rows)).model_score > 0.99


def test_category_model_distinguishes_labels_by_token_combination(spark):
    letters = "abcdefghijklmnopqrst"
    descriptions = [
        f"material{first} product{second}" for first in letters for second in letters
    ]
    rows = [
        record(i, product_category=f"label {i // 5}", description=descriptions[i // 5])
        for i in range(5 * len(descriptions))
    ]
    assert predict_categories(records(spark, rows)).model_score == 1


def test_task_count_scales_with_score_count(spark, monkeypatch):
    monkeypatch.setattr(category_fill, "_SCORES_PER_TASK", 20, raising=False)
    letters = "abcdefghijklmnopqrst"
    rows = [
        record(
            i, product_category=letters[i // 5], description=f"crates {letters[i // 5]}"
        )
        for i in range(5 * len(letters))
    ]
    with stages_run(spark) as stages:
        assert predict_categories(records(spark, rows)).model_score == 1
    assert max(stage.tasks for stage in stages) == len(letters) ** 2 / 20


def test_most_likely_label_is_predicted_without_shared_features(spark):
    # Unseen tokens have a much higher likelihood under a label with one example than with hundreds.
    rows = [
        record(5 * i + 1, product_category="Ores", description="ore")
        for i in range(300)
    ]
    rare_features = {
        "country": "Elsewhere",
        "export_value_usd": 1e12,
        "description": "silk",
    }
    rows.append(record(2, product_category="Textiles", **rare_features))
    rows.append(
        record(3, product_category=None, description="wholly new words about goods")
    )
    predictions_df = predict_categories(records(spark, rows)).predictions
    assert values(predictions_df, "predicted_category") == ["Textiles"]


def test_value_predictions_cover_exactly_missing_and_held_out_rows(spark, data_dirs):
    labelled_sql = f"""(
        SELECT *, if(isfinite(export_value_usd), nullif(abs(export_value_usd), 0), NULL) AS label,
               coalesce(isnan(export_value_usd), true) AS is_missing
        FROM {DISTINCT_RECORDS_SQL})"""
    unseen_sql = f"""
        SELECT record_id, quantity, if(is_missing, 'missing', 'held_out'), label
        FROM {labelled_sql} WHERE is_missing OR (label IS NOT NULL AND record_id % 5 = 0)"""

    def check(data_dir):
        predictions_df = queries.learned_value_fill(spark, data_dir)
        assert_same_rows(
            predictions_df.drop("predicted_value"), fetch_sql_rows(unseen_sql, data_dir)
        )
        ((label_count,),) = fetch_sql_rows(
            f"SELECT count(label) FROM {labelled_sql}", data_dir
        )
        for amount in values(predictions_df, "predicted_value"):
            assert 0 < amount < math.inf if label_count else amount is None

    check_each_data_dir(spark, data_dirs, check)


def test_value_model_halves_median_baseline_error_without_label_leakage(
    spark, small_dir
):
    raw_df = export_records(spark, small_dir)
    result = predict_values(raw_df)
    held_out = collect_tuples(result.predictions.where("row_role = 'held_out'"))
    error = statistics.median(
        abs(math.log(predicted / actual)) for *_, actual, predicted in held_out
    )
    assert result.model_score == pytest.approx(error, rel=0.05)
    assert error <= result.baseline_score / 2

    corrupted_label = raw_df.export_value_usd * F.when(
        F.col("record_id") % 5 == 0, 1024
    ).otherwise(1)
    corrupted_result = predict_values(
        raw_df.withColumn("export_value_usd", corrupted_label)
    )
    assert_same_rows(
        *(run.predictions.drop("actual_value") for run in (corrupted_result, result))
    )


def test_each_country_is_assigned_to_nearest_centroid(spark, small_dir, awkward_dir):
    category_totals_sql = f"""
        WITH {OFFICIAL_NAMES}
        SELECT country_name, {CATEGORY} AS category, sum(abs(export_value_usd)) AS amount
        FROM {DISTINCT_RECORDS_SQL} JOIN official ON lower(trim(country, ' ')) = spelling
        WHERE category IS NOT NULL AND isfinite(export_value_usd) AND export_value_usd <> 0
        GROUP BY ALL"""

    def check(data_dir):
        amounts = (
            connect(data_dir)
            .sql(category_totals_sql)
            .df()
            .set_index(["country_name", "category"])
            .amount
        )
        shares_pdf = (amounts / amounts.groupby("country_name").sum()).unstack(
            fill_value=0
        )
        segments_pdf = (
            queries.exporter_segments(spark, data_dir)
            .toPandas()
            .set_index("country_name")
        )
        assert sorted(segments_pdf.index) == sorted(shares_pdf.index)
        assert set(segments_pdf.segment_id) == set(range(6))

        segments_pdf = segments_pdf.loc[shares_pdf.index]
        centroids = shares_pdf.groupby(segments_pdf.segment_id).mean().to_numpy()
        distances = np.linalg.norm(shares_pdf.to_numpy()[:, None] - centroids, axis=2)
        assigned_distances = distances[
            np.arange(len(segments_pdf)), segments_pdf.segment_id
        ]
        assert np.allclose(segments_pdf.centre_distance, assigned_distances, atol=1e-9)
        assert np.allclose(assigned_distances, distances.min(axis=1), atol=1e-6)
        assert (assigned_distances**2).sum() <= 0.85 * (
            (shares_pdf - shares_pdf.mean()) ** 2
        ).to_numpy().sum()
        rerun_pdf = (
            queries.exporter_segments(spark, data_dir)
            .toPandas()
            .set_index("country_name")
        )
        pd.testing.assert_frame_equal(rerun_pdf.loc[shares_pdf.index], segments_pdf)

    check_each_data_dir(spark, [small_dir, awkward_dir], check)


@pytest.mark.parametrize("categories", ["", "aaa", "aabbc"])
def test_one_segment_per_distinct_export_mix_when_fewer_than_k(spark, categories):
    rows = [(f"country {i}", category, 1.0) for i, category in enumerate(categories)]
    shares_df = create_df(
        spark, rows, "country_name string, product_category string, share double"
    )
    segments_df = segment_exporters(shares_df)
    segment_sizes = Counter(values(segments_df, "segment_id")).values()
    assert sorted(segment_sizes) == sorted(Counter(categories).values())
    assert not any(values(segments_df, "centre_distance"))


def test_segmentation_handles_high_cardinality_categories(spark):
    # Six pairs of countries; the countries in each pair share 90% of their 20,000 categories.
    shares_df = spark.range(240_000).selectExpr(
        "string(id DIV 20000) AS country_name",
        "string(id DIV 40000 * 22000 + id DIV 20000 % 2 * 2000 + id % 20000) AS product_category",
        "5e-5 AS share",
    )
    assignments = collect_tuples(segment_exporters(shares_df))
    assert len({(int(name) // 2, segment) for name, segment, _ in assignments}) == 6
    assert {segment for _, segment, _ in assignments} == set(range(6))
    assert [distance for *_, distance in assignments] == pytest.approx(
        [2.5e-5 * 4000**0.5] * 12
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    base_fields = {
        "product_category": "Textiles",
        "quantity": "150",
        "export_value_usd": 4500.0,
    }
    anomalies = {
        "unit_value": {"export_value_usd": 450_000.0},
        "quantity": {"quantity": "90000000", "export_value_usd": 2.7e9},
        "value": {"quantity": None, "export_value_usd": 2.7e9},
        "growth": {"growth_rate_pct": 2500.0},
    }
    rows = generate_synthetic_records(2000, seed=8)
    rows += [
        record(-1 - i, **base_fields | overrides)
        for i, overrides in enumerate(anomalies.values())
    ]
    rows += [
        row | {"country": "Orland"} for row in rows if row["product_category"] == "Ores"
    ]
    rows.append(record(-9, **base_fields, country="Orland"))
    scored_df = score_records(records(spark, rows)).orderBy(F.desc("anomaly_score"))
    reasons = collect_tuples(scored_df.select("record_id", "main_reason"))
    assert dict(reasons[: len(anomalies)]) == {
        -1 - i: reason for i, reason in enumerate(anomalies)
    }
    assert reasons.index((-9, "country_category")) < len(rows) / 100


def test_every_distinct_record_has_finite_anomaly_score(spark, data_dirs):
    def check(data_dir):
        scores = values(queries.record_anomaly_scores(spark, data_dir), "anomaly_score")
        assert [(len(scores),)] == fetch_sql_rows(
            f"SELECT count(*) FROM {DISTINCT_RECORDS_SQL}", data_dir
        )
        assert all(0 <= score < math.inf for score in scores)

    check_each_data_dir(spark, data_dirs, check)
