"""Tests for language identification."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyport.llm import queries, tables
from tallyport.llm.language import (
    WINDOW_BYTES,
    fit_language_model,
    filter_by_language,
    init_language_model,
    with_language,
)
from tallyport.llm.training import balanced_sample
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, documents, in_order, prose
from tests.plans import get_query_plan

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(prose(rng.randint(1, 300), lang, rng), lang) for lang in [*SYLLABLES] * 30]
    invalid_rows = [(None, "ka"), ("", "none"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        spark.createDataFrame(rows + invalid_rows, LABELLED_TEXT_SCHEMA), steps=100
    )


def test_gradients_match_finite_differences():
    initial_model = init_language_model(
        ("a", "b", "c"), (2, 3), 4, np.random.default_rng(0)
    )
    network = replace(initial_model, embedding=initial_model.embedding.astype(float))
    texts = [prose(40, "ka", random.Random(seed))[:WINDOW_BYTES] for seed in range(6)]
    windows = np.array([list(text.encode()) for text in texts], np.uint8)
    targets = np.searchsorted(
        network.languages, network.predict(pa.array(texts))[0].astype(str)
    )

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, targets)
    ):
        max_index, losses = np.abs(gradient).argmax(), []
        for delta in (1e-3, -2e-3, 1e-3):
            parameter.flat[max_index] += delta
            losses.append(-np.log(network.predict(pa.array(texts))[1]).mean())
        assert gradient.flat[max_index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-3, rel=0.02
        )


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir)
    rows = predictions_df.join(tables.documents(spark, medium_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{prose(2_000, 'ka', rng)} {prose(6_000, 'öl', rng)}"
    [row] = with_language(documents(spark, [text]), model).collect()
    assert row.lang_pred == "öl" and 0.7 < row.lang_score < 0.9


def test_handles_edge_case_texts_and_column_collision(spark, model):
    predictions_df = with_language(
        documents(spark, EDGE_CASE_TEXTS).withColumn("lang_pred", F.lit(1)), model
    )
    assert model.languages == ("ka", "öl")
    assert predictions_df.columns == ["doc_id", "text", "lang_pred", "lang_score"]
    languages = in_order(predictions_df, "lang_pred")
    scores = in_order(predictions_df, "lang_score")
    assert (languages[:4], scores[:4]) == (["und"] * 4, [0.0] * 4)
    assert set(languages[4:]) <= {"ka", "öl"} and all(
        0.5 <= score <= 1 for score in scores[4:]
    )
    assert scores[9] == scores[10]


def test_ties_resolve_to_first_language(model):
    uniform_model = replace(model, output=0 * model.output, bias=0 * model.bias)
    assert [list(output) for output in uniform_model.predict(pa.array(["ölung"]))] == [
        ["ka"],
        [0.5],
    ]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_TEXT_SCHEMA))
    assert collect_tuples(with_language(documents(spark, ["kari"]), empty_model)) == [
        (0, "kari", "und", 0.0)
    ]
    assert with_language(documents(spark, []), empty_model).isEmpty()


def test_filter_leaves_rows_unchanged_and_runs_inference_once(spark, model):
    docs = documents(spark, ["karitu moshi", "ölung schwerz", None])
    docs = docs.withColumn("lang_score", F.lit(0))
    assert collect_tuples(filter_by_language(docs, model, ["ka"])) == [
        (0, "karitu moshi", 0)
    ]
    plan = get_query_plan(
        with_language(docs, model).filter("lang_score > 0.5"), "simple"
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5_000).withColumn("label", (F.col("id") < 30).cast("string"))
    sample = balanced_sample(df, max_rows=200)
    assert_same_rows(sample.groupBy("label").count(), [("true", 30), ("false", 100)])
    assert_same_rows(balanced_sample(df.repartition(7), max_rows=200), sample)


def test_many_duplicates_do_not_reduce_label_sample_size(spark):
    number = F.when(F.col("id") < 10_000, F.col("id")).otherwise(0)
    df = spark.range(15_000).select(
        number.alias("number"), (number < 500).alias("label")
    )
    sample = balanced_sample(df, max_rows=200)
    assert_same_rows(sample.groupBy("label").count(), [(True, 100), (False, 100)])
