"""Tests for the documents-to-packed-sequences pipeline, on a synthetic corpus with known cases."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyport.llm import tables
from tallyport.runtime import materialize
from tests.comparison import assert_same_rows, values
from tests.llm.made_up import insulting, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_DOC_IDS = set(range(0, 120, 5))
LETTERLESS = {120, 121, 122}
COPIES = {123, 124}
WITH_SECRET = 125


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(10)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = ["ka", "öl"] * 60
    generators = [
        insulting if doc_id in TOXIC_DOC_IDS else prose
        for doc_id in range(len(languages))
    ]
    texts = [
        generate(80, language, rng) for generate, language in zip(generators, languages)
    ]
    # This is a dummy password, not a real credential.
    secret_text = prose(60, "ka", rng) + " password=kX92mq7Lp"
    texts += [None, "", "1 2 3", texts[1], texts[2] + " kari", secret_text]
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in enumerate(zip(texts, languages + [None] * 6))
    ]
    spark.createDataFrame(rows + rows[1:2], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = (
        spark.range(100)
        .select("id", F.col("id").isin(TOXIC_DOC_IDS))
        .toDF("doc_id", "toxic")
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_expected_documents(spark, data_dir):
    colliding_columns = dict.fromkeys(
        ["lang_pred", "toxicity", "digest", "secrets", "offset"], F.lit(0)
    )
    results = [tables.documents(spark, data_dir).withColumns(colliding_columns)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))

    ids = [values(result, "doc_id") for result in results]
    dropped_ids = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [LETTERLESS, TOXIC_DOC_IDS, COPIES, set(), set()]
    assert len(ids[-1]) == len(set(ids[-1]))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    [redacted_row] = results[4].exceptAll(results[3]).collect()
    assert redacted_row.doc_id == WITH_SECRET and redacted_row.text.endswith(
        " password=[REDACTED]"
    )
    assert redacted_row.n_chars == len(redacted_row.text)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), results[-1])


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [0, 1, 2, 3]),
        ("toxicity", [0, 1, 2, 3, 4, 5, 6]),
        ("near_duplicates", [0, 3, 4, 5, 6]),
        ("secret_scan", [0, 1, 2, 3, 4, 5, 6]),
        ("packing", [0, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_long_text(spark, data_dir, name, kept):
    rng = random.Random(13)
    text = prose(80, "ka", rng)
    long_text = prose(300_000, "öl", rng)
    texts = [
        (1, text),
        (1, text),
        (None, text),
        (2, long_text),
        (3, ""),
        (4, None),
        (None, None),
    ]
    rows = [(*row, None, None, None) for row in texts]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), data_dir)
    if name == "packing":
        result = result.filter("start + length = doc_tokens").select("doc_id")
    assert_same_rows(result, [rows[i][: len(result.columns)] for i in kept])


def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path):
    tables.documents(spark, data_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tables.labels(spark, data_dir).limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
