"""Test toxicity model training, scoring and filtering."""

import random
import string
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyport.llm import queries, tables, toxicity
from tallyport.llm.toxicity import (
    SubwordBags,
    drop_toxic,
    fit_toxicity_model,
    labelled_sample,
    train_toxicity_model,
    with_toxicity,
)
from tests.comparison import collect_tuples, values
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, in_order, insulting, prose

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    texts = [
        (prose if n % 4 else insulting)(rng.randint(10, 200), "ka", rng)
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(201)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_predicts_held_out_labels(spark, medium_dir):
    scores_df = queries.document_toxicity(spark, medium_dir)
    rows = scores_df.join(tables.labels(spark, medium_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.6
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.03


def test_generalizes_to_unseen_misspellings(model):
    rng = random.Random(4)
    misspelled = ["nincompooop", "Bl0ckhead!", "dunderheads", "NUMSKULL"]
    toxic = [
        insulting(40, "ka", rng, misspelled) + " " + " ".join(misspelled)
        for _ in range(20)
    ]
    assert model.score(pa.array(toxic)).min() > 0.5
    assert model.score(pa.array([prose(40, "ka", rng) for _ in range(20)])).max() < 0.5


@pytest.mark.parametrize(
    "rare_letters", [string.ascii_lowercase, "абвгдежзиклмнопрстуфхцчшэя"]
)
def test_learns_all_subwords_of_large_toxic_vocabulary(rare_letters):
    # The toxic vocabulary is synthetic: each word is a random string of letters.
    rng = random.Random(8)
    common_words, rare_words = (
        ["".join(rng.choices(letters, k=10)) for _ in range(500)]
        for letters in (string.ascii_lowercase, rare_letters)
    )
    toxic = [
        insulting(200, "ka", rng, vocab)
        for vocab in [common_words] * 600 + [rare_words] * 150
    ]
    texts = pa.array(toxic + [prose(200, "ka", rng) for _ in toxic])
    classifier = train_toxicity_model(
        texts, np.repeat([1, 0], len(toxic)), toxic_share=0.2
    )

    unseen = [insulting(200, "ka", rng, rare_words) for _ in range(200)]
    assert np.mean(classifier.score(pa.array(unseen)) > 0.5) > 0.95
    assert (
        classifier.score(pa.array([prose(200, "ka", rng) for _ in range(200)])).max()
        < 0.5
    )
    assert np.array_equal(
        classifier.buckets, np.unique(SubwordBags.of(texts).word_subword)
    )
    assert classifier.embeddings.any(axis=1).all()
    assert np.array_equal(classifier.folded().score(texts), classifier.score(texts))


def test_scoring_does_not_truncate_long_text(model):
    clean_text = prose(50_000, "ka", random.Random(5))
    clean_score, toxic_score = model.score(
        pa.array([clean_text, clean_text + " blockhead" * 3_000])
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_match_softmax_of_mean_embedding_across_chunk_boundaries(
    model, monkeypatch
):
    texts = pa.array([*EDGE_CASE_TEXTS[:-2], insulting(60, "ka", random.Random(6))])
    bags = SubwordBags.of(texts)
    lookup = np.full(toxicity._BUCKETS, -1)
    lookup[model.buckets] = np.arange(len(model.buckets))
    means = np.column_stack(
        [bags.renumbered(lookup).average(col) for col in model.embeddings.T]
    )
    exp_logits = np.exp(means @ model.output + model.bias)
    monkeypatch.setattr(toxicity, "_STRETCH_CHARS", 7)
    assert model.score(texts) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), rel=1e-4
    )


def test_peak_memory_is_bounded_for_very_long_word(model):
    text = pa.array([random.Random(7).randbytes(4 << 20).hex()])
    tracemalloc.start()
    model.score(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 * text.nbytes


def test_spread_is_transpose_of_average():
    bags = SubwordBags.of(pa.array(EDGE_CASE_TEXTS[:-1]))
    rng = np.random.default_rng(0)
    per_subword = rng.random(bags.word_subword.max() + 1)
    per_text = rng.random(12)
    scattered = bags.spread(per_text, len(per_subword))
    assert bags.average(per_subword) @ per_text == pytest.approx(
        scattered @ per_subword
    )


def test_handles_edge_case_texts_and_overwrites_existing_column(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumn("toxicity", F.lit("old"))
    scores = in_order(with_toxicity(docs_df, model), "toxicity")
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[9] == scores[10]
    assert (
        in_order(with_toxicity(documents(spark, [None]), model), "toxicity")
        == scores[:1]
    )


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    docs_df = documents(spark, ["kari", "blockhead numbskull " * 3]).withColumn(
        "toxicity", F.lit(1)
    )
    assert collect_tuples(drop_toxic(docs_df, model)) == [(0, "kari", 1)]


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    empty_model = fit_toxicity_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert empty_model.score(pa.array(["blockhead"])) < 0.5
    assert with_toxicity(empty_df, empty_model).isEmpty()


def test_labelled_sample_respects_row_and_byte_limits(examples):
    corpus_df = examples[0].toDF("id", "text")
    labels_df = examples[1].toDF("id", "label")
    row_limited_df = labelled_sample(
        corpus_df, labels_df, max_rows=20, max_bytes=1 << 20
    )
    byte_limited_df = labelled_sample(
        corpus_df, labels_df, max_rows=1_000, max_bytes=10_000
    )
    assert values(row_limited_df, "label") == [0] * 10 + [1] * 10
    assert 5_000 < sum(map(len, values(byte_limited_df, "text"))) <= 10_000
