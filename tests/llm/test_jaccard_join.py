"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyport.llm import queries, tables
from tallyport.llm import shingles as shingle_blocks
from tallyport.llm.jaccard_join import JaccardJoin
from tallyport.llm.prefix_groups import Tile
from tallyport.runtime import session_settings
from tests.comparison import assert_same_rows, collect_tuples
from tests.failures import fail_first_task_attempt
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, in_order, generate_words
from tests.plans import get_query_plan


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_pairs(
    shingle_sets: list[set], threshold_percent: int
) -> dict[tuple[int, int], float]:
    return {
        (left, right): intersection_size / union_size
        for left, right in combinations(range(len(shingle_sets)), 2)
        if (intersection_size := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * intersection_size
        >= threshold_percent
        * (union_size := len(shingle_sets[left] | shingle_sets[right]))
    }


def classes(
    texts: list[str | None], width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets, labels = [build_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in brute_force_jaccard_pairs(shingle_sets, threshold_percent):
        min_label, max_label = sorted([labels[left], labels[right]])
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate near-threshold duplicates (chains, stars, dense clusters) and texts sharing a passage."""
    rng = random.Random(seed)
    shared_passage = generate_words(40, "ka", rng)
    texts = [generate_words(rng.randint(3, 90), "ka", rng) for _ in range(12)]
    for _ in range(260):
        text = list(rng.choice(texts if rng.random() < 0.6 else texts[:2]))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(text))
            text[start : start + rng.randint(0, 2)] = generate_words(
                rng.randint(0, 2), "öl", rng
            )
        texts.append(text)
    texts += [
        shared_passage + generate_words(rng.randint(0, 14), "öl", rng)
        for _ in range(110)
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "width, percent, cell", [(5, 75, 2_000), (2, 90, 10_000), (3, 50, 2**18)]
)
def test_pairs_and_clusters_are_exact_for_any_cell_size(spark, width, percent, cell):
    texts = generate_near_duplicate_corpus(seed=width)
    docs = documents(spark, texts)
    join = JaccardJoin(
        docs, shingle_words=width, threshold=percent / 100, cell_shingles=cell
    )
    assert_same_rows(join.classes(), classes(texts, width, percent))

    set_ids = in_order(join.membership(), "set_id")
    similar_pairs = brute_force_jaccard_pairs(
        [build_shingles(text, width) for text in texts], percent
    )
    expected = {
        (*sorted([set_ids[left], set_ids[right]]), similarity)
        for (left, right), similarity in similar_pairs.items()
        if texts[left] != texts[right]
    }
    assert_same_rows(join.links(), expected)


def test_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = in_order(tables.documents(spark, medium_dir), "text")
    assert_same_rows(queries.near_duplicate_classes(spark, medium_dir), classes(texts))


def test_handles_edge_case_texts_exact_threshold_and_task_retries(spark):
    boundary_texts = ["a b c d e f g", "A\tB c d e f g h", "a b c d e f g i j"]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "É b",
        "é b",
        "é\N{NO-BREAK SPACE}b",
        "é\vb",
        None,
    ]
    colliding_columns = dict.fromkeys(
        ["digest", "size", "component", "component_id"], F.lit("old")
    )
    clusters_df = JaccardJoin(
        fail_first_task_attempt(documents(spark, texts).withColumns(colliding_columns))
    ).classes()
    assert_same_rows(clusters_df, classes(texts))
    assert in_order(clusters_df, "component_id")[13:] == [
        13,
        13,
        15,
        16,
        17,
        18,
        17,
        20,
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    duplicates = [(2, "a b"), (2, "a b"), (None, "A B"), (3, "a  b")]
    rows = [*duplicates, (2, "c"), (None, "d"), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "size", F.lit(9)
    )
    expected = [(2, "a b", 9), (2, "c", 9), (None, "d", 9), (4, "", 9), (5, None, 9)]
    assert_same_rows(JaccardJoin(docs).representatives(), expected)


def test_deduplicates_texts_per_block_without_extra_shuffle(spark):
    def checked_tally(block: pa.Table, *options: int) -> pa.Table:
        if len(block) > 1:
            raise AssertionError("Copies have reached a block.")
        return shingle_blocks._tally(block, *options)

    texts_df = spark.range(300, numPartitions=3).selectExpr(
        "X'01' AS digest", "'a b c' AS text"
    )
    with (
        patch.object(shingle_blocks, "_tally", checked_tally),
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}),
    ):
        sets_df = shingle_blocks.build_ranked_sets(texts_df, 1_500, 2, Fraction(3, 4))
        assert "Exchange hashpartitioning" not in get_query_plan(sets_df)
        assert collect_tuples(sets_df.select("size")) == [(2,)]


def test_empty_input_returns_no_clusters_or_pairs(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().isEmpty() and join.links().isEmpty()


def test_near_duplicates_form_one_group_with_one_verification_each():
    num_sets = 500
    ids = list(range(num_sets))
    common_fields = {
        "size": 42,
        "shared": list(range(40)),
        "prefix_length": 9,
        "side": 0,
    }
    table = pa.Table.from_pylist(
        [{"set_id": id_, "component": id_, **common_fields} for id_ in ids]
    )
    tile = Tile(table, Fraction(3, 4))
    with patch.object(
        Tile, "_verify", autospec=True, side_effect=Tile._verify
    ) as mock_verify:
        assert collect_tuples(tile.merges()) == [(0, id_) for id_ in ids[1:]]
    assert tile.groups() == [ids] and mock_verify.call_count == num_sets - 1
