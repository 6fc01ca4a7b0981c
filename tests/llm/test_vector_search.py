"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyport.llm import queries, tables
from tallyport.llm.exact_search import SegmentIndex, exact_top_k
from tallyport.llm.graph_search import build_graph_index, recall, search_graph_index
from tallyport.llm.pruned_graph import beam_search, build_graph, robust_prune
from tallyport.runtime import materialize
from tests.comparison import assert_same_rows, collect_tuples
from tests.plans import get_query_plan

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [math.nan, 1.0]),
    (94, [-math.inf, 1.0]),
]


def create_vectors_df(spark, matrix: np.ndarray):
    dtype = "long" if matrix.dtype.kind == "i" else "double"
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), SCHEMA.replace("double", dtype)
    )


def brute_force_knn(
    matrix: np.ndarray, query_stride: int, k: int, metric: str
) -> list[tuple]:
    rows = []
    for query in range(0, len(matrix), query_stride):
        products = matrix @ matrix[query]
        distances = np.linalg.norm(matrix - matrix[query], axis=1)
        scores = products if metric == "inner_product" else distances
        costs = -scores if metric == "inner_product" else scores
        top_k = [row for row in np.argsort(costs, kind="stable") if row != query][:k]
        rows += [
            (query, rank, int(row), scores[row].item())
            for rank, row in enumerate(top_k, 1)
        ]
    return rows


def graph_search(asked, corpus, k: int, **options):
    return search_graph_index(
        asked, materialize(build_graph_index(corpus, **options)), k
    )


def exact_search(asked, corpus, k: int):
    return exact_top_k(asked, corpus, k, "euclidean")


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("kind", ["tied", "smooth"])
def test_exact_search_matches_brute_force_across_tiles(spark, metric, kind):
    rng = np.random.default_rng(0)
    if kind == "tied":
        matrix = rng.integers(-1, 2, (900, 5))
        matrix[::3] = 1
    else:
        matrix = rng.normal(size=(900, 37)).cumsum(axis=1)
    corpus = create_vectors_df(spark, matrix)
    actual_df = exact_top_k(
        corpus.filter("vec_id % 2 = 0"), corpus, 5, metric, tile_rows=400
    )
    assert_same_rows(actual_df, brute_force_knn(matrix, 2, 5, metric))


def test_bounds_tighten_per_level_and_prune_most_smooth_vectors():
    matrix = np.random.default_rng(1).normal(size=(500, 70)).cumsum(axis=1)
    index = SegmentIndex(np.arange(500), matrix)
    bounds = [
        np.linalg.norm(level - level[0], axis=1) for level in [*index.levels, matrix]
    ]
    assert len(index.levels) == 4 and (np.diff(bounds, axis=0) > -1e-9).all()

    threshold = np.sort(bounds[-1])[[10]]
    _, candidates = index.survivors(
        SegmentIndex(np.arange(1), matrix[:1]), threshold, "euclidean"
    )
    assert (
        set(np.flatnonzero(bounds[-1] <= threshold)) <= set(candidates)
        and len(candidates) < 25
    )


@pytest.mark.parametrize("search", [exact_search, graph_search])
def test_search_handles_duplicate_invalid_and_empty_input(spark, search):
    rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (3, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (4, [1.0]),
    ]
    corpus = spark.createDataFrame(rows + INVALID_VECTORS, SCHEMA)
    corpus = corpus.withColumns(
        dict.fromkeys(["id", "part", "score", "vector"], F.lit("old"))
    )
    assert sorted(collect_tuples(search(corpus, corpus, 5))) == [
        *[(1, 1, 2, 5.0), (1, 2, 3, 5.0)],
        *[(2, 1, 3, 0.0), (2, 2, 1, 5.0)],
        *[(3, 1, 2, 0.0), (3, 2, 1, 5.0)],
    ]
    assert search(corpus, corpus.limit(0), 5).isEmpty()
    assert search(corpus.limit(0), corpus, 5).isEmpty()


def test_plan_avoids_broadcast_and_limits_tiles_to_top_k_before_merge(spark, small_dir):
    plan = get_query_plan(queries.highest_inner_products(spark, small_dir))
    assert (
        "Broadcast" not in plan
        and "Cartesian" not in plan
        and "WindowGroupLimit" in plan
    )


def test_recall_on_embeddings_table(spark, small_dir):
    corpus = tables.embeddings(spark, small_dir)
    ann_df = materialize(queries.nearest_neighbours(spark, small_dir))
    exact_df = materialize(exact_search(corpus.filter("vec_id % 100 = 0"), corpus, 10))
    assert recall(ann_df, exact_df) >= 0.9 and ann_df.count() == exact_df.count()
    assert (
        ann_df.join(exact_df, ["query_id", "vec_id"])
        .filter(ann_df.score != exact_df.score)
        .isEmpty()
    )


def test_recall_across_shards_with_clusters_outlier_and_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(4_500, 24))
        + 20 * rng.normal(size=(30, 24))[np.arange(4_500) % 30]
    )
    matrix[::3], matrix[1] = matrix[0], 1e30
    corpus = create_vectors_df(spark, matrix)
    actual = collect_tuples(
        graph_search(corpus.filter("vec_id % 100 = 0"), corpus, 10, shard_rows=1_500)
    )
    expected = {row[:3] for row in brute_force_knn(matrix, 100, 10, "euclidean")}
    assert len(actual) == len(expected)
    assert len({row[:3] for row in actual} & expected) >= 0.95 * len(expected)


def test_pruning_keeps_one_neighbour_per_direction_and_more_with_higher_alpha():
    points = np.array([[0], [1], [2], [-3], [9]], np.float32)
    source = np.array([0])
    candidates = np.array([[4, -1, 3, 2, 1]])
    assert robust_prune(points, source, candidates, 3, 1.0).tolist() == [[1, 3, -1]]
    assert robust_prune(points, source, candidates, 3, 1.2).tolist() == [[1, 3, 4]]


def test_all_nodes_are_reachable_and_narrow_beam_expands_few_nodes():
    points = np.random.default_rng(3).normal(size=(600, 32)).astype(np.float32)
    edges = build_graph(points, degree=3, beam_width=8, alpha=1.2)
    assert sorted(beam_search(points, edges, points[:1], 600)[0][0]) == list(range(600))
    assert (beam_search(points, edges, points[-1:], 8)[1] >= 0).sum() < 40
