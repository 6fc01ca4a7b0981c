"""Exact top-k search that prunes candidates using per-segment vector statistics.

Split two vectors into the same segments. Over a segment of n components, their squared distance is
at least n * ((mean - mean')^2 + (std - std')^2) (Hwang, Han and Ahn, CVPR 2012). The statistics
preserve a vector's norm, so this lower bound on the distance also gives an upper bound on the
inner product. Long segments give a cheap, loose bound and short ones a tight one. Bounds are
applied coarse to fine, and a candidate is scored exactly only if it can still enter the top k.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyport.llm import ragged
from tallyport.llm.vector_tiles import (
    Hits,
    Vectors,
    partition_vectors,
    euclidean_distances,
    search_tiles,
)

Metric = Literal["inner_product", "euclidean"]

_QUERY_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 1024
_COMPONENTS_PER_BATCH = 1 << 17
# Relative to the squared norms. Well above a bound's rounding error, so ties are never pruned.
_TOLERANCE = 1e-9


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    skip_own_id: bool = True,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Find up to ``k`` rows per query with the highest inner product or smallest distance.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.
    The inner product of integer vectors is an exact long, provided it does not overflow.

    Rows are skipped if their id is null or their vector is null, empty or contains a null or
    non-finite component. Duplicate rows count once, and a query id with several vectors gets a
    ranking for each. Only vectors of equal dimension are compared. Other columns are ignored, and
    the result is empty if either input is. A task holds about ``tile_rows`` rows from each side.
    """
    if metric not in ("inner_product", "euclidean"):
        raise ValueError(f"Unknown metric {metric!r}.")
    dtypes = [df.schema[vector_col].dataType.elementType for df in (queries, corpus)]
    is_integral = metric == "inner_product" and all(
        isinstance(t, IntegralType) for t in dtypes
    )
    number_type = "long" if is_integral else "double"
    top_k = search_tiles(
        *partition_vectors(queries, id_col, vector_col, tile_rows),
        *partition_vectors(corpus, id_col, vector_col, tile_rows),
        partial(
            _search_tile,
            k=k,
            metric=metric,
            skip_own_id=skip_own_id,
            number_type=number_type,
        ),
        k,
        number_type,
    )
    return (
        top_k.withColumn("score", 0 - F.col("score"))
        if metric == "inner_product"
        else top_k
    )


def segment_statistics(matrix: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute each row's per-segment mean and standard deviation, scaled by sqrt(segment size)."""
    starts = np.arange(0, matrix.shape[1], segment_length)
    sizes = np.diff(starts, append=matrix.shape[1])
    means = np.add.reduceat(matrix, starts, axis=1, dtype=float) / sizes
    sum_squares = np.add.reduceat(
        (matrix - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


class SegmentIndex:
    """Vectors with precomputed statistics for segments of ..., 64, 16, 4 and 2 components."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        lengths = [
            4**power for power in range(matrix.shape[1].bit_length() // 2, 0, -1)
        ]
        self.levels = [segment_statistics(matrix, length) for length in [*lengths, 2]]
        self.squared_norms = np.square(matrix, dtype=float).sum(axis=1)

    def survivors(
        self, queries: "SegmentIndex", limits: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) indices whose cost bounds are all within the query's limit."""
        norms = queries.squared_norms[:, None] + self.squared_norms
        limits = limits[:, None]
        min_products = -limits if metric == "inner_product" else (norms - limits**2) / 2
        min_products = min_products - _TOLERANCE * norms

        is_candidate = np.ones(norms.shape, bool)
        for query_stats, corpus_stats in zip(queries.levels, self.levels):
            # A full matrix product is faster than gathering pairs until few candidates remain.
            if np.count_nonzero(is_candidate) > is_candidate.size // 32:
                is_candidate &= ~(query_stats @ corpus_stats.T < min_products)
            else:
                query_idx, row_idx = np.nonzero(is_candidate)
                bounds = np.einsum(
                    "ps,ps->p", query_stats[query_idx], corpus_stats[row_idx]
                )
                is_candidate[query_idx, row_idx] = ~(
                    bounds < min_products[query_idx, row_idx]
                )
        return np.nonzero(is_candidate)


def _search_tile(
    block: Vectors,
    shard: pa.Table,
    k: int,
    metric: Metric,
    skip_own_id: bool,
    number_type: str,
) -> Hits:
    # Start with small batches, because nothing can be pruned until a query has k hits.
    batches = [
        batch
        for _, batch in _iter_segment_indexes(
            Vectors.of(shard), number_type, 4 * k, _ROW_BATCH_SIZE
        )
    ]
    results = []
    for offset, queries in _iter_segment_indexes(
        block, number_type, _QUERY_BATCH_SIZE, _QUERY_BATCH_SIZE
    ):
        top_k = []
        limits = np.full(len(queries.ids), np.inf)
        for batch in batches:
            query_idx, row_idx = batch.survivors(queries, limits, metric)
            costs = _exact_costs(
                queries.matrix, query_idx, batch.matrix, row_idx, metric
            )
            is_self_match = skip_own_id & (queries.ids[query_idx] == batch.ids[row_idx])
            mask = (costs <= limits[query_idx]) & ~is_self_match
            candidates = Hits(query_idx[mask], batch.ids[row_idx[mask]], costs[mask])
            hits = Hits.concatenate(*top_k, candidates).best(k)
            is_kth = ragged.run_ranks(hits.query) == k - 1
            top_k, limits[hits.query[is_kth]] = [hits], hits.cost[is_kth]
        results.append(hits._replace(query=hits.query + offset))
    return Hits.concatenate(*results)


def _iter_segment_indexes(
    vectors: Vectors, number_type: str, initial_size: int, max_size: int
) -> Iterator[tuple[int, SegmentIndex]]:
    start = 0
    while start < len(vectors.ids):
        batch = slice(start, start + min(start + initial_size, max_size))
        yield start, SegmentIndex(
            vectors.ids[batch], vectors.matrix[batch].astype(number_type)
        )
        start = batch.stop


def _exact_costs(
    queries: np.ndarray,
    query_idx: np.ndarray,
    rows: np.ndarray,
    row_idx: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    costs = np.empty(len(query_idx), rows.dtype)
    step = max(1, _COMPONENTS_PER_BATCH // rows.shape[1])
    for start in range(0, len(query_idx), step):
        batch = slice(start, start + step)
        query_vectors = queries[query_idx[batch]]
        corpus_vectors = rows[row_idx[batch]]
        if metric == "inner_product":
            costs[batch] = -np.einsum("pc,pc->p", query_vectors, corpus_vectors)
        else:
            costs[batch] = euclidean_distances(query_vectors, corpus_vectors)
    return costs
