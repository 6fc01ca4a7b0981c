"""Approximate nearest neighbour search using beam search over one pruned graph per shard.

The index is a regular table with one row per distinct vector in a shard, so it can be persisted and
reused. Shards are hash-partitioned: dense regions and heavily duplicated vectors are spread across
all of them, and each shard is built by a single task in bounded memory.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.llm import ragged
from tallyport.llm.pruned_graph import beam_search, build_graph
from tallyport.llm.vector_tiles import (
    Hits,
    Vectors,
    partition_vectors,
    euclidean_distances,
    search_tiles,
    to_matrix,
)
from tallyport.llm.workers import ship_library, task_count

_QUERY_BATCH_SIZE = 128


def build_graph_index(
    corpus: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    shard_rows: int = 8192,
    degree: int = 40,
    beam_width: int = 32,
    alpha: float = 1.2,
) -> DataFrame:
    """Build the index table: ``part``, ``dimensions``, ``node``, ``ids``, ``vector``, ``edges``.

    Rows are skipped if their id is null or their vector is null, empty or contains a null or
    non-finite component. Duplicate rows count once, identical vectors share a node, and vectors of
    different dimensions get separate graphs. Other columns are ignored, and empty input gives an
    empty index. Persist the result before searching it.
    """
    ship_library(corpus.sparkSession)
    vectors, n_shards = partition_vectors(corpus, id_col, vector_col, shard_rows)
    vectors = vectors.repartitionById(task_count(corpus.sparkSession, n_shards), "part")

    def index_shard(shard: pa.Table) -> pa.Table:
        ids, matrix = Vectors.of(shard)
        _, unique_idx, inverse = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_idx))
        unique_idx = unique_idx[permutation]
        node = np.argsort(permutation)[inverse]
        edges = build_graph(
            _LocalCoordinates(matrix[unique_idx]).place(matrix[unique_idx]),
            degree,
            beam_width,
            alpha,
        )
        return (
            shard.select(["part", "dimensions", "vector"])
            .take(unique_idx)
            .append_column("node", [np.arange(len(unique_idx), dtype=np.int32)])
            .append_column(
                "ids", ragged.to_lists(ids[np.lexsort((ids, node))], np.bincount(node))
            )
            .append_column(
                "edges", ragged.to_lists(edges[edges >= 0], (edges >= 0).sum(axis=1))
            )
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    return vectors.groupBy("part", "dimensions").applyInArrow(
        index_shard,
        "part int, dimensions int, node int, ids array<long>,"
        f" vector {vector_type}, edges array<int>",
    )


def search_graph_index(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    beam_width: int = 128,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the Euclidean distance
    between the original vectors in double precision, and ties go to the smaller id. A wider beam
    improves recall; one as wide as a shard finds all true neighbours. Queries are validated like
    indexed rows, and a query id with several vectors gets a ranking for each. The result is empty
    if either input is.
    """
    n_shards = (index.agg(F.max("part")).first()[0] or 0) + 1
    search = partial(
        _search_tile, k=k, width=max(beam_width, k + 1), skip_own_id=skip_own_id
    )
    query_blocks = partition_vectors(queries, id_col, vector_col, block_rows)
    return search_tiles(*query_blocks, index, n_shards, search, k)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = approximate.select(*join_keys, F.lit(1).alias("hit")).distinct()
    rate = (
        exact.join(hits, join_keys, "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )
    return 1.0 if rate is None else rate


class _LocalCoordinates:
    """Centres and scales vectors around a shard's median so float32 suffices for traversal."""

    def __init__(self, matrix: np.ndarray):
        self._centre = np.median(matrix.astype(float), axis=0)
        self._unit = np.median(np.abs(matrix - self._centre).max(axis=1)) or 1.0

    def place(self, matrix: np.ndarray) -> np.ndarray:
        return (
            ((matrix - self._centre) / self._unit).clip(-1e15, 1e15).astype(np.float32)
        )


def _search_tile(
    block: Vectors, shard: pa.Table, k: int, width: int, skip_own_id: bool
) -> Hits:
    shard = shard.sort_by("node")
    matrix, (ids, id_counts) = to_matrix(shard["vector"]), ragged.from_lists(
        shard["ids"]
    )
    neighbours, degrees = ragged.from_lists(shard["edges"])
    edges = np.full((len(matrix), degrees.max()), -1, np.int32)
    edges[ragged.row_indices(degrees), ragged.concat_ranges(0, degrees)] = neighbours
    scaler = _LocalCoordinates(matrix)
    id_offsets = ragged.offsets(id_counts)
    points, results = scaler.place(matrix), []

    for start in range(0, len(block.ids), _QUERY_BATCH_SIZE):
        query_vectors = block.matrix[start : start + _QUERY_BATCH_SIZE]
        beams, _ = beam_search(points, edges, scaler.place(query_vectors), width)
        query_idx = np.nonzero(beams >= 0)[0]
        node = beams[beams >= 0]
        dists = euclidean_distances(query_vectors[query_idx], matrix[node])
        # Rows sharing a node are tied, so take the first k, plus one in case of a self-match.
        counts = np.minimum(id_counts[node], k + 1)
        query_idx = np.repeat(query_idx + start, counts)
        row_ids = ids[ragged.concat_ranges(id_offsets[node], counts)]
        mask = ~(skip_own_id & (row_ids == block.ids[query_idx]))
        results.append(
            Hits(query_idx[mask], row_ids[mask], np.repeat(dists, counts)[mask]).best(k)
        )
    return Hits.concatenate(*results)
