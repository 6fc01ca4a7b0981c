"""Tiled vector search with a bounded amount of data per tile.

The corpus is hash-partitioned into shards and the queries into blocks; a tile is one
(block, shard) pair. Neither side is broadcast or collected, so both can be arbitrarily large. Each
tile emits only its top k results per query.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.llm import ragged
from tallyport.llm.workers import ship_library


class Vectors(NamedTuple):
    """A batch of vectors, with one row of ``matrix`` per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Build a batch from the ``id`` and ``vector`` columns of an Arrow table."""
        return cls(table["id"].to_numpy(), to_matrix(table["vector"]))


class Hits(NamedTuple):
    """Search results: query index within its block, matched id, and cost (lower is better)."""

    query: np.ndarray
    id: np.ndarray
    cost: np.ndarray

    @classmethod
    def concatenate(cls, *parts: "Hits") -> "Hits":
        """Concatenate ``parts`` into a single set of hits."""
        return cls(*map(np.concatenate, zip(*parts)))

    def best(self, k: int) -> "Hits":
        """Return the ``k`` lowest-cost hits per query, sorted by cost and then by id."""
        order = np.lexsort((self.id, self.cost, self.query))
        top_indices = order[ragged.run_ranks(self.query[order]) < k]
        return Hits(*(values[top_indices] for values in self))


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return ragged.from_lists(lists)[0].reshape(len(lists), -1)


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute float64 Euclidean distances, summing sequentially so that equal vectors tie."""
    squared_diffs = np.square(np.subtract(left, right, dtype=float))
    return np.sqrt(np.cumsum(squared_diffs, axis=-1)[..., -1])


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite components."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda value: F.abs(value * 1.0) < math.inf
    )


def partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, rows_per_part: int
) -> tuple[DataFrame, int]:
    """Drop invalid and duplicate rows, and assign each remaining row a hash partition.

    Returns the rows (``part``, ``dimensions``, ``id``, ``vector``) and the partition count.
    """
    num_parts = max(1, math.ceil(df.count() / rows_per_part))
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    valid = vectors.filter(
        F.col("id").isNotNull() & is_finite(F.col("vector"))
    ).distinct()
    part = F.pmod(F.xxhash64("id", "vector"), F.lit(num_parts)).cast("int")
    return (
        valid.select(part.alias("part"), F.size("vector").alias("dimensions"), "*"),
        num_parts,
    )


def search_tiles(
    queries: DataFrame,
    num_blocks: int,
    corpus: DataFrame,
    num_shards: int,
    search: Callable[[Vectors, pa.Table], Hits],
    k: int,
    cost_type: str = "double",
) -> DataFrame:
    """Run ``search`` on every pair of ``queries`` and ``corpus`` partitions (column ``part``).

    Returns the ``k`` lowest-cost hits per query as ``query_id``, ``rank``, ``vec_id`` and
    ``score``.
    """
    ship_library(corpus.sparkSession)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = Hits(np.zeros(0, int), np.zeros(0, int), np.zeros(0, cost_type))
        if len(block) and len(shard):
            hits = search(Vectors.of(block), shard)
        query_keys = block.select(["id", "digest"]).take(hits.query)
        columns = [*query_keys.columns, hits.id, hits.cost]
        return pa.table(columns, ["query_id", "digest", "vec_id", "score"])

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tile_keys = "block", "shard", "dimensions"
    blocks = queries.withColumnRenamed("part", "block").withColumn(
        "digest", F.xxhash64("vector")
    )
    shards = corpus.withColumnRenamed("part", "shard")
    hits = (
        blocks.withColumn("shard", explode_range(num_shards))
        .groupBy(*tile_keys)
        .cogroup(
            shards.withColumn("block", explode_range(num_blocks)).groupBy(*tile_keys)
        )
        .applyInArrow(
            search_tile, f"query_id long, digest long, vec_id long, score {cost_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "digest").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
