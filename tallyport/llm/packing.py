"""Pack tokenized documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Chunks are randomly assigned to groups of bounded size, and each group is
packed independently with first-fit decreasing. A random group has the same length distribution as
the corpus, so it packs about as efficiently as the full corpus would, and no single source or set
of duplicates can cause task skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyport.functions.columns import column
from tallyport.llm.first_fit import first_fit_decreasing
from tallyport.llm.token_ids import ID_TYPE
from tallyport.llm.workers import ship_library
from tallyport.runtime import materialize
from tallyport.sources.files import unused_name

SEQUENCE_LENGTH = 4096

_ID_BYTES = ID_TYPE.itemsize


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Append ``end_id`` to the ids from ``with_token_ids`` and split every ``max_length`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``token_ids`` and ``doc_tokens``; other columns are dropped. An empty document yields one chunk
    containing only ``end_id``. Every row is chunked, even if its id is null or duplicated.
    """
    end_token = F.lit(np.array(end_id, ID_TYPE).tobytes())
    terminated_ids = F.coalesce(F.concat(column(ids_col), end_token), end_token).alias(
        "token_ids"
    )
    token_count = F.expr(f"octet_length(token_ids) div {_ID_BYTES}")
    full_docs = docs.select(
        column(id_col).alias("doc_id"), terminated_ids, F.lit(0).alias("start")
    )
    # Spark copies all ids for each slice, so split long documents into a few large chunks first.
    coarse_chunks = _split_rows(
        full_docs.withColumn("doc_tokens", token_count), 64 * max_length
    )
    return _split_rows(coarse_chunks, max_length).select(
        "doc_id", "start", token_count.alias("length"), "token_ids", "doc_tokens"
    )


def _split_rows(df: DataFrame, length: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.octet_length("token_ids"), F.lit(length * _ID_BYTES)
    )
    slices = F.transform(
        starts, lambda start: F.substring("token_ids", start, length * _ID_BYTES)
    )
    exploded_slices = F.posexplode(slices).alias("number", "token_ids")
    chunks = df.select("doc_id", "start", "doc_tokens", exploded_slices)
    return chunks.withColumn(
        "start", F.col("start") + F.col("number").cast("long") * length
    )


def pack_chunks(
    chunks: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Each group holds about ``group_pieces`` chunks, and its sequence ids start at the group id times
    2^32. Chunks of equal length are ordered by a hash of their values and ``seed``, so the result
    is independent of partitioning unless there are exact duplicate rows. All duplicates are packed,
    each assigned to a group independently. All columns are passed through, so drop the token ids
    first if only the layout is needed. Existing columns with the two new names are overwritten.
    """
    ship_library(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    input_cols, (hash_col, row_id_col, count_col, group_col) = chunks.columns, map(
        unused_name, ["own"] * 4
    )
    row_hash = F.xxhash64(F.lit(seed), *map(column, input_cols))
    hashed = materialize(
        chunks.withColumns(
            {hash_col: row_hash, row_id_col: F.monotonically_increasing_id()}
        )
    )
    duplicate_counts = (
        hashed.groupBy(hash_col)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    num_groups = max(1, math.ceil(hashed.count() / group_pieces))
    assigned = (
        hashed.join(materialize(duplicate_counts), hash_col, "left")
        .withColumn(
            hash_col,
            F.xxhash64(hash_col, F.when(F.col(count_col) > 1, F.col(row_id_col))),
        )
        .withColumn(group_col, F.pmod(hash_col, F.lit(num_groups)))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        order = np.argsort(table[hash_col].to_numpy())
        bins, offsets = np.empty((2, len(order)), np.int64)
        lengths = table["length"].to_numpy()[order]
        bins[order], offsets[order] = first_fit_decreasing(lengths, max_length)
        sequence_ids = table[group_col][0].as_py() << 32 | bins
        packed = table.select(input_cols).append_column("sequence_id", [sequence_ids])
        return packed.append_column("offset", [offsets])

    schema = StructType([hashed.schema[name] for name in input_cols])
    schema = schema.add("sequence_id", "long").add("offset", "long")
    return assigned.groupBy(group_col).applyInArrow(pack_group, schema)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the output of ``pack_chunks`` into training-ready ``token_ids`` per sequence.

    ``n_tokens`` is the token count before padding, and ``pieces`` lists each chunk's ``offset``,
    ``length``, ``doc_id`` and ``start`` for the attention mask. A sequence is padded to
    ``max_length`` unless its length is a power of two, in which case it can be batched as is.
    """
    fields = ["offset", "length", "doc_id", "start"]
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*fields))).alias("pieces"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
    )
    padded = F.rpad(
        "token_ids", max_length * _ID_BYTES, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(padded),
    )
