"""Tests for tokenization, chunking and sequence packing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyport.llm import queries, tables
from tallyport.llm.first_fit import first_fit_decreasing
from tallyport.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tallyport.llm.token_ids import ID_TYPE, WordEncoder, with_token_ids
from tests.comparison import assert_same_rows
from tests.failures import fail_first_task_attempt
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, in_order


def encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_name: str = tables.WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tables.tokenizer_file(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def get_sequence_lengths(packed_chunks: list, max_length: int) -> list[int]:
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_assigns_same_bins_as_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_bin = next(
            bin_ for bin_, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = first_bin, bin_loads[first_bin]
        bin_loads[first_bin] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


@pytest.mark.parametrize(
    "name, by_word", [(tables.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("token_ids", F.lit("old"))
    tokenized_df = with_token_ids(docs, tables.tokenizer_file(name), by_word=by_word)
    assert in_order(tokenized_df, "token_ids") == list(
        map(as_bytes, encode_with_reference_tokenizer(EDGE_CASE_TEXTS, name))
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            tables.tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
        )


def test_each_corpus_token_is_in_exactly_one_chunk(spark, small_dir):
    packed_chunks = queries.packed_documents(spark, small_dir).collect()
    doc_ids, texts = zip(
        *tables.documents(spark, small_dir).select("doc_id", "text").collect()
    )
    assert sorted(chunk[:5] for chunk in packed_chunks) == sorted(
        (
            doc_id,
            start,
            len(chunk_tokens),
            zlib.crc32(as_bytes(chunk_tokens)),
            len(ids) + 1,
        )
        for doc_id, ids in zip(doc_ids, encode_with_reference_tokenizer(texts))
        for start in range(0, len(ids) + 1, 4096)
        for chunk_tokens in [[*ids, 2][start : start + 4096]]
    )
    assert np.mean(get_sequence_lengths(packed_chunks, 4096)) > 0.97 * 4096


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [(None, "a b", 7), (1, None, 7), (1, None, 7), (1, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    layout_df = queries.packing_layout(docs.withColumn("sequence_id", F.lit("old")))
    assert_same_rows(
        layout_df.select("doc_id", "length"), [(None, 3), (1, 1), (1, 1), (1, 2)]
    )
    assert get_sequence_lengths(layout_df.collect(), 4096) == [7]
    assert queries.packing_layout(docs.limit(0)).isEmpty()


def test_groups_stay_balanced_with_skewed_duplicate_rows(spark):
    doc_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    chunks_df = spark.range(6_000).select(
        doc_id.alias("doc_id"), (doc_id % 97 + 1).alias("length")
    )
    packed_chunks = pack_chunks(chunks_df, max_length=128, group_pieces=500).collect()
    assert len(packed_chunks) == 6_000
    assert np.bincount([chunk.sequence_id >> 32 for chunk in packed_chunks]).max() < 600
    assert np.mean(get_sequence_lengths(packed_chunks, 128)) > 0.98 * 128


def test_layout_is_independent_of_partitioning_and_task_retries(spark):
    chunks_df = spark.range(500).withColumn("length", F.col("id") % 7 + 1)
    layouts = [
        pack_chunks(df, 16, 100)
        for df in (chunks_df, fail_first_task_attempt(chunks_df.repartition(3)))
    ]
    assert_same_rows(*layouts)


@pytest.mark.parametrize("last, padding", [([8, 9, 10], []), ([8, 9], [0] * 5)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, last, padding):
    rows = [(0, as_bytes([*range(100, 108), *last])), (1, as_bytes([5] * 6)), (2, None)]
    chunks_df = chunk_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids binary"), 2, 8
    )
    sequences = (
        assemble_sequences(pack_chunks(chunks_df, 8), 0, 8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in sequences] == [
        list(range(100, 108)),
        [5, 5, 5, 5, 5, 5, 2, 2],
        [*last, 2, *padding],
    ]
    assert sequences[1].pieces == [(0, 7, 1, 0), (7, 1, 2, 0)]
