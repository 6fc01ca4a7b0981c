"""Test token counting, encoding and decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyport.llm import queries, tables
from tallyport.llm.piece_codec import PieceCodec, with_decoded_text, with_piece_ids
from tallyport.llm.piece_model import PieceModel
from tallyport.llm.suffix_array import find_all
from tallyport.llm.token_counts import TokenCounter, with_token_counts
from tallyport.llm.words import WordCache, code_points
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, in_order, prose


@pytest.fixture(scope="module")
def model_file():
    return tables.tokenizer_file(tables.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def as_given(model: ModelProto) -> None:
    assert model.trainer_spec.model_type == TrainerSpec.BPE


def as_unigram(model: ModelProto) -> None:
    """Convert to a unigram model with few distinct integer scores, so paths frequently tie."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id.bit_length() // 4


def without_bytes_or_extra_spaces(model: ModelProto) -> None:
    as_unigram(model)
    del model.pieces[3:259]
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True


def with_fractional_scores(model: ModelProto) -> None:
    """Assign realistic fractional scores, which incur rounding on every addition."""
    as_unigram(model)
    rng = random.Random(1)
    for piece in model.pieces:
        piece.score = -rng.uniform(4, 13)


def with_huge_scores(model: ModelProto) -> None:
    """Use BPE merge ranks as unigram scores, so cumulative scores reset several times per word."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM


def with_user_pieces(model: ModelProto) -> None:
    """Add user-defined pieces that overlap, share prefixes, contain spaces or are one character."""
    user_pieces = {"==", "=-", "==-.", "ab▁a", "▁▁", "\n", "𒀀", "karitu"}
    existing = {
        piece.piece: piece for piece in model.pieces if piece.piece in user_pieces
    }
    for text in sorted(user_pieces):
        piece = existing[text] if text in existing else model.pieces.add(piece=text)
        piece.type = ModelProto.SentencePiece.USER_DEFINED


def as_unigram_with_user_and_unused_pieces(model: ModelProto) -> None:
    with_fractional_scores(model)
    for piece in model.pieces[300::7]:
        piece.type = ModelProto.SentencePiece.UNUSED
    with_user_pieces(model)


MODEL_VARIANTS = [
    as_given,
    as_unigram,
    without_bytes_or_extra_spaces,
    with_fractional_scores,
    with_huge_scores,
    with_user_pieces,
    as_unigram_with_user_and_unused_pieces,
]


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_counts_ids_and_decoded_texts_match_sentencepiece(model_file, variant):
    proto = ModelProto.FromString(model_file.read_bytes())
    variant(proto)
    model_bytes = proto.SerializeToString()
    rng = random.Random(6)
    texts = EDGE_CASE_TEXTS[1:-1] + [prose(50, name, rng) for name in ["ka", "öl"] * 20]
    texts += ["".join(rng.choices("aab  ==-.\n1é▁𒀀", k=30)) for _ in range(300)] + [
        " " * 77
    ]
    texts += [prose(8_000, "ka", rng), "".join(rng.choices("aab  ==-.", k=60_000))]

    processor = SentencePieceProcessor(model_proto=model_bytes)
    model = PieceModel(model_bytes)
    expected = processor.encode(texts)
    codec = PieceCodec(model)
    assert TokenCounter(model).count(pa.array(texts)).tolist() == list(
        map(len, expected)
    )
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == processor.decode(expected)


def test_encodes_word_spanning_multiple_suffix_arrays(model_file, library):
    word = "".join(random.Random(7).choices(["an", "ter", "in", "es"], k=70_000))
    codec = PieceCodec(PieceModel(model_file.read_bytes()))
    assert codec.encode(pa.array([word])).to_pylist() == [library.encode(word)]


def test_corpus_counts_and_ids_match_sentencepiece(spark, small_dir, library):
    expected = library.encode(in_order(tables.documents(spark, small_dir), "text"))
    counts = in_order(queries.document_token_counts(spark, small_dir), "n_tokens")
    pieces = (
        queries.document_pieces(spark, small_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert counts == pieces["n_pieces"] == list(map(len, expected))
    assert pieces["piece_ids"] == expected and all(pieces["round_trip"])


def test_handles_edge_case_texts_and_overwrites_existing_columns(
    spark, model_file, library
):
    existing_columns = dict.fromkeys(
        ["n_tokens", "piece_ids", "decoded_text"], F.lit("old")
    )
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "own▁mark"]).withColumns(
        existing_columns
    )
    for transform in with_token_counts, with_piece_ids, with_decoded_text:
        docs_df = transform(docs_df, model_file)
    actual = docs_df.toArrow().sort_by("doc_id").to_pydict()

    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["own mark"]
    assert actual["piece_ids"] == library.encode(texts)
    assert actual["n_tokens"] == list(map(len, actual["piece_ids"]))
    assert actual["decoded_text"] == texts
    assert actual["round_trip"] == [True] * len(EDGE_CASE_TEXTS) + [False]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_and_null_only_input(spark, model_file, texts):
    docs_df = with_piece_ids(
        with_token_counts(documents(spark, texts), model_file), model_file
    )
    assert [row[2:] for row in docs_df.collect()] == [(0, [], True)] * len(texts)


def test_decodes_null_control_and_invalid_ids(spark, model_file, library):
    byte_id = library.piece_to_id("<0xC3>")
    word_id = library.piece_to_id("▁the")
    id_lists = [None, [1, word_id, 2], [byte_id, word_id], [None, 32_000, -1]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<long>"
    )
    texts = in_order(with_decoded_text(ids_df, model_file), "decoded_text")
    assert texts == [
        "",
        "the",
        "\N{REPLACEMENT CHARACTER} the",
        library.decode([0, 0, 0]),
    ]


def test_rejects_unsupported_model_type(model_file):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(proto.SerializeToString())


@settings(deadline=None)
@given(
    st.text("ab\0", max_size=40),
    st.lists(st.text("ab\0", min_size=1, max_size=6), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    matches = find_all(
        code_points(pa.array([text]))[0], *code_points(pa.array(patterns))
    )
    assert sorted(zip(*matches)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


def test_word_cache_is_correct_after_eviction():
    computed_words = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int32())

    cache = WordCache(compute_lengths, max_bytes=200)
    for length in [*range(1, 30), 29]:
        assert cache(pa.array(["common", "x" * length])).to_pylist() == [6, length]
    assert computed_words.count("common") == 1
