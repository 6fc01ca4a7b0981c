"""SentencePiece encoding and decoding, using a suffix array to match pieces.

The new words in a batch are concatenated and indexed once. Each vocabulary piece is looked up in
that index, and its matches form the lattice edges, which are sorted by position and relaxed in that
order. See ``piece_model`` for the tie-breaking and BPE rules.
"""

import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyport.functions.columns import column
from tallyport.llm import ragged
from tallyport.llm.path_scores import iter_best_prefix_paths, solve_words_in_order
from tallyport.llm.piece_model import PieceModel, read_piece_model
from tallyport.llm.suffix_array import find_all
from tallyport.llm.words import WordCache, code_points
from tallyport.llm.workers import annotate, sanitize_utf8

# Number of characters per suffix array, which bounds the number of edges sorted at once.
_INDEX_CHARS = 1 << 17
_ID_LIST = pa.list_(pa.int32())
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encoder and decoder for a single SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        edges = [(piece, len(piece), score) for piece, score in model.scores.items()]
        self._edges = dict(enumerate(edges))
        self._patterns = code_points(pa.array(list(model.scores)))
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        words = self._model.split(texts)
        if self._model.is_bpe:
            return ragged.to_lists(*words.concatenate(self._word_ids(words.distinct)))
        paths = solve_words_in_order(words, self._lattices(words.distinct), self._relax)
        ids, lengths = ragged.from_lists(pa.array(paths, _ID_LIST))
        return ragged.to_lists(ids, ragged.row_sums(lengths, words.counts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        model = self._model
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
        data, sizes = ragged.from_binary(model.surfaces.take(ids))
        raw_texts = ragged.to_binary(data, ragged.row_sums(sizes, counts)).to_pylist()

        row_starts = ragged.offsets(counts)[:-1]
        byte_offsets = ragged.offsets(sizes)
        visible = np.flatnonzero(
            np.append((sizes > 0) & (ids != model.ignored_at_start), True)
        )
        first_visible = visible[np.searchsorted(visible, row_starts)]
        has_dummy_prefix = model.opens_with_added_space[
            np.append(ids, model.unknown_id)[first_visible]
        ]
        skip_bytes = (
            byte_offsets[first_visible] - byte_offsets[row_starts] + has_dummy_prefix
        )
        texts = [
            _decode_utf8(content[skip:]) for content, skip in zip(raw_texts, skip_bytes)
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._relax(lattice)[0] for lattice in self._lattices(words)], _ID_LIST
        )

    def _lattices(self, words: pa.Array) -> list[memoryview]:
        """Build each word's lattice edges, sorted by end position and then by descending length.

        Every end position has a single-character edge. An edge is stored as its piece index, or as
        the bitwise complement of the code point for an out-of-vocabulary character.
        """
        (symbols, lengths), (patterns, sizes) = code_points(words), self._patterns
        unknown_score = self._model.unknown_score
        unknown = np.setdiff1d(symbols, patterns[np.repeat(sizes == 1, sizes)])
        self._edges |= {
            ~code: (chr(code), 1, unknown_score) for code in unknown.tolist()
        }
        edge_ids = np.append(
            np.arange(len(sizes), dtype=np.int32), ~unknown.astype(np.int32)
        )
        patterns = np.append(patterns, unknown)
        sizes = np.pad(sizes, (0, len(unknown)), constant_values=1)

        word_idx = ragged.row_indices(lengths)
        overlap = sizes.max() - 1
        edge_blocks, edge_counts = [edge_ids[:0]], np.zeros(len(words), np.int64)
        for block_start in range(0, len(symbols), _INDEX_CHARS):
            search_start = max(block_start - overlap, 0)
            starts, pattern_idx = find_all(
                symbols[search_start : block_start + _INDEX_CHARS], patterns, sizes
            )
            starts, ends = (
                search_start + starts,
                search_start + starts + sizes[pattern_idx],
            )
            valid = np.flatnonzero(
                (ends > block_start) & (word_idx[starts] == word_idx[ends - 1])
            )
            order = valid[np.argsort(ends[valid] << 32 | starts[valid])]
            edge_blocks.append(edge_ids[pattern_idx[order]])
            edge_counts += np.bincount(word_idx[starts[order]], minlength=len(words))
        edges = memoryview(np.concatenate(edge_blocks))
        return [
            edges[start:end]
            for start, end in pairwise(ragged.offsets(edge_counts).tolist())
        ]

    def _relax(
        self, lattice: memoryview, initial_score: float = 0.0
    ) -> tuple[list[int], float]:
        """Return the piece ids on a word's best path and the path's final score."""
        model = self._model
        edges = map(self._edges.get, lattice)
        last_pieces = [""]
        score = initial_score
        for _, piece, score in iter_best_prefix_paths(
            edges, model.may_follow, initial_score
        ):
            last_pieces.append(piece)
        ids, node = [], len(last_pieces) - 1
        while piece := last_pieces[node]:
            node -= len(piece)
            if piece in model.ids:
                ids.append(model.ids[piece])
            else:
                ids += reversed(model.fallback_ids(last_pieces[node], piece))
        return ids[::-1], score


def with_piece_ids(
    docs: DataFrame, model_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``piece_ids`` by encoding the full text with a unigram or BPE model, without a shuffle.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false if the model
    normalizes the text or cannot represent a character, or if the text contains the model's
    whitespace marker. Null text is treated as empty and has no ids. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten. The model file is
    read only on the driver.
    """
    content = read_piece_model(model_file)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = _get_cached_codec(content).encode(texts)
        return [
            ids,
            pc.equal(_get_cached_codec(content).decode(ids), texts.fill_null("")),
        ]

    return annotate(
        docs,
        sanitize_utf8(text_col),
        encode,
        "piece_ids array<int>, round_trip boolean",
    )


def with_decoded_text(
    df: DataFrame, model_file: str | Path, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or overwrite ``decoded_text`` by decoding each list of ids, without a shuffle.

    A null list is treated as empty. BOS and EOS tokens produce no text, null or out-of-range ids
    decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    content = read_piece_model(model_file)
    id_lists = column(ids_col).cast("array<int>")
    return annotate(
        df,
        id_lists,
        lambda ids: [_get_cached_codec(content).decode(ids)],
        "decoded_text string",
    )


@lru_cache(1)
def _get_cached_codec(content: bytes) -> PieceCodec:
    """Return the codec, cached per worker so that later tasks reuse its word cache."""
    return PieceCodec(PieceModel(content))


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))
