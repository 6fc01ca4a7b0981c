"""SentencePiece models expressed as rules over a lattice whose edges are the matched pieces.

A unigram model selects the path with the highest total score. Ties go to the path with the longer
last piece; see ``path_scores`` for the rounding behaviour.

A BPE model merges adjacent pieces, highest score first and leftmost on a tie. The result is a path
through the same lattice: the only one where running BPE on the concatenation of any two adjacent
pieces yields those same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). One dynamic program therefore handles both model types by checking ``may_follow`` per edge.

A unigram model gives user-defined pieces a positive score. A BPE model extracts them first, using
leftmost-longest matching, and merges only the text between them.
"""

import re
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyport.llm import ragged
from tallyport.llm.path_scores import NO_PATH
from tallyport.llm.words import Words

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Score that SentencePiece adds for each byte of a user-defined piece after the first.
_USER_BONUS = 0.1
_Piece = ModelProto.SentencePiece


class PieceModel:
    """Vocabulary and rules of a serialized model. Pieces use spaces instead of ``SPACE_MARK``."""

    def __init__(self, content: bytes):
        proto = ModelProto.FromString(content)
        trainer_spec = proto.trainer_spec
        normalizer_spec = proto.normalizer_spec
        if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("Only unigram and BPE models have a lattice.")
        self.is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        has_unused_bpe_pieces = self.is_bpe and any(
            piece.type == _Piece.UNUSED for piece in proto.pieces
        )
        if trainer_spec.treat_whitespace_as_suffix or has_unused_bpe_pieces:
            raise ValueError(
                "Suffix spaces, and unused pieces in a BPE model, are not supported."
            )

        pieces = list(enumerate(proto.pieces))
        self.surfaces = pa.array(
            [_surface_bytes(piece, trainer_spec.unk_surface) for _, piece in pieces]
        )
        self.ids = {
            _piece_text(piece): id_
            for id_, piece in pieces
            if piece.type == _Piece.NORMAL
        }
        self.unknown_id = next(
            id_ for id_, piece in pieces if piece.type == _Piece.UNKNOWN
        )
        self._byte_ids = {
            _parse_byte_piece(piece): id_
            for id_, piece in pieces
            if piece.type == _Piece.BYTE
        }

        raw_scores = {text: proto.pieces[id_].score for text, id_ in self.ids.items()}
        # BPE scores are merge priorities rather than path weights, since only one path is valid.
        self._merge_scores = raw_scores if self.is_bpe else None
        self.scores = dict.fromkeys(raw_scores, 0.0) if self.is_bpe else raw_scores
        penalized_score = float(np.float32(min(raw_scores.values()) - _UNKNOWN_PENALTY))
        self.unknown_score = 0.0 if self.is_bpe else penalized_score
        user_piece_ids = {
            _piece_text(piece): id_
            for id_, piece in pieces
            if piece.type == _Piece.USER_DEFINED
        }
        self._user_pieces, self.ids = (
            frozenset(user_piece_ids),
            self.ids | user_piece_ids,
        )
        self.scores |= {
            text: _user_defined_score(proto.pieces[id_])
            for text, id_ in user_piece_ids.items()
        }
        self.may_follow = lru_cache(1 << 18)(self._may_follow)

        needs_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=content) if needs_normalizer else None
        )
        self._adds_space = normalizer_spec.add_dummy_prefix
        space_prefixed_ids = [
            id_ for text, id_ in self.ids.items() if text.startswith(" ")
        ]
        strips_leading_space = (
            self._adds_space or normalizer_spec.remove_extra_whitespaces
        )
        self.opens_with_added_space = (
            np.isin(np.arange(len(pieces)), space_prefixed_ids) & strips_leading_space
        )
        self.ignored_at_start = (
            self.ids.get(" ") if normalizer_spec.remove_extra_whitespaces else None
        )

    def split(self, texts: pa.Array) -> Words:
        """Normalize texts and split them at boundaries no piece can span, treating null as empty.

        Every path passes through these boundaries, so each segment has an independent lattice.
        """
        data, lengths = ragged.from_binary(self._normalize(texts.fill_null("")))
        text_offsets = ragged.offsets(lengths)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        if self.is_bpe and self._user_pieces:
            self._set_user_pieces_apart(data, text_offsets, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        segments = ragged.to_binary(data, np.diff(boundaries)).view(pa.string())
        return Words.encode(
            segments, np.diff(np.searchsorted(boundaries, text_offsets))
        )

    def fallback_ids(self, previous: str, character: str) -> list[int]:
        """Return ids for an out-of-vocabulary character: byte ids, or one unknown id per run."""
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in character.encode()]
        return [] if previous and previous not in self.ids else [self.unknown_id]

    def _may_follow(self, previous: str, piece: str) -> bool:
        """Return whether ``piece`` may follow ``previous``, which is empty at a path's start."""
        if not self.is_bpe or piece in self._user_pieces:
            return True
        return self._merge(previous + piece) == (
            [previous, piece] if previous else [piece]
        )

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        get_score = self._merge_scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, NO_PATH)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == NO_PATH:
                break
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts

    def _set_user_pieces_apart(
        self, data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        for text_span in pairwise(text_offsets.tolist()):
            for match in self._user_pattern.finditer(data, *text_span):
                start, end = match.span()
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True

    @cached_property
    def _user_pattern(self) -> re.Pattern:
        longest_first = sorted(
            map(str.encode, self._user_pieces), key=len, reverse=True
        )
        return re.compile(b"|".join(map(re.escape, longest_first)))

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Lookup table marking byte pairs that span a character boundary and occur in no piece."""
        second_byte = np.arange(1 << 16) & 0xFF
        table = second_byte & 0xC0 != 0x80
        if not self._byte_ids:
            # A run of unknown characters is one token, so split only before a known character.
            table &= np.isin(
                second_byte, [code for code in range(0x80) if chr(code) in self.ids]
            )
        data, lengths = ragged.from_binary(pa.array(list(self.ids)))
        table[_byte_pairs(data)[np.diff(ragged.row_indices(lengths)) == 0]] = False
        return table

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")


def read_piece_model(path: str | Path) -> bytes:
    """Return a model file's bytes, validating them up front so that jobs don't fail later."""
    content = Path(path).read_bytes()
    PieceModel(content)
    return content


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _piece_text(piece: _Piece) -> str:
    return piece.piece.replace(SPACE_MARK, " ")


def _user_defined_score(piece: _Piece) -> float:
    return float(np.float32(_USER_BONUS * (len(piece.piece.encode()) - 1)))


def _parse_byte_piece(piece: _Piece) -> int:
    return int(piece.piece.strip("<>"), 16)


def _surface_bytes(piece: _Piece, unknown_surface: str) -> bytes:
    match piece.type:
        case _Piece.BYTE:
            return bytes([_parse_byte_piece(piece)])
        case _Piece.CONTROL:
            return b""
        case _Piece.UNKNOWN:
            return unknown_surface.encode()
    return _piece_text(piece).encode()
