"""Count SentencePiece tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position and then
longest first. The Viterbi recurrence tracks the best score and piece count of each prefix, so it
needs no backpointers or token ids. See ``piece_model`` for the tie-breaking and BPE rules.
"""

from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.llm import ragged
from tallyport.llm.path_scores import iter_best_prefix_paths, solve_words_in_order
from tallyport.llm.piece_model import PieceModel, read_piece_model
from tallyport.llm.words import WordCache, code_points
from tallyport.llm.workers import annotate, sanitize_utf8


class TokenCounter:
    """Counts tokens using a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        self._add_pieces(model.scores)
        self._word_counts = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words = self._model.split(texts)
        if self._model.is_bpe:
            counts = self._word_counts(words.distinct).to_numpy()[words.codes]
        else:
            counts = solve_words_in_order(
                words, self._matchable(words.distinct), self._viterbi
            )
        return ragged.row_sums(np.asarray(counts, np.int32), words.counts)

    def _add_pieces(self, scores: dict[str, float]) -> None:
        for piece, score in scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def _matchable(self, words: pa.Array) -> np.ndarray:
        """Add unseen characters to the automaton so every prefix has a path; return the words."""
        characters = map(chr, np.unique(code_points(words)[0]))
        if unseen := [
            character for character in characters if character not in self._automaton
        ]:
            self._add_pieces(dict.fromkeys(unseen, self._model.unknown_score))
        return words.to_numpy(False)

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._viterbi(word)[0] for word in self._matchable(words)], pa.int32()
        )

    def _viterbi(self, word: str, start_score: float = 0.0) -> tuple[int, float]:
        """Return the token count and final score of the word's best path."""
        model = self._model
        vocabulary = self._model.ids
        counts = [0]
        score = start_score
        matches = map(itemgetter(1), self._automaton.iter(word))
        for prev, piece, score in iter_best_prefix_paths(
            matches, model.may_follow, start_score
        ):
            num_tokens = (
                1 if piece in vocabulary else len(model.fallback_ids(prev, piece))
            )
            counts.append(counts[-len(piece)] + num_tokens)
        return counts[-1], score


def with_token_counts(
    docs: DataFrame, model_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the full text's unigram or BPE token count, without a shuffle.

    Null and empty texts have 0 tokens, and BOS/EOS tokens are not counted. All rows are preserved,
    including duplicates, and an existing ``n_tokens`` column is replaced. The model file is read
    only on the driver.
    """
    content = read_piece_model(model_file)
    return annotate(
        docs,
        sanitize_utf8(text_col),
        lambda texts: [_get_cached_counter(content).count(texts)],
        "n_tokens long",
    )


@lru_cache(1)
def _get_cached_counter(content: bytes) -> TokenCounter:
    """Return a per-worker counter so that later tasks can reuse its word cache."""
    return TokenCounter(PieceModel(content))
