"""Viterbi scoring that reproduces SentencePiece's floating-point rounding.

SentencePiece accumulates scores in single precision from the start of a text and resets the sum to
zero when it grows large. Late in a text, paths with close scores can therefore tie or change rank,
so a word's segmentation can depend on its *initial score*: the score of the preceding text.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from tallyport.llm import ragged
from tallyport.llm.words import Words

NO_PATH = float("-inf")

# SentencePiece resets the cumulative score to zero once its magnitude exceeds this value.
_SCORE_RESET_THRESHOLD = 100_000.0


def iter_best_prefix_paths(
    edges: Iterable[tuple[str, int, float]],
    may_follow: Callable[[str, str], bool],
    initial_score: float,
) -> Iterator[tuple[str, str, float]]:
    """Yield the last two pieces and the score of the best path for each prefix of a word.

    Edges are (piece, length, score) tuples, sorted by end position and then by descending length.
    The last edge at each end position has length 1. The first piece's predecessor is empty.
    """
    scores = array("f", [initial_score])
    last_pieces = [""]
    resets = {}
    float32_buf = array("f", [0.0])
    best_score = NO_PATH
    prev_piece = ""
    best_piece = ""
    end = 1
    rebased_to = 0
    for piece, length, score in edges:
        start = end - length
        if resets:
            # Apply score resets up to this edge's start so that earlier candidates are comparable.
            for node in range(rebased_to + 1, start + 1):
                float32_buf[0] = best_score - resets.get(node, 0.0)
                best_score = float32_buf[0]
            rebased_to = start
        float32_buf[0] = scores[start] + score
        if float32_buf[0] > best_score and may_follow(last_pieces[start], piece):
            best_score = float32_buf[0]
            prev_piece = last_pieces[start]
            best_piece = piece
        if length == 1:
            if _SCORE_RESET_THRESHOLD < abs(best_score) < math.inf:
                resets[end], best_score = best_score, 0.0
            yield prev_piece, best_piece, best_score
            scores.append(best_score)
            last_pieces.append(best_piece)
            best_score, end, rebased_to = NO_PATH, end + 1, end


def solve_words_in_order[Word, Result](
    words: Words,
    distinct: Sequence[Word],
    solve: Callable[[Word, float], tuple[Result, float]],
) -> list[Result]:
    """Apply ``solve`` to every word in order, carrying the cumulative score through each text.

    ``solve`` takes an entry of ``distinct`` and an initial score, and returns the word's result and
    the initial score for the next word.
    """
    results = []
    for codes in np.split(words.codes, ragged.offsets(words.counts)[1:-1]):
        cumulative_score = 0.0
        for code in codes.tolist():
            result, cumulative_score = solve(distinct[code], cumulative_score)
            results.append(result)
    return results
