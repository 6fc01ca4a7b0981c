"""Suffix array search for all occurrences of many short patterns in one text."""

import numpy as np

from tallyport.llm import ragged


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on the first ``depth`` symbols, using prefix doubling."""
    ranks = symbols.astype(np.int64) + 1
    prefix_len = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_len] |= ranks[prefix_len:]
        order = np.argsort(keys)
        prefix_len *= 2
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


def find_all(
    symbols: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of each match of the concatenated ``patterns``.

    Suffixes that start with a pattern form a contiguous range of the suffix array. The ranges of
    all patterns are narrowed together, with two binary searches per symbol.
    """
    depth = int(lengths.max(initial=1))
    suffixes = suffix_array(symbols, depth)
    padded = np.pad(symbols.astype(np.int64), (0, depth), constant_values=-1)
    starts = ragged.offsets(lengths)[:-1]
    low = np.zeros(len(lengths), np.int64)
    high = np.full(len(lengths), len(symbols))
    for offset in range(depth):
        active = np.flatnonzero((lengths > offset) & (low < high))
        target = patterns[starts[active] + offset].astype(np.int64)
        shifted = padded[offset:]
        low[active] = _bisect(shifted, suffixes, target, low[active], high[active])
        high[active] = _bisect(shifted, suffixes, target + 1, low[active], high[active])
    return suffixes[ragged.concat_ranges(low, high - low)], ragged.row_indices(
        high - low
    )


def _bisect(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    target: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first index in each range of ``suffixes`` whose symbol is at least ``target``."""
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[suffixes[mid]] < target[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
    return low
