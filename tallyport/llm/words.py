"""Dictionary encoding of texts by word, so that each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyport.llm import ragged


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` indexes into ``distinct``, and ``counts`` holds the number of words per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, counts: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words given in text order."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def concatenate(self, per_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list and return the flattened values and their count per text."""
        values, lengths = ragged.from_lists(per_word.take(self.codes))
        return values, ragged.row_sums(lengths, self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (0x09 to 0x0D and space); null texts yield no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    counts = parts.value_lengths().to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        counts = ragged.row_sums(is_word, counts)
    return Words.encode(words, counts)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of ``words`` and their count per word."""
    text = ragged.from_binary(words)[0].tobytes().decode()
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one symbol to each sequence."""
    # 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
    mixed = (hashes ^ symbols) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class WordCache:
    """Cache of ``compute`` results per word, limited to roughly ``max_bytes``.

    When full, it evicts the newer half of its entries, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of the distinct ``words``, computing any cache misses."""
        words = words.cast(pa.string())
        # It is faster to build the hash table on the small input and probe with the larger cache.
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._results = pa.concat_arrays([self._results, self._compute(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            new_size = len(self._words) // 2
            self._words, self._results = (
                self._words[:new_size],
                self._results[:new_size],
            )
        return results
