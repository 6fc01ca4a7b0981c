"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from tallyport.llm import ragged
from tallyport.llm.words import WordCache, split_words
from tallyport.llm.workers import annotate, bounded_slices, sanitize_utf8

# Ids are stored as binary in this dtype; Spark slices and copies binary far faster than arrays.
ID_TYPE = np.dtype("<u4")

# The tokenizer uses over 200 bytes of memory per character, so long words are encoded in chunks.
_STRETCH_CHARS = 1 << 14
_CONTEXT_CHARS = 64
_LIKELY_CUT = re.compile(r"\d|(?<=\w)\W")


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        ids = [self._ids(text) for text in texts.fill_null("").to_pylist()]
        return ragged.from_lists(pa.array(ids, pa.list_(pa.int32())))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Requires a tokenizer that drops whitespace."""

    def __init__(self, definition: str):
        super().__init__(definition)
        if self._ids(" a \n\tb c ") != self._ids("a") + self._ids("b") + self._ids("c"):
            raise ValueError(
                "This tokenizer encodes white space, so it needs whole texts."
            )
        # Words never contain a newline, so it is a safe delimiter for batching them in one call.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._word_end = self._tokenizer.token_to_id("\n")
        self._word_ids = WordCache(self._encode_words, max_bytes=48 << 20)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return words.concatenate(self._word_ids(words.distinct))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        id_buffer = array("i")
        for batch in bounded_slices(words, 4096):
            for chunk in self._stretches("\n".join(batch.to_numpy(False)) + "\n"):
                id_buffer.fromlist(self._ids(chunk))
        ids = np.array(id_buffer, np.int32)
        is_end = ids == self._word_end
        return ragged.to_lists(
            ids[~is_end], np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        )

    def _stretches(self, text: str) -> Iterator[str]:
        """Split the text into chunks whose concatenated token ids match those of the full text."""
        start = end = 0
        while candidate := _LIKELY_CUT.search(text, end + _STRETCH_CHARS):
            end = candidate.start()
            if self._splits(
                text[end - _CONTEXT_CHARS : end], text[end : end + _CONTEXT_CHARS]
            ):
                yield text[start:end]
                start = end
        yield text[start:]

    def _splits(self, left: str, right: str) -> bool:
        """Return whether there is a pre-tokenization boundary between ``left`` and ``right``."""
        combined = self._tokenizer.encode(left + right, add_special_tokens=False)
        left_ids = self._ids(left)
        boundary_word_ids = set(
            combined.word_ids[len(left_ids) - 1 : len(left_ids) + 1]
        )
        return len(boundary_word_ids) == 2 and combined.ids == left_ids + self._ids(
            right
        )


def with_token_ids(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_col: str = "text",
    *,
    by_word: bool = False,
) -> DataFrame:
    """Add or replace ``token_ids``: little-endian 32-bit ids, with no special tokens added.

    Null texts are treated as empty. ``by_word`` produces the same ids several times faster, but
    requires a tokenizer that drops whitespace. The tokenizer file is read only on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, counts = _get_cached_encoder(definition, by_word).encode(texts)
        return [ragged.to_binary(ids.astype(ID_TYPE), counts * ID_TYPE.itemsize)]

    return annotate(docs, sanitize_utf8(text_col), encode, "token_ids binary")


@lru_cache(1)
def _get_cached_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return a per-worker encoder so that later tasks can reuse its word cache."""
    return (WordEncoder if by_word else TextEncoder)(definition)
