"""Test per-word tokenization against whole-text tokenization on synthetic texts."""

import base64
import random

import pyarrow as pa
import pytest

from tallyport.llm import tables, token_ids
from tallyport.llm.token_ids import TextEncoder, WordEncoder

EDGE_CASE_FRAGMENTS = [
    *[
        "ab",
        "Z",
        "7",
        "²",
        "_",
        "'",
        "'s",
        "'ll",
        "!?",
        "<|endoftext|>",
        "<|",
        "İ",
        "ΟΣ",
        "日本",
        "。",
    ],
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}",
        "\N{NO-BREAK SPACE}",
        "😀",
        "e" * 90,
    ],
]


@pytest.fixture(scope="module")
def definition() -> str:
    return tables.tokenizer_file(tables.WORD_TOKENIZER).read_text(encoding="utf-8")


def test_chunking_long_words_preserves_token_ids(definition, monkeypatch):
    rng = random.Random(11)
    texts = pa.array(
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=2_000)) for _ in range(20)]
    )
    monkeypatch.setattr(token_ids, "_STRETCH_CHARS", 64)
    actual, expected = (
        cls(definition).encode(texts) for cls in (WordEncoder, TextEncoder)
    )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


def test_base64_blob_is_split_into_small_chunks(definition):
    blob = base64.b64encode(random.Random(12).randbytes(1 << 20)).decode()
    chunks = list(WordEncoder(definition)._stretches(blob))
    assert "".join(chunks) == blob and max(map(len, chunks)) < 20_000
