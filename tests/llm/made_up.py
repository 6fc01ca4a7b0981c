"""Synthetic test text: two artificial languages, toxic words and edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "ka": ["ka", "ri", "tu", "mo", "shi", "na", "ko", "ze"],
    "öl": ["öl", "brä", "schw", "ung", "ich", "erz", "pfa", "ült"],
}
INSULTS = ["nincompoop", "blockhead", "dunderhead", "numbskull"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12345 !!!",
    "x",
    "  two  spaces\tand a tab\n\nand blank lines ",
    "日本語のテキスト, émojis 😀 and cuneiform 𒀀𒀀",
    "a\0b no\N{NO-BREAK SPACE}break e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ΟΔΟΣ",
    "<s> </s> <unk> <0x41> <|endoftext|> it's",
    "the same text",
    "the same text",
    "a" * 20_000,
    "one long text that says the same again and again " * 50_000,
]


def generate_words(count: int, language: str, draw: random.Random) -> list[str]:
    return [
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(count)
    ]


def prose(count: int, language: str, draw: random.Random) -> str:
    return " ".join(generate_words(count, language, draw))


def insulting(
    count: int, language: str, draw: random.Random, insults: list[str] = INSULTS
) -> str:
    words = generate_words(count, language, draw) + draw.choices(
        insults, k=max(3, count // 20)
    )
    return " ".join(draw.sample(words, len(words)))


def documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ``doc_id`` values from 0."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.coalesce(num_partitions)


def in_order(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending ``doc_id`` order."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
