"""Read the corpus tables in a data directory and locate their tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyport.sources.datasets import get_table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "conversations"))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)
