"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labelled training data for the two classifiers. Results are materialized between stages, so losing
an executor only requires rerunning its in-flight tasks.

Every stage processes texts without truncation and returns empty output for empty input. All but the
last preserve the input columns, regardless of their names. Nulls outside ``text`` never cause a row
to be dropped, except that non-null ids take precedence over null ids among near-duplicates.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyport.llm import tables
from tallyport.llm.jaccard_join import JaccardJoin
from tallyport.llm.language import fit_language_model, filter_by_language
from tallyport.llm.packing import assemble_sequences
from tallyport.llm.queries import packing_layout
from tallyport.llm.secret_scan import (
    SecretScanner,
    common_identifier_words,
    redact_secrets,
)
from tallyport.llm.toxicity import drop_toxic, fit_toxicity_model
from tallyport.runtime import build_session, frees_scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the labelled languages.

    Null and empty texts are dropped. A score of exactly 0.5 passes, and duplicate rows are either
    all kept or all dropped.
    """
    return filter_by_language(docs, fit_language_model(tables.documents(spark, sf_dir)))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5.

    Null and empty texts are scored as neutral text. Duplicate rows are either all kept or all
    dropped.
    """
    model = fit_toxicity_model(
        tables.documents(spark, sf_dir), tables.labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


@frees_scratch
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near-duplicates.

    The Jaccard similarity threshold is 0.75, inclusive. Null and empty texts never match other
    documents and are kept. Identical rows are deduplicated.
    """
    return JaccardJoin(docs).representatives()


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows, including duplicates.

    Overlapping secrets share one placeholder. Null and empty texts are unchanged.
    """
    return redact_secrets(
        docs, SecretScanner(common_identifier_words(docs)), length_col="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and assign each chunk a position in a 4096-token sequence.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are all
    packed, and chunks of equal length are ordered deterministically based on their values.
    """
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks = run(build_session("corpus-pipeline"), args.data_folder)
    assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
