"""Corpus queries that run the LLM operators on a data directory with production parameters."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.llm import tables
from tallyport.llm.chat_windows import parse_windows, format_windows_by_length
from tallyport.llm.exact_search import exact_top_k
from tallyport.llm.graph_search import build_graph_index, search_graph_index
from tallyport.llm.jaccard_join import JaccardJoin
from tallyport.llm.language import fit_language_model, with_language
from tallyport.llm.packing import chunk_documents, pack_chunks
from tallyport.llm.piece_codec import with_piece_ids
from tallyport.llm.token_counts import with_token_counts
from tallyport.llm.token_ids import with_token_ids
from tallyport.llm.toxicity import fit_toxicity_model, with_toxicity
from tallyport.llm.vector_tiles import is_finite
from tallyport.runtime import frees_scratch, materialize

END_OF_DOCUMENT_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = tables.documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of them from training."""
    docs = tables.documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(docs, tables.labels(spark, data_dir).filter(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


@frees_scratch
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(tables.documents(spark, data_dir)).classes()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    model_file = tables.tokenizer_file(tables.PIECE_MODEL)
    counted = with_token_counts(tables.documents(spark, data_dir), model_file)
    return counted.select("doc_id", "n_tokens")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_file = tables.tokenizer_file(tables.PIECE_MODEL)
    encoded = with_piece_ids(tables.documents(spark, data_dir), model_file)
    count = F.size("piece_ids").cast("long")
    return encoded.select("doc_id", count.alias("n_pieces"), "piece_ids", "round_trip")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position after packing into 4096-token sequences."""
    return packing_layout(tables.documents(spark, data_dir))


def packing_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per chunk with its position, token id checksum and, optionally, token ids."""
    tokenized = with_token_ids(
        docs, tables.tokenizer_file(tables.WORD_TOKENIZER), by_word=True
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *["token_ids"] * with_ids,
    ]
    return pack_chunks(chunk_documents(tokenized, END_OF_DOCUMENT_ID).select(columns))


@frees_scratch
def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` into windows, parse them back, and summarize each conversation.

    Partial digests cannot be merged, so unlike the formatting step, this check collects the full
    text of a conversation into one row.
    """
    newline = F.lit("\n")
    lines = F.transform(
        "new_turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    window = F.struct("first_turn", F.array_join(lines, "").alias("lines"), "loss_text")
    aggs = [
        F.sum(F.size("new_turns")).alias("n_turns"),
        F.sort_array(F.collect_list(window)).alias("windows"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ]
    parts = [
        parse_windows(part).groupBy("conv_id").agg(*aggs)
        for part in format_windows_by_length(turns)
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("windows.loss_text", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 non-self matches for every 50th vector, after quantizing to 1/256."""
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 256)
    )
    finite_vectors = tables.embeddings(spark, data_dir).filter(
        is_finite(F.col("embedding"))
    )
    vectors = finite_vectors.withColumn("embedding", quantized)
    return exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 for every 100th vector, excluding itself and zero vectors."""
    vectors = tables.embeddings(spark, data_dir).filter(
        F.exists("embedding", lambda x: x != 0)
    )
    index = materialize(build_graph_index(vectors))
    return search_graph_index(vectors.filter(F.col("vec_id") % 100 == 0), index, k=10)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
