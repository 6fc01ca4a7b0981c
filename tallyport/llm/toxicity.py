"""Score toxicity with averaged subword embeddings and a linear softmax (Joulin et al., EACL 2017).

A word vector is the sum of the embeddings of its character n-grams and of the word itself, so an
unseen misspelling still shares most of its features. A text vector is the mean of its word vectors.
The embeddings and the softmax layer are trained jointly.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.llm import ragged
from tallyport.llm.training import (
    Adam,
    balanced_sample,
    hash_uniform,
    softmax,
    train_on_executor,
)
from tallyport.llm.words import code_points, extend_hashes, split_words
from tallyport.llm.workers import (
    SLICE_BYTES,
    annotate,
    bounded_slices,
    filter_by_annotation,
    sanitize_utf8,
)

NGRAM_SIZES = (3, 4, 5, 6)

_SCORE = "toxicity double"
_BUCKETS = 1 << 22
# Smooth every mean with neutral words so that one outlier word cannot dominate a short text.
_NEUTRAL_WORDS = 100
# Maximum number of characters hashed per chunk, regardless of text or word length.
_STRETCH_CHARS = 1 << 16
# Approximate number of elements per training block, sized to fit the CPU cache.
_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class SubwordBags:
    """Texts as two sparse matrices: text-to-word, weighted by ``share``, and word-to-subword."""

    text: np.ndarray
    text_word: np.ndarray
    share: np.ndarray
    word: np.ndarray
    word_subword: np.ndarray
    text_lengths: np.ndarray
    word_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "SubwordBags":
        """Build the matrices from ``texts``, indexing subwords by hash bucket."""
        words = split_words(texts)
        occurrences = ragged.row_indices(words.counts) << 32 | words.codes
        pairs, term_counts = np.unique(occurrences, return_counts=True)
        text = (pairs >> 32).astype(np.int32)
        text_word = pairs.astype(np.int32)
        lengths = words.counts + _NEUTRAL_WORDS
        term_freqs = (term_counts / lengths[text]).astype(np.float32)
        word, subword = map(np.concatenate, zip(*_iter_subword_buckets(words.distinct)))
        return cls(
            text, text_word, term_freqs, word, subword, lengths, len(words.distinct)
        )

    def renumbered(self, bucket_to_index: np.ndarray) -> "SubwordBags":
        """Return a copy with buckets remapped by ``bucket_to_index``, dropping any mapped to -1."""
        subword = bucket_to_index[self.word_subword]
        word = self.word[subword >= 0]
        subword = subword[subword >= 0]
        has_subword = np.isin(self.text_word, word, kind="table")
        occurrences = (
            self.text[has_subword],
            self.text_word[has_subword],
            self.share[has_subword],
        )
        return SubwordBags(
            *occurrences, word, subword, self.text_lengths, self.word_count
        )

    def average(self, per_subword: np.ndarray) -> np.ndarray:
        """Sum the subword values of each word, then average over the words of each text."""
        per_word = _scatter_add(
            per_subword, self.word_subword, self.word, self.word_count
        )
        return np.bincount(
            self.text, self.share * per_word[self.text_word], len(self.text_lengths)
        )

    def spread(self, per_text: np.ndarray, num_subwords: int) -> np.ndarray:
        """Apply the transpose of ``average``, propagating per-text values back to subwords."""
        per_word = np.bincount(
            self.text_word, self.share * per_text[self.text], self.word_count
        )
        return _scatter_add(per_word, self.word, self.word_subword, num_subwords)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with one ``embeddings`` row per hash bucket seen in training."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic (label 1)."""
        words = split_words(texts)
        per_word = np.zeros(len(words.distinct))
        for word_idx, bucket in _iter_subword_buckets(words.distinct):
            np.add.at(per_word, word_idx, self._bucket_margins[bucket].astype(float))
        sums = np.bincount(
            ragged.row_indices(words.counts), per_word[words.codes], len(texts)
        )
        return softmax(
            np.outer(sums / (words.counts + _NEUTRAL_WORDS), [0, 1]) + self.bias
        )[:, 1]

    @cached_property
    def _bucket_margins(self) -> np.ndarray:
        """Per-bucket logit margins for label 1; the linear layer commutes with mean pooling."""
        margins = np.zeros(_BUCKETS, np.float32)
        margins[self.buckets] = self.embeddings @ self.output @ [-1, 1]
        return margins

    def folded(self) -> "ToxicityModel":
        """Fold the linear layer into the embeddings to shrink the model without changing scores."""
        margins = self._bucket_margins[self.buckets, None]
        return ToxicityModel(
            self.buckets.astype(np.int32), margins, np.array([[0, 1]]), self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of full texts, capped at ``max_rows`` documents and ``max_bytes`` in total.

    Toxic (1) and clean (0) documents each get half of both limits; the model still reflects the
    class priors of all ``labels``. Other labels, null ids and null texts are ignored, and duplicate
    rows count once. With no toxic examples, every text gets the same low score.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("label").isin(0, 1) & F.col("id").isNotNull()
    )
    corpus = docs.select(
        column(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    toxic_share = valid_labels.agg(F.avg("label")).first()[0] or 0.0

    def train(texts: pa.Array, targets: np.ndarray) -> ToxicityModel:
        return train_toxicity_model(texts, targets, toxic_share, seed=seed).folded()

    return train_on_executor(
        labelled_sample(corpus, valid_labels, max_rows, max_bytes, seed), train
    )


def labelled_sample(
    corpus: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Sample distinct ``text`` and 0/1 ``label`` rows, joined on ``id``, within both limits."""
    # Sample the ids first: there are at most ``max_rows``, so they are safe to broadcast.
    sample = F.broadcast(balanced_sample(labels, max_rows, seed))
    size = F.octet_length("text")
    quota = max_bytes // 2
    examples = (
        corpus.join(sample, "id")
        .filter(size <= quota)
        .select("text", "label")
        .distinct()
    )
    running_size = F.sum(size).over(
        Window.partitionBy("label").orderBy(hash_uniform(seed, "text"))
    )
    return (
        examples.withColumn("used", running_size)
        .filter(F.col("used") <= quota)
        .drop("used")
    )


def train_toxicity_model(
    texts: pa.Array,
    targets: np.ndarray,
    toxic_share: float,
    dimensions: int = 16,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Minimize cross-entropy, with the toxic examples weighted to make up ``toxic_share``.

    Every subword in ``texts`` gets an embedding. Toxic and clean texts differ in only a few words,
    so the model could overfit on rare n-grams. To prevent this, each embedding's learning rate is
    scaled by the evidence for its subword.
    """
    if len(np.unique(targets)) < 2:
        bias = np.log([0.01, 0.99] if targets.any() else [0.99, 0.01])
        return ToxicityModel(np.zeros(0, int), np.zeros((0, 0)), np.zeros((0, 2)), bias)

    slices = list(bounded_slices(texts, SLICE_BYTES // 2))
    split_indices = np.cumsum([len(part) for part in slices])[:-1]
    buckets, lr_scales = _learning_rate_scales(slices, np.split(targets, split_indices))
    bucket_to_index = np.full(_BUCKETS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    bags = SubwordBags.of(texts).renumbered(bucket_to_index)

    priors = np.array([1 - toxic_share, toxic_share])
    weights = (priors / np.bincount(targets))[targets, None]
    one_hot = np.eye(2)[targets]
    embeddings, bias = np.zeros((len(buckets), dimensions), np.float32), np.log(priors)
    output = np.random.default_rng(seed).normal(0, 0.5, (dimensions, 2))
    blocks = _block_slices(len(buckets), -(-_BLOCK_SIZE // dimensions))
    optimizer = Adam([output, bias])
    block_optimizers = [Adam([embeddings[block]]) for block in blocks]
    for step in range(steps):
        # Binary classification only needs the logit difference and one column of errors.
        margin_weights = (output @ [-1, 1]).astype(np.float32)
        lr = 0.25 * (1 - step / steps)
        margins = bags.average(lr_scales * (embeddings @ margin_weights))
        errors = (softmax(np.outer(margins, [0, 1]) + bias) - one_hot) * weights
        grad = bags.spread(errors[:, 1], len(buckets)).astype(np.float32)
        optimizer.step(
            [np.outer((lr_scales * grad) @ embeddings, [-1, 1]), errors.sum(axis=0)], lr
        )
        for block, block_optimizer in zip(blocks, block_optimizers):
            block_optimizer.step([np.outer(grad[block], margin_weights)], lr)
    embeddings *= lr_scales[:, None]
    return ToxicityModel(buckets, embeddings, output, bias)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the full text is toxic, without a shuffle.

    Null and empty texts get the score of a text with only neutral words. All rows are preserved,
    including duplicates, and an existing ``toxicity`` column is replaced.
    """
    return annotate(
        docs, sanitize_utf8(text_col), lambda texts: [model.score(texts)], _SCORE
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_toxicity`` scores below ``threshold``, with columns unchanged."""
    return filter_by_annotation(
        docs,
        sanitize_utf8(text_col),
        lambda texts: [model.score(texts)],
        _SCORE,
        lambda scores: scores["toxicity"] < threshold,
    )


def _block_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Accumulate ``values[sources]`` at the ``targets`` indices of an array of length ``size``."""
    sums = np.zeros(size)
    values = values.astype(float)
    for block in _block_slices(len(sources), _BLOCK_SIZE):
        np.add.at(sums, targets[block], values.take(sources[block]))
    return sums


def _iter_subword_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word indices, hash buckets) for all character n-grams and whole words."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), string.punctuation).cast(
        pa.string()
    )
    symbols, lengths = code_points(
        pc.binary_join_element_wise("<", normalized, ">", "")
    )
    char_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    symbols = np.pad(symbols, (0, max(NGRAM_SIZES)))
    ends = np.cumsum(lengths)

    word_hashes = np.zeros(len(words), np.uint64)
    for start in range(0, len(char_to_word), _STRETCH_CHARS):
        word_idx = char_to_word[start : start + _STRETCH_CHARS]
        remaining = (ends[word_idx] - np.arange(start, start + len(word_idx))).astype(
            np.uint64
        )
        char_hashes = extend_hashes(
            remaining << np.uint64(32), symbols[start:][: len(word_idx)]
        )
        np.add.at(word_hashes, word_idx, char_hashes)
        ngram_hashes = np.zeros(len(word_idx), np.uint64)
        for size in range(1, max(NGRAM_SIZES) + 1):
            ngram_hashes = extend_hashes(
                ngram_hashes, symbols[start + size - 1 :][: len(word_idx)]
            )
            if size in NGRAM_SIZES:
                in_bounds = remaining >= size
                yield word_idx[in_bounds], _bucket(ngram_hashes)[in_bounds]
    yield np.arange(len(words), dtype=np.int32), _bucket(word_hashes)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) & (_BUCKETS - 1)


def _learning_rate_scales(
    slices: list[pa.Array], targets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and a chi-square-based learning rate scale in (0, 1] for each."""
    counts = np.zeros((2, _BUCKETS), np.float32)
    for texts, labels in zip(slices, targets):
        bags = SubwordBags.of(texts)
        # Cap each text's weight at 200 words so that a few long texts do not dominate the counts.
        weights = np.minimum(bags.text_lengths, 200)
        for label in np.unique(labels):
            counts[label] += bags.spread(weights * (labels == label), _BUCKETS)
    buckets = np.flatnonzero(counts.any(axis=0))
    toxic = counts[1, buckets]
    total = counts[:, buckets].sum(axis=0)
    residual = toxic - total * (toxic.sum() / max(counts.sum(), 1))
    chi_square = (residual**2 + 0.01) / (total + 5)
    # Toxic words dilute all others, so measure underrepresentation relative to the subword's count.
    chi_square = np.where(residual > 0, chi_square, chi_square / (total + 5))
    return buckets, chi_square / chi_square.max(initial=0)
