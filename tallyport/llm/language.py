"""Language identification with a byte-level convolutional neural network.

Each text is split into fixed-size windows of UTF-8 bytes. The network embeds each byte, applies
convolution filters of several widths, max-pools each filter's activations, and computes class
probabilities with a softmax (Kim, EMNLP 2014, on bytes instead of words). Predictions are averaged
over a text's windows, so the score approximates the fraction of the text in the predicted language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.llm import ragged
from tallyport.llm.training import Adam, balanced_sample, softmax, train_on_executor
from tallyport.llm.workers import annotate, filter_by_annotation, sanitize_utf8

UNDETERMINED = "und"
WINDOW_BYTES = 64

_PREDICTION_SCHEMA = "lang_pred string, lang_score double"
_PADDING = 0xFF  # This byte never occurs in valid UTF-8.
_EMBEDDING_SIZE = 8
_BATCH_WINDOWS = 128


@dataclass(frozen=True)
class LanguageModel:
    """Network weights. ``banks`` holds one filter bank per width, with one filter per row."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    banks: tuple[np.ndarray, ...]
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability averaged over all windows."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        data, lengths = ragged.from_binary(texts)
        counts = -(-lengths // WINDOW_BYTES)
        text_idx = ragged.row_indices(counts)
        window_offsets = ragged.concat_ranges(0, counts) * WINDOW_BYTES
        sizes = np.minimum(lengths[text_idx] - window_offsets, WINDOW_BYTES)
        windows = _extract_windows(
            _sliding_windows(data),
            ragged.offsets(lengths)[text_idx] + window_offsets,
            sizes,
        )

        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            # A fixed batch shape keeps rounding consistent, so scores don't depend on other texts.
            padded_batch = np.resize(windows[batch], (_BATCH_WINDOWS, WINDOW_BYTES))
            _, probabilities = self._classify(self._convolve(padded_batch))
            weights = sizes[batch, None]
            np.add.at(
                weighted_sums, text_idx[batch], probabilities[: len(weights)] * weights
            )

        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        predictions = np.array(self.languages, object)[weighted_sums.argmax(axis=1)]
        scores = np.minimum(weighted_sums.max(axis=1) / np.maximum(lengths, 1), 1.0)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )

    def parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters."""
        return [self.embedding, *self.banks, self.thresholds, self.output, self.bias]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy on ``windows``, in ``parameters`` order."""
        activations = self._convolve(windows)
        features, errors = self._classify(activations)
        errors[np.arange(len(targets)), targets] -= 1
        errors /= len(targets)
        feature_grad = (errors @ self.output.T) * (features > 0)

        embedding_grad = np.zeros_like(self.embedding)
        bank_grads = []
        pooled_grads = np.split(feature_grad.T, len(self.banks))
        for bank, activation, pooled_grad in zip(self.banks, activations, pooled_grads):
            kernels = bank.reshape(len(bank), 1, -1, _EMBEDDING_SIZE)
            # Max pooling backpropagates only to the bytes that produced the maximum activation.
            positions = activation.argmax(axis=0)[:, :, None] + np.arange(
                kernels.shape[2]
            )
            input_bytes = windows[np.arange(len(windows))[:, None], positions]
            inputs = self.embedding[input_bytes].reshape(len(bank), len(windows), -1)
            bank_grads.append(np.einsum("fw,fwi->fi", pooled_grad, inputs))
            input_grads = (pooled_grad[:, :, None, None] * kernels).reshape(
                -1, _EMBEDDING_SIZE
            )
            for dim, input_grad in enumerate(input_grads.T):
                embedding_grad[:, dim] += np.bincount(
                    input_bytes.ravel(), input_grad, 256
                )
        return [
            embedding_grad,
            *bank_grads,
            -feature_grad.sum(0),
            features.T @ errors,
            errors.sum(0),
        ]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return each filter bank's activations, with shape (position, filter, window)."""
        # Putting windows on the last axis makes each receptive field one contiguous matrix.
        embedded = self.embedding.take(windows.T, axis=0).transpose(0, 2, 1)
        embedded = np.ascontiguousarray(embedded).reshape(-1, len(windows))
        return [
            bank
            @ sliding_window_view(embedded, bank.shape[1], 0)[
                ::_EMBEDDING_SIZE
            ].swapaxes(1, 2)
            for bank in self.banks
        ]

    def _classify(self, activations: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.concatenate(
            [activation.max(axis=0) for activation in activations]
        ).T
        features = np.maximum(pooled - self.thresholds, 0)
        return features, softmax(features @ self.output + self.bias)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    *,
    max_rows: int = 12_000,
    excerpt_chars: int = 1024,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a language-balanced sample of at most ``max_rows`` labelled texts.

    Long texts contribute ``excerpt_chars`` characters from a random offset, which bounds the sample
    size in bytes. Rows with no label or no letters are ignored, and duplicate rows count once. If
    no rows remain, the model predicts every text as undetermined.
    """
    text = sanitize_utf8(text_col)
    start = F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    )
    excerpts = docs.select(
        column(label_col).cast("string").alias("label"),
        F.substring(text, start.cast("int") + 1, excerpt_chars).alias("text"),
    )
    sample = balanced_sample(excerpts, max_rows, seed).filter(
        F.col("text").rlike(r"\p{L}")
    )

    def train(texts: pa.Array, labels: np.ndarray) -> LanguageModel:
        languages, targets = np.unique(labels, return_inverse=True)
        rng = np.random.default_rng(seed)
        model = init_language_model(tuple(languages), widths, filters_per_width, rng)
        if len(languages) > 1:
            _run_gradient_descent(model, texts, targets, steps, rng)
        return model

    return train_on_executor(sample, train)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), based on the full text, without a shuffle.

    Texts that are null, empty or have no letters get ``und`` with score 0. Ties between languages
    are broken alphabetically. All rows are preserved, including duplicates, and existing columns
    with these names are overwritten.
    """
    return annotate(docs, sanitize_utf8(text_col), model.predict, _PREDICTION_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that ``with_language`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. By default all of the model's languages are allowed, so only texts
    that are undetermined or have no dominant language are dropped.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    return filter_by_annotation(
        docs,
        sanitize_utf8(text_col),
        model.predict,
        _PREDICTION_SCHEMA,
        lambda pred: pred["lang_pred"].isin(allowed_languages)
        & (pred["lang_score"] >= min_score),
    )


def init_language_model(
    languages: tuple[str, ...],
    widths: Sequence[int],
    num_filters: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Create a randomly initialized network with ``num_filters`` filters per width."""

    def init_weights(num_rows: int, num_cols: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (num_rows, num_cols)).astype(np.float32)

    num_features = num_filters * len(widths)
    fan_ins = [width * _EMBEDDING_SIZE for width in widths]
    return LanguageModel(
        languages,
        embedding=init_weights(256, _EMBEDDING_SIZE, 4),
        banks=tuple(init_weights(num_filters, fan_in, fan_in) for fan_in in fan_ins),
        thresholds=np.zeros(num_features, np.float32),
        output=init_weights(num_features, len(languages), num_features),
        bias=np.zeros(len(languages), np.float32),
    )


def _run_gradient_descent(
    model: LanguageModel,
    texts: pa.Array,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    data, lengths = ragged.from_binary(texts)
    windows = _sliding_windows(data)
    text_offsets = ragged.offsets(lengths)
    optimizer = Adam(model.parameters())
    for step in range(steps):
        rows = rng.integers(len(lengths), size=_BATCH_WINDOWS)
        # Truncate about half of the windows to mimic short texts and partial trailing windows.
        sizes = rng.integers(8, 2 * WINDOW_BYTES, len(rows)).clip(max=WINDOW_BYTES)
        sizes = np.minimum(sizes, lengths[rows])
        starts = text_offsets[rows] + rng.integers(lengths[rows] - sizes + 1)
        gradients = model.gradients(
            _extract_windows(windows, starts, sizes), targets[rows]
        )
        optimizer.step(gradients, rate=0.02 * (1 - step / steps))


def _sliding_windows(data: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)


def _extract_windows(
    all_windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    windows = all_windows[starts]
    windows[np.arange(WINDOW_BYTES) >= sizes[:, None]] = _PADDING
    return windows
