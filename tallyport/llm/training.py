"""Shared classifier training utilities: bounded sampling, softmax and the Adam optimizer."""

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.llm.workers import ship_library

_HASH_RANGE = 1 << 53


def balanced_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with an equal quota for each ``label`` value.

    Sampling uses a hash of the row values, so it does not depend on partitioning. Rows are filtered
    map-side, so only about twice the sample size is shuffled. Duplicates have the same hash, so
    each label's sampling fraction is based on its distinct count. Null labels are excluded.
    """
    labelled = df.filter(F.col("label").isNotNull())
    row_hash = hash_uniform(seed, *df.columns)
    counts = (
        labelled.groupBy("label")
        .agg(F.approx_count_distinct(row_hash))
        .take(max_rows + 1)
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold a row for every label."
        )
    if not counts:
        return labelled.limit(0)
    quota = max_rows // len(counts)
    fractions = F.map_from_arrays(
        F.lit([label for label, _ in counts]),
        F.lit([2 * quota / count for _, count in counts]),
    )
    candidates = labelled.filter(row_hash < fractions[F.col("label")]).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(row_hash))
    return (
        candidates.withColumn("_place", row_number)
        .filter(F.col("_place") <= quota)
        .drop("_place")
    )


def train_on_executor[Model](
    sample: DataFrame, train: Callable[[pa.Array, np.ndarray], Model]
) -> Model:
    """Call ``train`` with the ``text`` and ``label`` of a bounded sample, in deterministic order.

    Training runs on an executor, so the sample uses no driver memory.
    """
    ship_library(sample.sparkSession)

    def fit(table: pa.Table) -> Model:
        table = table.sort_by([("label", "ascending"), ("text", "ascending")])
        return train(table["text"].combine_chunks(), table["label"].to_numpy())

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit(table))]})

    sample = sample.select("text", "label")
    model_rows = (
        sample.groupBy().applyInArrow(fit_and_serialize, "model binary").collect()
    )
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(sample.limit(0).toArrow())
    )


def hash_uniform(seed: int, *columns: str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), _HASH_RANGE) / _HASH_RANGE


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Perform one optimization step with learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
