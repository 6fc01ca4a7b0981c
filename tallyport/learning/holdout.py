"""Train/holdout splitting of labelled records, for evaluating models on unseen data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING = "training"
HELD_OUT = "held_out"
MISSING = "missing"


@dataclass(frozen=True)
class ImputationResult:
    """Predictions, with holdout scores for the model and the baseline imputation it replaces.

    The scores are ``None`` if the holdout set is empty.
    """

    predictions: DataFrame
    model_score: float | None
    baseline_score: float | None


def row_role(
    has_label: Column, needs_imputation: Column, holdout_modulus: int = 5
) -> Column:
    """Assign each row to the training, holdout or imputation set, or null if none applies.

    Rows are split by record id so that near-duplicates of a transaction cannot leak across sets.
    """
    return (
        F.when(has_label & (F.col("record_id") % holdout_modulus == 0), HELD_OUT)
        .when(has_label, TRAINING)
        .when(needs_imputation, MISSING)
    )
