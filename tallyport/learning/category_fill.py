"""Naive Bayes imputation of missing product categories from text and categorical features.

The model is a table of integer counts per label and feature, so it is exact, deterministic and
grows with the label set and vocabulary. Every label is a candidate for every record. Its score is
a base score that assumes no matching features, plus a gain for each feature that does match.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import repair_numbers
from tallyport.functions.numbers import positive, sum_or_zero
from tallyport.functions.repairs import normalize_label, spelling
from tallyport.learning.holdout import HELD_OUT, TRAINING, ImputationResult, row_role
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.runtime import (
    limit_partition_size,
    run_concurrently,
    frees_scratch,
    materialize,
    estimate_shuffle_partitions,
    session_settings,
)
from tallyport.schema import UNKNOWN

log = logging.getLogger(__name__)

_SMOOTHING = 0.03
_PRICE_BANDS_PER_DOUBLING = 2
# Sum logarithms in fixed point (integer millionths) so that summation order cannot affect ties.
_LOG_UNIT = 1e6
# Target number of (feature set, label) scores that one task holds in memory.
_SCORES_PER_TASK = 400_000


def _extract_features() -> Column:
    """Build a feature array of distinct description tokens, country and unit price bucket."""
    text = F.lower(F.coalesce("description", F.lit("")))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
    categoricals = [
        F.concat_ws("=", F.lit(name), name) for name in ("sender", "price_band")
    ]
    return F.concat(tokens, F.array(*categoricals))


@frees_scratch
def predict_categories(raw: DataFrame) -> ImputationResult:
    """Predict categories for unlabelled and held-out records, and report holdout accuracy."""
    with limit_partition_size(raw):
        return _predict_categories(raw)


def _predict_categories(raw: DataFrame) -> ImputationResult:
    label = F.nullif(normalize_label("product_category"), F.lit(""))
    unit_price = positive("export_value_usd") / positive("quantity")
    role = F.col("row_role")
    actual = F.col("actual_category")
    rows = materialize(
        repair_numbers(drop_exact_duplicates(raw)).select(
            "record_id",
            "description",
            row_role(label.isNotNull(), label.isNull()).alias("row_role"),
            label.alias("actual_category"),
            spelling("country").alias("sender"),
            F.floor(_PRICE_BANDS_PER_DOUBLING * F.log2(unit_price)).alias("price_band"),
        )
    )
    training = rows.filter(role == TRAINING)
    unseen = rows.filter(role != TRAINING)
    label_counts = training.groupBy(actual).count().orderBy(F.desc("count"), actual)
    majority_label = next(
        (row["actual_category"] for row in label_counts.take(1)), UNKNOWN
    )

    predicted = F.coalesce("label", F.lit(majority_label)).alias("predicted_category")
    predictions = materialize(
        unseen.withColumn("case", F.xxhash64(F.sort_array(_extract_features())))
        .transform(_with_predicted_label, training)
        .select("record_id", "description", "row_role", "actual_category", predicted)
    )
    pred_columns = (F.col("predicted_category"), F.lit(majority_label))
    held_out = predictions.filter(role == HELD_OUT)
    scores = held_out.agg(
        *[F.avg((pred == actual).cast("int")) for pred in pred_columns]
    ).first()
    log.info("Held-out accuracy: %s learned, %s with the commonest category", *scores)
    return ImputationResult(predictions, *scores)


def _with_predicted_label(unseen: DataFrame, training: DataFrame) -> DataFrame:
    """Add a predicted ``label`` per feature set (``case``); null if it is all out of vocabulary."""
    features = F.transform(
        _extract_features(), lambda feature: F.xxhash64(feature)
    ).alias("clues")
    label_features = training.select("actual_category", F.explode(features)).toDF(
        "label", "clue"
    )
    feature_counts, feature_sets = run_concurrently(
        unseen.sparkSession,
        lambda: materialize(label_features.groupBy("label", "clue").count()),
        lambda: materialize(unseen.select("case", features).distinct()),
    )
    label_totals, vocab_size = run_concurrently(
        unseen.sparkSession,
        lambda: materialize(
            feature_counts.groupBy("label").agg(F.sum("count").alias("total"))
        ),
        lambda: feature_counts.select("clue").distinct().count(),
    )

    def log_likelihood(count: Column) -> Column:
        return _log((count + _SMOOTHING) / (F.col("total") + _SMOOTHING * vocab_size))

    log_prior = _log(F.col("total"))
    unmatched_log_likelihood = log_likelihood(F.lit(0))
    labels = label_totals.withColumns(
        {"prior": log_prior, "unshared": unmatched_log_likelihood}
    )
    gain = (log_likelihood(F.col("count")) - F.col("unshared")).alias("gain")
    gains = materialize(
        feature_counts.join(labels, "label").select(
            "clue", "label", "prior", "unshared", gain
        )
    )

    num_partitions = _estimate_scoring_tasks(feature_sets, gains, label_totals.count())
    size = F.size("clues").alias("size")
    base_score = F.col("prior") + F.col("size") * F.col("unshared")
    # If the gains are broadcast, only the feature sets are shuffled, not their per-label scores.
    best_matched = (
        feature_sets.repartition(num_partitions, "case")
        .select("case", size, F.explode("clues").alias("clue"))
        .join(gains, "clue")
        .groupBy("case", "size", "label")
        .agg((F.max(base_score) + F.sum("gain")).alias("score"))
        .groupBy("case", "size")
        .agg(_argmax_label(F.col("score")).alias("sharing"))
    )
    # Gains are non-negative, so a label with no matching features needs the top base score to win.
    sizes = feature_sets.select(size).distinct()
    best_by_base = (
        sizes.crossJoin(labels)
        .groupBy("size")
        .agg(_argmax_label(base_score).alias("base"))
    )
    best_label = F.max(F.greatest("sharing", "base"))["label"].alias("label")
    predictions = (
        best_matched.join(F.broadcast(best_by_base), "size")
        .groupBy("case")
        .agg(best_label)
    )
    # AQE coalesces partitions by input size, which does not reflect how many scores they produce.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(unseen.sparkSession, shuffle_conf):
        return unseen.join(materialize(predictions), "case", "left")


def _estimate_scoring_tasks(
    feature_sets: DataFrame, gains: DataFrame, label_count: int
) -> int:
    """Estimate the task count from an upper bound on the number of scores.

    A feature set has at most one score per label, and at most one per matching row in ``gains``.
    """
    feature_counts = (
        feature_sets.select(F.explode("clues").alias("clue")).groupBy("clue").count()
    )
    match_count = (
        feature_counts.join(gains, "clue").agg(sum_or_zero("count")).first()[0]
    )
    max_scores = min(match_count, feature_sets.count() * label_count)
    return max(
        estimate_shuffle_partitions(feature_sets), -(-max_scores // _SCORES_PER_TASK)
    )


def _argmax_label(score: Column) -> Column:
    """Return the highest score and its label; ties go to the alphabetically last label."""
    return F.max(F.struct(score.alias("score"), "label"))


def _log(number: Column) -> Column:
    return F.floor(F.log(number) * _LOG_UNIT)
