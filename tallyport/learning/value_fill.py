"""Impute missing export values with a log-linear model.

    log value = elasticity * log quantity + category baseline + year + country + country x category

Records without a valid quantity get separate baselines and effects. The model is fitted with
three aggregations over the records; all later steps work on one row per cell.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.checks import is_missing
from tallyport.functions.numbers import positive, sum_or_zero
from tallyport.functions.repairs import parse_number, repair_sign, spelling
from tallyport.learning.holdout import HELD_OUT, TRAINING, ImputationResult, row_role
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.joins import null_safe_join
from tallyport.operators.medians import column_medians
from tallyport.runtime import run_concurrently, frees_scratch, materialize
from tallyport.schema import DEFAULT_RANK_ERROR

log = logging.getLogger(__name__)

_BASELINE_KEYS = ["has_quantity", "category"]
_CELL_KEYS = [*_BASELINE_KEYS, "country", "year"]
_EFFECT_KEYS = (
    ["has_quantity", "year"],
    ["has_quantity", "country"],
    [*_BASELINE_KEYS, "country"],
)
# Shrink each effect as if this many additional records had shown no effect.
_PRIOR_RECORDS = 10
# Clip residuals to this limit so that placeholders and amounts in cents cannot skew an effect.
_MAX_RESIDUAL = 1.5
# Rounding logs to this step lowers their cardinality, so the exact median needs little memory.
_MEDIAN_STEP = 0.02
# Keeps the exponential of any prediction finite and above zero.
_MAX_LOG_VALUE = 700


def _clamp(value: Column, limit: float) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


@frees_scratch
def predict_values(raw: DataFrame) -> ImputationResult:
    """Predict the export value for held-out records and records where it is missing.

    Scores are the median absolute log ratio of predicted to actual value, so lower is better.
    """
    label = positive(repair_sign("export_value_usd"))
    deduplicated = drop_exact_duplicates(raw).withColumn(
        "units", parse_number("quantity")
    )
    units = positive("units")
    features = materialize(
        deduplicated.select(
            "record_id",
            "quantity",
            row_role(label.isNotNull(), is_missing("export_value_usd")).alias(
                "row_role"
            ),
            label.alias("actual_value"),
            F.coalesce(F.log(units), F.lit(0.0)).alias("log_units"),
            units.isNotNull().alias("has_quantity"),
            spelling("product_category").alias("category"),
            spelling("country").alias("country"),
            "year",
        )
    )
    role = F.col("row_role")
    training = features.filter(role == TRAINING)
    elasticity, medians = run_concurrently(
        raw.sparkSession,
        lambda: _fit_elasticity(training),
        lambda: column_medians(training, ["actual_value"], DEFAULT_RANK_ERROR),
    )
    median = F.lit(medians["actual_value"]).cast("double")
    quantity_term = elasticity * F.col("log_units")
    target = F.when(role == TRAINING, F.log("actual_value") - quantity_term)
    intercepts = materialize(
        _fit_cell_intercepts(features.withColumn("target", target))
    )

    predicted = F.exp(_clamp(quantity_term + F.col("intercept"), _MAX_LOG_VALUE))
    predictions = materialize(
        null_safe_join(
            features.filter(role != TRAINING), intercepts, _CELL_KEYS
        ).select(
            "record_id",
            "quantity",
            "row_role",
            "actual_value",
            F.coalesce(predicted, median).alias("predicted_value"),
        )
    )
    estimates = {"model": F.col("predicted_value"), "median": median}
    errors = predictions.filter(role == HELD_OUT).withColumns(
        {
            name: F.abs(F.log(value / F.col("actual_value")))
            for name, value in estimates.items()
        }
    )
    scores = column_medians(errors, list(estimates), DEFAULT_RANK_ERROR)
    log.info("Held-out error: %(model)s learned, %(median)s with the median", scores)
    return ImputationResult(predictions, scores["model"], scores["median"])


def _fit_elasticity(training: DataFrame) -> float:
    """Fit the within-category OLS slope of log value on log quantity, shrunk towards 1."""
    log_value = F.log("actual_value")
    log_units = F.col("log_units")
    per_category = training.groupBy(*_BASELINE_KEYS).agg(
        F.regr_sxy(log_value, log_units).alias("covariation"),
        F.regr_sxx(log_value, log_units).alias("variation"),
    )
    sxy, sxx = per_category.agg(F.sum("covariation"), F.sum("variation")).first()
    return ((sxy or 0) + _PRIOR_RECORDS) / ((sxx or 0) + _PRIOR_RECORDS)


def _fit_cell_intercepts(features: DataFrame) -> DataFrame:
    """Fit the ``intercept`` of each cell from the rows with a non-null ``target``.

    Starts from the category median, then fits each effect in turn to the remaining residuals.
    """
    median, weight = F.col("median"), F.col("records")
    pooled = Window.partitionBy("has_quantity")
    fallback = F.try_divide(
        F.sum(median * weight).over(pooled), F.sum(weight).over(pooled)
    )
    baselines = materialize(
        features.groupBy(*_BASELINE_KEYS)
        .agg(
            F.median(F.rint(F.col("target") / _MEDIAN_STEP) * _MEDIAN_STEP).alias(
                "median"
            ),
            F.count("target").alias("records"),
        )
        .select(*_BASELINE_KEYS, F.coalesce(median, fallback).alias("intercept"))
    )
    residual = _clamp(F.col("target") - F.col("intercept"), _MAX_RESIDUAL)
    cells = (
        null_safe_join(features, baselines, _BASELINE_KEYS)
        .groupBy(*_CELL_KEYS, "intercept")
        .agg(
            F.count("target").alias("records"),
            sum_or_zero(residual).alias("unexplained"),
        )
    )
    for keys in _EFFECT_KEYS:
        window = Window.partitionBy(*keys)
        effect = F.sum("unexplained").over(window) / (
            F.sum(weight).over(window) + _PRIOR_RECORDS
        )
        cells = cells.withColumn("effect", effect).withColumns(
            {
                "intercept": F.col("intercept") + F.col("effect"),
                "unexplained": F.col("unexplained") - weight * F.col("effect"),
            }
        )
    return cells.select(*_CELL_KEYS, "intercept")
