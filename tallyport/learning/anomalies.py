"""Anomaly scoring of each record against its peer group.

Each signal is scored as a *surprise*: the negative natural log of the observation's likelihood
relative to the most typical value. The scores are summed, so a record with several anomalous
signals ranks above a record with one. The largest component is reported as the main reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.cleaning.records import repair_records
from tallyport.functions.numbers import is_finite, positive
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.joins import null_safe_join
from tallyport.quality.sketches import estimate_quantiles
from tallyport.runtime import run_concurrently, frees_scratch, materialize
from tallyport.schema import GOLD_KEYS, NUMERIC_COLUMNS

_QUARTILES = [0.25, 0.5, 0.75]
_PEER_GROUP_KEYS = ["product_category", "year"]
_PAIR_KEYS = ["country", "product_category"]
# Weight, in records, of the prior that shrinks peer group quartiles toward the global quartiles.
_PRIOR_RECORDS = 5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.01
# Student's t with few degrees of freedom, as trade figures have heavier tails than the normal.
_DEGREES_OF_FREEDOM = 6
_MIN_AMOUNT = 0.01


def _feature_columns() -> dict[str, Column]:
    """Return the features for peer comparison, with amounts and quantity log-scaled to reduce skew."""
    amount = F.col("export_value_usd")
    quantity = positive(F.abs("quantity"))
    log_amount = F.when(
        is_finite(amount), F.log(F.greatest(amount, F.lit(_MIN_AMOUNT)))
    )
    return {
        "unit_value": log_amount - F.log(quantity),
        "quantity": F.log(quantity),
        "value": log_amount,
        "growth": F.when(is_finite("growth_rate_pct"), F.col("growth_rate_pct")),
    }


@frees_scratch
def score_records(raw: DataFrame) -> DataFrame:
    """Deduplicate and repair records, then add their ``anomaly_score`` and ``main_reason``.

    Unit value, quantity and growth are scored against the quartiles of the record's category
    and year, which are robust to outliers. The country-category pair is scored by how much rarer
    it is than the marginal counts predict. Missing values contribute zero.
    """
    columns = ["record_id", *GOLD_KEYS, *NUMERIC_COLUMNS]
    rows = materialize(repair_records(drop_exact_duplicates(raw).select(*columns)))
    features = _feature_columns()
    peer_stats, pair_rarity = run_concurrently(
        raw.sparkSession,
        lambda: materialize(_fit_peer_statistics(rows, features)),
        lambda: materialize(_fit_pair_rarity(rows)),
    )
    scores = {name: _surprise(feature, name) for name, feature in features.items()}
    # The amount is redundant when quantity and unit value are both available.
    scores["value"] = F.when(features["quantity"].isNull(), scores["value"]).otherwise(
        0.0
    )
    scores["country_category"] = F.col("pairing_surprise")
    scored = null_safe_join(
        null_safe_join(rows, peer_stats, _PEER_GROUP_KEYS), pair_rarity, _PAIR_KEYS
    ).select(
        *columns, *[score.alias(f"{name}_surprise") for name, score in scores.items()]
    )
    components = {name: F.col(f"{name}_surprise") for name in scores}
    max_score = F.greatest(*components.values())
    reason = F.coalesce(
        *[F.when(score == max_score, name) for name, score in components.items()]
    )
    return scored.withColumns(
        {
            "anomaly_score": sum(components.values()),
            "main_reason": F.when(max_score > 0, reason),
        }
    )


def _surprise(feature: Column, name: str) -> Column:
    z_score = (feature - F.col(f"{name}_centre")) / F.col(f"{name}_spread")
    score = (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_score**2 / _DEGREES_OF_FREEDOM)
    return F.coalesce(score, F.lit(0.0))


def _fit_peer_statistics(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Estimate a robust centre and spread for each feature in each peer group."""
    agg_exprs = [
        agg_expr
        for name, feature in features.items()
        for agg_expr in (
            F.count(feature).alias(f"{name}_count"),
            F.percentile_approx(feature, _QUARTILES, 200).alias(name),
        )
    ]
    feature_values = rows.select(
        *[feature.alias(name) for name, feature in features.items()]
    )
    global_quartiles = dict(
        estimate_quantiles(feature_values, _QUARTILES).drop("value_count").collect()
    )
    stat_columns = []
    for name in features:
        count = F.col(f"{name}_count")
        q1, median, q3 = (
            (count * F.coalesce(F.col(name)[i], F.lit(0.0)) + _PRIOR_RECORDS * prior)
            / (count + _PRIOR_RECORDS)
            for i, prior in enumerate(global_quartiles[name] or [0.0, 0.0, 0.0])
        )
        spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
        stat_columns += [median.alias(f"{name}_centre"), spread.alias(f"{name}_spread")]
    return (
        rows.groupBy(*_PEER_GROUP_KEYS)
        .agg(*agg_exprs)
        .select(*_PEER_GROUP_KEYS, *stat_columns)
    )


def _fit_pair_rarity(rows: DataFrame) -> DataFrame:
    """Score how much rarer each country-category pair is than expected under independence."""
    counts = rows.groupBy(*_PAIR_KEYS).count()
    country_total, category_total = (
        F.sum("count").over(Window.partitionBy(key)) for key in _PAIR_KEYS
    )
    expected = country_total / counts.agg(F.sum("count")).scalar() * category_total
    score = F.greatest(F.log(expected / F.col("count")), F.lit(0.0))
    return counts.select(*_PAIR_KEYS, score.alias("pairing_surprise"))
