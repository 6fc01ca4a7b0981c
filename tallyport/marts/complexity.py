"""Economic fitness of countries and complexity of product categories.

Implements the method from Tacchella et al., "A new metrics for countries' fitness and products'
complexity" (Scientific Reports, 2012).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.cleaning.register import build_country_lookup
from tallyport.functions.numbers import positive
from tallyport.functions.repairs import normalize_label, repair_sign, spelling
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.runtime import frees_scratch, materialize

# Keeps a share that equals the overall share from falling below it through floating-point error.
_SHARE_TOLERANCE_FACTOR = 1 - 1e-12
_STEPS_PER_PLAN = 5


def build_export_baskets(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each category's reported ``value`` and ``share`` within each registered country."""
    amount = positive(repair_sign("export_value_usd"))
    valid = raw.filter(amount.isNotNull() & F.col("product_category").isNotNull())
    baskets = (
        drop_exact_duplicates(valid)
        .groupBy(
            spelling("country").alias("spelling"),
            normalize_label("product_category").alias("product_category"),
        )
        .agg(F.sum(amount).alias("value"))
        .join(build_country_lookup(register), "spelling")
    )
    share = F.col("value") / F.sum("value").over(Window.partitionBy("country_name"))
    return baskets.select(
        "country_name", "product_category", "value", share.alias("share")
    )


def find_comparative_advantages(baskets: DataFrame) -> DataFrame:
    """Return (country, category) pairs whose share is at least the category's overall share."""
    baskets = materialize(baskets)
    grand_total = baskets.agg(F.sum("value")).scalar()
    by_category = baskets.groupBy("product_category").agg(
        F.sum("value").alias("category_value")
    )
    return (
        baskets.join(by_category, "product_category")
        .filter(
            F.col("share")
            >= F.col("category_value") / grand_total * _SHARE_TOLERANCE_FACTOR
        )
        .select("country_name", "product_category")
    )


@frees_scratch
def fitness_and_complexity(links: DataFrame, steps: int = 20) -> DataFrame:
    """Compute country fitness and category complexity, each normalized to a mean of 1.

    ``links`` holds the pairs from ``find_comparative_advantages``. In each iteration, fitness is
    the sum of a country's previous category scores, and complexity is the reciprocal of the sum
    of a category's reciprocal country scores, so one low-fitness exporter keeps it low.

    Scores are stored on the link rows, so a window partition holds one country's categories or one
    category's registered countries. Both updates scale proportionally with their inputs, so
    normalizing once at the end is equivalent to normalizing in every iteration.
    """
    fitness = F.sum("complexity").over(Window.partitionBy("country_name"))
    complexity = 1 / F.sum(1 / F.col("fitness")).over(
        Window.partitionBy("product_category")
    )
    updates = [fitness.alias("fitness"), complexity.alias("complexity")]
    scored = links.withColumns({"fitness": F.lit(1.0), "complexity": F.lit(1.0)})
    for step in range(1, steps + 1):
        scored = scored.select(*links.columns, *updates)
        # Start the next iteration with the window this one ended with, to save a shuffle.
        updates.reverse()
        if step % _STEPS_PER_PLAN == 0 or step == steps:
            scored = materialize(scored)
    countries = _members(scored, "country", "country_name", "fitness")
    return countries.unionByName(
        _members(scored, "category", "product_category", "complexity")
    )


def _members(scored: DataFrame, kind: str, name_col: str, score_col: str) -> DataFrame:
    members = scored.groupBy(F.col(name_col).alias("member_name")).agg(
        F.count("*").alias("link_count"), F.max(score_col).alias("score")
    )
    normalized_score = F.col("score") / members.agg(F.avg("score")).scalar()
    return members.select(
        F.lit(kind).alias("kind"),
        "member_name",
        "link_count",
        normalized_score.alias("score"),
    )
