"""Detect and rescale files that report amounts in thousands, cents or another power of ten.

These amounts pass the quality rules but distort every total. They are detected by unit value,
which, unlike the raw amounts, does not depend on a file's product mix or shipment sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.cleaning.records import with_unit_value
from tallyport.operators.medians import group_medians
from tallyport.runtime import frees_scratch, materialize


@frees_scratch
def scale_factors(
    deliveries: DataFrame, extract: DataFrame, min_votes: int = 5
) -> DataFrame:
    """Return files whose amounts are not in dollars, with the ``scale_factor`` that converts them.

    Each record votes for the power of ten that brings its unit value closest to the extract's
    category median. A factor needs a strict majority within its file and at least ``min_votes``.
    """
    unit_values = materialize(
        with_unit_value(extract).select("product_category", "unit_value")
    )
    category_medians = group_medians(
        unit_values, ["product_category"], "unit_value", "usual"
    )
    exponent = F.round(F.log10("usual") - F.log10("unit_value"))
    votes = F.col("votes")
    return (
        with_unit_value(deliveries)
        .join(category_medians, "product_category")
        .groupBy("source_file", exponent.alias("power"))
        .agg(F.count("unit_value").alias("votes"))
        .withColumn("all_votes", F.sum(votes).over(Window.partitionBy("source_file")))
        .filter(
            (F.col("power") != 0)
            & (2 * votes > F.col("all_votes"))
            & (votes >= min_votes)
        )
        .select("source_file", F.pow(10.0, "power").alias("scale_factor"))
    )


def rescale_amounts(deliveries: DataFrame, factors: DataFrame) -> DataFrame:
    """Return all deliveries with amounts converted to dollars and the applied ``scale_factor``."""
    factor = F.coalesce("scale_factor", F.lit(1.0))
    return deliveries.join(materialize(factors), "source_file", "left").withColumns(
        {"export_value_usd": F.col("export_value_usd") * factor, "scale_factor": factor}
    )
