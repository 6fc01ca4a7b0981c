"""Quality gate that quarantines files with a high defect rate before their rows reach silver."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.checks import delivery_rules
from tallyport.functions.numbers import sum_or_zero
from tallyport.operators.duplicates import deduplicate_with_counts
from tallyport.runtime import run_concurrently
from tallyport.schema import LAST_YEAR, RECORD_COLUMNS
from tallyport.sources.lake import Lake

QUALITY_RESULTS_TABLE = "bronze/file_verdicts"
QUARANTINED_FILES_TABLE = "quarantine/held_files"
MAX_DEFECT_RATE = 0.5


def evaluate_file_quality(
    deliveries: DataFrame,
    max_defective_share: float = MAX_DEFECT_RATE,
    max_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute per-file quality metrics, flagging files where too many rows have any defect."""
    rules = delivery_rules(max_year)
    checks = {**rules, "defective_rows": reduce(operator.or_, rules.values())}
    copies = F.col("copies")
    metrics = (
        deduplicate_with_counts(deliveries.select("source_file", *RECORD_COLUMNS))
        .groupBy("source_file")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(copies - 1).alias("duplicate_rows"),
            *[
                sum_or_zero(F.when(condition, copies)).alias(name)
                for name, condition in checks.items()
            ],
        )
    )
    exceeds_threshold = (
        F.col("defective_rows") > F.col("row_count") * max_defective_share
    )
    return metrics.withColumn("is_held", exceeds_threshold)


def apply_quality_gate(
    deliveries: DataFrame, lake: Lake, max_defective_share: float = MAX_DEFECT_RATE
) -> DataFrame:
    """Write passing files to bronze and failing files to quarantine, complete and unmodified.

    Also persists and returns the per-file quality results.
    """
    quality_results = lake.table(QUALITY_RESULTS_TABLE).replace(
        evaluate_file_quality(deliveries, max_defective_share)
    )

    def filter_deliveries(file_condition: Column) -> DataFrame:
        return deliveries.join(
            quality_results.filter(file_condition), "source_file", "left_semi"
        )

    run_concurrently(
        lake.spark,
        partial(lake.bronze.replace, filter_deliveries(~F.col("is_held"))),
        partial(
            lake.table(QUARANTINED_FILES_TABLE).replace,
            filter_deliveries(F.col("is_held")),
        ),
    )
    return quality_results
