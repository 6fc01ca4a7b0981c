"""Reconcile row counts and totals across the tables that a refresh writes and publishes."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.numbers import known, sum_or_zero
from tallyport.operators.duplicates import deduplicate_with_counts
from tallyport.runtime import limit_partition_size, materialize
from tallyport.schema import LINEAGE_COLUMNS
from tallyport.sources.catalog import read_published
from tallyport.sources.lake import Lake

log = logging.getLogger(__name__)

SUMMARY_TABLE = "gold/run_summary"


def summarize_layers(lake: Lake) -> DataFrame:
    """Return each layer's ``row_count`` and the number of distinct records it represents.

    The distinct record counts match across all three layers unless one is stale or has lost rows,
    which is logged as an error. The summary is stored under gold as the run's audit record.
    """
    row_count = F.count("*")
    counts_by_layer = {
        "bronze": deduplicate_with_counts(
            lake.bronze.read().drop(*LINEAGE_COLUMNS)
        ).agg(sum_or_zero("copies"), row_count),
        "silver": lake.silver.read().agg(row_count, row_count),
        "gold": lake.gold.read().agg(row_count, sum_or_zero("transaction_count")),
    }
    layer_summaries = (
        counts.toDF("row_count", "records_represented").select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, counts in counts_by_layer.items()
    )
    with limit_partition_size(lake.bronze.read()):
        summary = lake.table(SUMMARY_TABLE).replace(
            reduce(DataFrame.unionByName, layer_summaries)
        )
    if not layer_counts_match(summary):
        log.error("The layers of %s do not reconcile: %s", lake.root, summary.collect())
    return summary


def layer_counts_match(summary: DataFrame) -> bool:
    """Return whether all layers from ``summarize_layers`` represent the same number of records."""
    return len({row["records_represented"] for row in summary.collect()}) == 1


def snapshot_layer_totals(lake: Lake, table: str) -> DataFrame:
    """Materialize the row count and export value per ``layer`` and year for later comparison.

    Tables are read as an external consumer would read them: by path and format, or by catalog name.
    """
    read_path = lake.spark.read.format(lake.fmt).load
    sources = {
        "bronze": (read_path(lake.bronze.path), "export_value_usd"),
        "silver": (read_path(lake.silver.path), "export_value_usd"),
        "gold": (read_path(lake.gold.path), "total_export_value"),
        "published": (read_published(lake.spark, table), "total_export_value"),
    }
    amounts = (
        df.select(
            F.lit(layer).alias("layer"),
            "year",
            F.abs(known(value_column)).alias("amount"),
        )
        for layer, (df, value_column) in sources.items()
    )
    grouped = reduce(DataFrame.unionByName, amounts).groupBy("layer", "year")
    return materialize(
        grouped.agg(
            F.count("*").alias("row_count"), F.sum("amount").alias("total_export_value")
        )
    )


def snapshot_published_counts(spark: SparkSession, table: str) -> DataFrame:
    """Materialize the published gold row and transaction counts per year for later comparison."""
    grouped = read_published(spark, table).groupBy("year")
    return materialize(
        grouped.agg(
            F.count("*").alias("group_count"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )
