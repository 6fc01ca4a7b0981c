"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.operators.joins import null_safe_join
from tallyport.runtime import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add each group's ``total`` and ``running_total`` of ``value_col`` by ascending ``order_col``.

    A plain window would process a whole group, or the whole table if ``keys`` is empty, in one
    task. Instead, rows are range-partitioned into similarly sized partitions that are summed
    independently, and only one subtotal per partition is accumulated across them. Pre-aggregate
    the input so that each group has one row per value of ``order_col``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *keys, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(value_col).alias("_subtotal")
    )
    offsets_df = subtotals_df.select(
        *keys,
        "_range",
        (F.sum("_subtotal").over(running_window) - F.col("_subtotal")).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("total"),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_range").orderBy(order_col)
    )
    # The window's default hash partitioning would put several ranges in one task and idle others.
    local_sums_df = partitioned_df.repartitionById(num_partitions, "_range").withColumn(
        "_within", local_sum
    )
    return (
        null_safe_join(local_sums_df, offsets_df, [*keys, "_range"])
        .withColumn("running_total", F.col("_offset") + F.col("_within"))
        .drop("_range", "_offset", "_within")
    )
