"""Low-cost approximate profiling of large datasets using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.numbers import finite_amount, known, sum_or_zero
from tallyport.functions.repairs import normalize_label
from tallyport.schema import DEFAULT_RANK_ERROR
from tallyport.sources.stored_table import StoredTable

PERCENTILES = (10, 25, 50, 75, 90)
PERIODS = ("day", "week", "month")

# 2**14 registers: a standard error of 0.8% in about 8 kB.
_HLL_LG_CONFIG_K = 14
# Accuracy multiplier for quantile sketches, to offset the error added by merging many of them.
_MERGE_ACCURACY_FACTOR = 4
_MERGE_GROUPS = 256


def _rank_error_to_accuracy(rank_error: float) -> int:
    return int(_MERGE_ACCURACY_FACTOR / rank_error)


def _group_by_merge_group(df: DataFrame) -> GroupedData:
    """Bucket rows by partition id so that no single task has to merge all the sketches."""
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Count each column's values and estimate its median within ``rank_error``, in one pass."""
    stats = estimate_quantiles(df.select(*map(column, columns)), [0.5], rank_error)
    median = F.col("quantiles")[0].alias("median_value")
    position = F.array_position(F.lit(list(columns)), F.col("column_name"))
    return (
        stats.select("column_name", "value_count", median)
        .orderBy(position)
        .limit(len(columns))
    )


def estimate_quantiles(
    df: DataFrame,
    probabilities: Sequence[float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Return ``column_name``, ``value_count`` and ``quantiles`` per column, ignoring NaN values.

    Each group of partitions merges its own sketches and emits evenly spaced quantiles, weighted by
    its value count. The global quantiles are selected from those points.
    """
    grid_size = math.ceil(2 / rank_error)
    grid = F.expr(
        f"array({', '.join(f'{(i + 0.5) / grid_size}D' for i in range(grid_size))})"
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(known(name)).alias("weight"),
            F.percentile_approx(
                known(name), grid, _rank_error_to_accuracy(rank_error)
            ).alias("values"),
        )
        for name in df.columns
    ]
    # Add an all-null row so that every column has a result even when the input is empty.
    padded = df.unionByName(df.sparkSession.sql("SELECT 1").select(), True)
    points = (
        _group_by_merge_group(padded)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("column_name", "weight", F.explode_outer("values").alias("value"))
    )
    window = Window.partitionBy("column_name")
    rank = F.try_divide(
        F.sum("weight").over(window.orderBy("value")), F.sum("weight").over(window)
    )
    quantiles = [
        F.min(F.when(F.col("rank") >= prob, F.col("value"))) for prob in probabilities
    ]
    count = F.expr(f"sum(weight) DIV {grid_size}").alias("value_count")
    ranked = points.withColumn("rank", rank).groupBy("column_name")
    return ranked.agg(
        count, F.when(F.count("value") > 0, F.array(*quantiles)).alias("quantiles")
    )


def estimate_value_quantiles(
    records: DataFrame, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Estimate percentiles of the finite absolute amounts per category and year."""
    amounts = records.select(
        normalize_label("product_category").alias("product_category"),
        "year",
        finite_amount().alias("value"),
    ).filter(F.col("value").isNotNull())
    probabilities = [percent / 100 for percent in PERCENTILES]
    stats = amounts.groupBy("product_category", "year").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "value", probabilities, _rank_error_to_accuracy(rank_error)
        ).alias("quantiles"),
    )
    quantile_cols = {
        f"p{percent}": F.col("quantiles")[i] for i, percent in enumerate(PERCENTILES)
    }
    return stats.withColumns(quantile_cols).drop("quantiles")


def distinct_sketch(name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch does not support doubles and skips empty strings.
    """
    hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
    return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)


def _estimate_hll_union(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    counts = [F.count(column(name)) for name in df.columns]
    partial_aggs = _group_by_merge_group(df).agg(
        F.array(*counts).alias("counts"),
        F.array(*map(distinct_sketch, df.columns)).alias("sketches"),
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(F.get("counts", i)).alias("non_null_count"),
            _estimate_hll_union(F.get("sketches", i)).alias("distinct_estimate"),
        )
        for i, name in enumerate(df.columns)
    ]
    return partial_aggs.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def store_daily_summaries(deliveries: DataFrame, table: StoredTable) -> DataFrame:
    """Upsert the row count and record id sketch for each arrival date.

    ``deliveries`` must contain complete days, because each day overwrites its existing summary.
    Summaries for other days are preserved.
    """
    daily = deliveries.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count("*").alias("row_count"), distinct_sketch("record_id").alias("ids")
    )
    if table.exists():
        daily = daily.unionByName(table.read().join(daily, "day", "left_anti"))
    return table.replace(daily)


def estimate_records_per_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into row counts and distinct id estimates per day, week and month.

    Weeks start on Monday.
    """
    periods = [
        F.struct(
            F.lit(period).alias("period_type"),
            (F.col("day") if period == "day" else F.trunc("day", period)).alias(
                "period_start"
            ),
        )
        for period in PERIODS
    ]
    return (
        daily_summaries.select("row_count", "ids", F.inline(F.array(*periods)))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_hll_union(F.col("ids")).alias("record_estimate"),
        )
    )


def estimate_frequent_amounts(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find unusually frequent finite absolute amounts, such as placeholders, in one pass.

    The result includes every amount with a relative frequency of at least ``min_share``, and none
    below ``min_share / 2``. The frequent-items sketch has a maximum error of ``3.5 / capacity``,
    and the capacity is chosen to keep that below ``min_share / 4``. The filter threshold is
    ``0.75 * min_share``.
    """
    capacity = int(16 / min_share)
    amounts = raw.select(finite_amount().alias("value")).filter(
        F.col("value").isNotNull()
    )
    merged = (
        _group_by_merge_group(amounts)
        .agg(
            F.count("*").alias("value_count"),
            F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
        )
        # Spark fails when combining zero sketches. Grouping by a constant avoids that case.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("value_count").alias("value_count"),
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
    )
    max_items = int(2 / min_share)
    frequent = merged.select(
        "value_count", F.expr(f"inline(approx_top_k_estimate(sketch, {max_items}))")
    ).filter(F.col("count") >= 0.75 * min_share * F.col("value_count"))
    return frequent.select(
        F.col("item").alias("export_value_usd"),
        F.col("count").alias("count_estimate"),
        "value_count",
    )
