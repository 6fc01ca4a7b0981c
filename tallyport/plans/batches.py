"""Batching of a delivery backlog for incremental catch-up processing."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_arrival_batches(
    deliveries_df: DataFrame, max_batches: int
) -> list[DataFrame]:
    """Return up to ``max_batches`` batches in arrival order, in near-equal spans of whole days."""
    arrival_date = F.to_date("arrived_at")
    min_date, max_date = deliveries_df.agg(
        F.min(arrival_date), F.max(arrival_date)
    ).first()
    if min_date is None:
        return [deliveries_df]
    num_days = (max_date - min_date).days + 1
    start_dates = sorted(
        {
            min_date + timedelta(days=num_days * i // max_batches)
            for i in range(max_batches + 1)
        }
    )
    bounds = [F.lit(start).cast("timestamp_ntz") for start in start_dates]
    arrived_at = F.col("arrived_at")
    batch_filters = [
        (arrived_at >= start) & (arrived_at < end) for start, end in pairwise(bounds)
    ]
    return [deliveries_df.filter(batch_filter) for batch_filter in batch_filters]
