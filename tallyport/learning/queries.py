"""Named queries that run the machine learning models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.learning.anomalies import score_records
from tallyport.learning.category_fill import predict_categories
from tallyport.learning.segments import segment_exporters
from tallyport.learning.value_fill import predict_values
from tallyport.marts.complexity import build_export_baskets
from tallyport.sources.datasets import country_register, drop_records, export_records


def learned_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled records and a 20% holdout set."""
    return predict_categories(export_records(spark, data_dir)).predictions


def learned_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict amounts for records that are missing one and a 20% holdout set."""
    return predict_values(export_records(spark, data_dir)).predictions


def exporter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into six segments by their export category shares."""
    raw = export_records(spark, data_dir)
    register = country_register(spark, data_dir)
    return segment_exporters(build_export_baskets(raw, register))


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's anomaly score relative to its peer group, with the main reason."""
    return score_records(export_records(spark, data_dir))
