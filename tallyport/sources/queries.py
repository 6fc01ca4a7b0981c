"""Named queries on a data folder: ingestion metadata, table publishing and layer previews."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.operators.ranking import preview
from tallyport.schema import RECORD_COLUMNS
from tallyport.sources.catalog import (
    publish_table,
    read_published,
    generate_unique_table_name,
)
from tallyport.sources.datasets import EXTRACT_FILE, export_records
from tallyport.sources.lake import Lake


def ingestion_metadata(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2026, 1, 1, 10, tzinfo=UTC),
) -> DataFrame:
    """Return the extract with its source file, layer and the ingestion timestamp ``at``."""
    return add_ingestion_metadata(export_records(spark, data_dir), EXTRACT_FILE, at=at)


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract, publish it to the catalog and read it back by table name."""
    table = Lake.temporary(spark).bronze
    name = generate_unique_table_name("trade_records")
    table.replace(export_records(spark, data_dir))
    publish_table(table, name)
    return read_published(spark, name)


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the extract: the first ten rows by transaction ID."""
    sort_order = [F.asc_nulls_last(name) for name in RECORD_COLUMNS]
    return preview(export_records(spark, data_dir), order_by=sort_order)
