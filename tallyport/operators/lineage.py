"""Ingestion metadata for row-level lineage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_ingestion_metadata(
    df: DataFrame,
    source_file: str | None = None,
    layer: str = "bronze",
    at: datetime | None = None,
) -> DataFrame:
    """Add ``ingestion_timestamp``, ``source_file`` and ``layer``; other columns are unchanged.

    The timestamp is ``at``, defaulting to the write time, and is the same for all rows in a write.
    If ``source_file`` is omitted, the existing column is used, falling back to the input file name.
    """
    if source_file is not None:
        source_file_col = F.lit(source_file)
    elif "source_file" in df.columns:
        source_file_col = F.col("source_file")
    else:
        source_file_col = F.col("_metadata.file_name")
    loaded_at = F.current_timestamp() if at is None else F.lit(at)
    return df.withColumns(
        {
            "ingestion_timestamp": loaded_at,
            "source_file": source_file_col,
            "layer": F.lit(layer),
        }
    )
