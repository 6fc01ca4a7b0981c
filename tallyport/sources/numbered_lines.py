"""Read delivered files with line numbers, without forcing a whole file through a single task.

Line numbers determine the order of corrections within a drop and help senders locate rejected
lines. Spark divides a large file into input splits that expose only their byte offset, so lines are
numbered within each split and then offset by the line count of the preceding splits.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyport.runtime import materialize
from tallyport.sources.files import Folder, escape_glob_path

_INPUT_SPLIT_KEYS = ["source_file", "path", "offset"]


def read_lines(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Return ``source_file``, ``line_no`` and ``line_text`` for the named files (default: all).

    The header counts as line 1 and is excluded. A folder of part files is numbered as if the parts
    were concatenated in name order under a single header.
    """
    source_dir = Folder(spark, folder)
    names = [entry.name for entry in source_dir.entries()] if names is None else names
    text_df = spark.read.text(
        [escape_glob_path(folder, name) for name in names], recursiveFileLookup=True
    )
    # IDs are consecutive within a split. Materialize them so the aggregation and join agree.
    lines = materialize(
        text_df.select(
            source_dir.scanned_entry().alias("source_file"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line_text"),
        )
    )
    first_id = F.min("id") + (F.col("offset") == 0).cast("int")
    file_window = Window.partitionBy("source_file").orderBy("path", "offset")
    split_stats = (
        lines.groupBy(*_INPUT_SPLIT_KEYS)
        .agg(first_id.alias("first_id"), (F.max("id") - first_id + 1).alias("lines"))
        .withColumn("first_line", 2 + F.sum("lines").over(file_window) - F.col("lines"))
    )
    index_in_split = F.col("id") - F.col("first_id")
    return (
        lines.join(materialize(split_stats), _INPUT_SPLIT_KEYS)
        .filter(index_in_split >= 0)
        .select(
            "source_file",
            (F.col("first_line") + index_in_split).alias("line_no"),
            "line_text",
        )
    )
