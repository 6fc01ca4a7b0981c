"""A bronze table with schema evolution, preserving columns that are added or renamed upstream."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.csv_fields import header_names, split_fields, unquote
from tallyport.functions.repairs import spelling
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import LINEAGE_COLUMNS
from tallyport.sources.lake import Lake

FIELDS_TABLE = "bronze/delivered_fields"
HEADERS_TABLE = "bronze/delivered_headers"

_ESCAPE_PREFIX = "sent_"
_COVERAGE_SCHEMA = (
    "drop_date date, column_name string, first_seen date, in_header boolean,"
    " row_count bigint, value_count bigint, min_text string, max_text string"
)


class EvolvingBronze:
    """Drops partitioned by date, with a string column for every header name seen so far.

    Names are lowercased and trimmed. Empty names are ignored, and duplicate names resolve to the
    first occurrence. Names that collide with lineage columns are prefixed with ``sent_``.
    """

    def __init__(self, lake: Lake, schedule: DropSchedule = DAILY):
        self._schedule = schedule
        self._fields = lake.table(FIELDS_TABLE)
        self._headers = lake.table(HEADERS_TABLE)

    @frees_scratch
    def load(self, lines: DataFrame, listing: DataFrame, batches: int = 1) -> None:
        """Load each listed drop that has a non-blank line, overwriting its date partition."""
        lines = lines.filter(F.trim("line_text") != "")
        listed_files = listing.select(
            F.col("file_name").alias("source_file"),
            self._schedule.drop_date("file_name").alias("drop_date"),
            F.transform(header_names("header_line"), spelling).alias("names"),
        )
        non_empty_files = lines.select("source_file").distinct()
        files = materialize(listed_files.dropna().join(non_empty_files, "source_file"))
        headers = sorted(files.select("drop_date", "names").collect())
        for batch in batched(headers, max(1, math.ceil(len(headers) / batches))):
            batch_files = files.filter(
                F.col("drop_date").between(batch[0].drop_date, batch[-1].drop_date)
            )
            names = list(
                dict.fromkeys(name for header in batch for name in header.names if name)
            )
            self._fields.replace_partitions(
                _parse_lines_to_columns(lines, batch_files, names), "drop_date"
            )
            self._note_headers(batch_files.select("drop_date", "names"))

    def read(self) -> DataFrame:
        """Return all loaded rows, with nulls for columns missing from their source file."""
        return self._fields.read(mergeSchema=True)

    def coverage(self) -> DataFrame:
        """Return header presence and value statistics for each loaded date and column."""
        spark, names = self._fields.spark, []
        if self._headers.exists():
            distinct_names = self._headers.read().select(F.explode("names")).distinct()
            names = [name for (name,) in distinct_names.collect() if name]
        if not names:
            return spark.createDataFrame([], _COVERAGE_SCHEMA)

        profiles = F.array(*map(_build_column_profile, names)).alias("columns")
        daily_profiles = self.read().groupBy("drop_date").agg(profiles)
        in_header = F.array_contains("names", F.col("column_name"))
        seen_date = F.when(in_header, F.col("drop_date"))
        first_seen = F.min(seen_date).over(Window.partitionBy("column_name"))
        return (
            daily_profiles.join(self._headers.read(), "drop_date")
            .select("drop_date", "names", F.inline("columns"))
            .withColumns({"in_header": in_header, "first_seen": first_seen})
            .select(spark.createDataFrame([], _COVERAGE_SCHEMA).columns)
        )

    def _note_headers(self, headers: DataFrame) -> None:
        if self._headers.exists():
            headers = headers.union(
                self._headers.read().join(headers, "drop_date", "left_anti")
            )
        self._headers.replace(headers.coalesce(1))


def _escape_column_name(name: str) -> str:
    return (
        _ESCAPE_PREFIX + name
        if name in LINEAGE_COLUMNS or name.startswith(_ESCAPE_PREFIX)
        else name
    )


def _parse_lines_to_columns(
    lines: DataFrame, files: DataFrame, names: Sequence[str]
) -> DataFrame:
    target_names = F.lit(list(names)).cast("array<string>")
    positions = F.transform(
        target_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    with_positions = lines.join(files.withColumn("positions", positions), "source_file")
    raw_values = (
        unquote(F.get("fields", F.col("positions")[i])) for i in range(len(names))
    )
    values = [
        F.nullif(raw, F.lit("")).alias(_escape_column_name(n))
        for raw, n in zip(raw_values, names)
    ]
    with_fields = with_positions.withColumn("fields", split_fields("line_text"))
    return add_ingestion_metadata(
        with_fields.select("source_file", "line_no", "drop_date", *values)
    )


def _build_column_profile(name: str) -> Column:
    value = column(_escape_column_name(name))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        F.min(value).alias("min_text"),
        F.max(value).alias("max_text"),
    )
