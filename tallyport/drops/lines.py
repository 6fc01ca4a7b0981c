"""Parse and validate raw CSV lines against the header of their source file.

``lines`` has ``source_file``, ``line_no`` and ``line_text``. Lines are validated independently, so
even a file that contains most of the data is distributed across tasks.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyport.functions.csv_fields import (
    INFERRED_TYPES,
    has_open_quote,
    header_names,
    narrowest_type_index,
    split_fields,
    typed_field,
    unquote,
)
from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.runtime import run_concurrently
from tallyport.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tallyport.sources.lake import Lake
from tallyport.sources.stored_table import require_row_count

REJECTED_LINES_TABLE = "quarantine/rejected_lines"


def infer_column_types(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each file.

    Types are inferred per file in a single pass, including malformed lines. This reveals
    where a single dirty value would widen a numeric column to string.
    """
    keys = ["source_file", "position"]
    exploded_fields = F.posexplode(split_fields("line_text")).alias("position", "field")
    widest_types = (
        lines.select("source_file", exploded_fields)
        .select(*keys, unquote(F.col("field")).alias("text"))
        .groupBy(*keys)
        .agg(F.max(narrowest_type_index(F.col("text"))).alias("widest"))
    )
    header_columns = listing.select(
        F.col("file_name").alias("source_file"),
        F.posexplode(header_names("header_line")).alias("position", "column_name"),
    ).join(lines.select("source_file").distinct(), "source_file")
    data_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.col("widest")), F.lit("string")
    )
    return header_columns.join(widest_types, keys, "left").select(
        "source_file",
        (F.col("position") + 1).alias("column_position"),
        "column_name",
        data_type.alias("data_type"),
    )


def _get_header_layouts(listing: DataFrame) -> DataFrame:
    """Return the field count (``width``) and record column ``positions`` per file with a header."""
    names = header_names("header_line")
    positions = F.transform(
        F.lit(list(RECORD_COLUMNS)), lambda name: F.array_position(names, name)
    )
    return listing.filter(F.col("header_line").isNotNull()).select(
        F.col("file_name").alias("source_file"),
        "arrived_at",
        F.size(names).alias("width"),
        positions.cast("array<int>").alias("positions"),
    )


def _with_record_columns(lines_with_layout: DataFrame) -> DataFrame:
    """Split each line and add every record column, both typed and as raw ``<name>_text``.

    Expects lines joined with the output of ``_get_header_layouts``. Each step reuses the previous
    step's columns, so a line is split only once.
    """
    text_columns = {
        f"{name}_text": unquote(F.get("fields", F.col("positions")[index] - 1))
        for index, name in enumerate(RECORD_COLUMNS)
    }
    typed_columns = {
        field.name: typed_field(f"{field.name}_text", field.dataType)
        for field in RECORD_SCHEMA
    }
    split_lines = lines_with_layout.withColumn("fields", split_fields("line_text"))
    return split_lines.withColumns(text_columns).withColumns(typed_columns)


def validate_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the typed record columns and the first rejection ``reason``, if any, to each line.

    Only the line's format is validated. Values such as negative amounts and future years are
    accepted here and left to the data quality rules.
    """
    cast_failures = [
        (F.col(f"{field.name}_text") != "") & F.col(field.name).isNull()
        for field in RECORD_SCHEMA
        if isinstance(field.dataType, NumericType)
    ]
    reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.trim("line_text") == "", "blank")
        .when(has_open_quote("line_text"), "open_quote")
        .when(F.size("fields") < F.col("width"), "too_few_fields")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
        .when(reduce(operator.or_, cast_failures), "bad_number")
    )
    parsed = _with_record_columns(
        lines.join(_get_header_layouts(listing), "source_file", "left")
    )
    # The explode blocks predicate pushdown, which would otherwise split the line once per field.
    reason_column = F.explode(F.array(reason)).alias("reason")
    return parsed.select(*lines.columns, *RECORD_COLUMNS, reason_column)


def parse_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Parse every non-blank line into a record on a best-effort basis.

    Each record gets its file's ``arrived_at``. Files with no header in ``listing`` are skipped.
    """
    lines_with_layout = lines.filter(F.trim("line_text") != "").join(
        _get_header_layouts(listing), "source_file"
    )
    lineage_columns = [*lines.drop("line_text").columns, "arrived_at"]
    return _with_record_columns(lines_with_layout).select(
        *lineage_columns, *RECORD_COLUMNS
    )


def load_valid_lines(lines: DataFrame, listing: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite bronze with the well-formed lines; quarantine and return the malformed ones.

    Fails unless the accepted and rejected row counts add up to the input count.
    """
    validated = validate_lines(lines, listing)
    is_valid = F.col("reason").isNull()
    malformed = validated.filter(~is_valid).drop(*RECORD_COLUMNS)
    rejected, line_count = run_concurrently(
        lake.spark,
        lambda: lake.table(REJECTED_LINES_TABLE).replace(malformed),
        lines.count,
    )
    accepted = add_ingestion_metadata(
        validated.filter(is_valid).drop("line_text", "reason")
    )
    require_row_count(lake.bronze.replace(accepted), line_count - rejected.count())
    return rejected
