"""Schemas and business constants for trade records."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A raw transaction as reported. Quantity is a string because values can include units.
RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("year", IntegerType()),
        StructField("product_category", StringType()),
        StructField("export_value_usd", DoubleType()),
        StructField("quantity", StringType()),
        StructField("growth_rate_pct", DoubleType()),
        StructField("description", StringType()),
    ]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
CONTENT_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "record_id")

# A record from a daily drop, with its source file, line number and arrival time.
DELIVERY_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *RECORD_SCHEMA.fields,
    ]
)

# An unparsed data line from a source file; the header is line 1.
LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# A file in the landing directory. An empty file has no header line.
LISTING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("header_line", StringType()),
    ]
)

# A row in the reference table of official country names.
REGISTER_SCHEMA = StructType(
    [
        StructField("country_name", StringType()),
        StructField("region", StringType()),
        StructField("income_group", StringType()),
    ]
)

# Lineage metadata columns, ordered so that the earliest delivery sorts first.
LINEAGE_COLUMNS = (
    "arrived_at",
    "drop_date",
    "ingestion_timestamp",
    "source_file",
    "line_no",
    "layer",
)

NUMERIC_COLUMNS = ("export_value_usd", "quantity", "growth_rate_pct")
GOLD_KEYS = ("country", "year", "product_category")

# The reporting period. Later years count as "future" years regardless of the current date.
FIRST_YEAR = 2018
LAST_YEAR = 2024

# A quantity containing this word fails a quality rule, but cleaning strips only the exact suffix.
UNIT_WORD = "units"
UNIT_SUFFIX = " units"

# Placeholder for a missing country, and for a missing category when none is available to impute.
UNKNOWN = "Unknown"

# Maximum rank error of a median used for imputation, as a fraction of the value count.
DEFAULT_RANK_ERROR = 0.01
