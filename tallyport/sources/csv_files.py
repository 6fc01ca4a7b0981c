"""Read and write CSV data with a header: a single file or a folder of files with the same one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyport.functions.columns import column
from tallyport.schema import RECORD_COLUMNS, RECORD_SCHEMA

# Quotes are escaped by doubling, not by backslash, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # One malformed line with more fields than this fails the whole job; the default is 20,480.
    "maxColumns": 500_000,
}


def read_raw(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV with a header, inferring types unless ``schema`` is provided.

    Inference requires a full scan, so provide a schema for large inputs. Schema columns are
    matched by name and come first, filled with nulls if missing from the file. Extra columns follow
    as strings. Set ``multiline`` only if values contain newlines, as it makes files unsplittable.
    """
    options = {**CSV_OPTIONS, "multiLine": multiline}
    if schema is None:
        return spark.read.csv(str(path), inferSchema=True, **options)

    header = spark.read.csv(str(path), **options).columns
    dtypes = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    df = spark.read.csv(str(path), schema=file_schema, enforceSchema=False, **options)
    missing_cols = {
        name: F.lit(None).cast(dtypes[name]) for name in dtypes if name not in header
    }
    ordered_cols = [*dtypes, *(name for name in header if name not in dtypes)]
    return df.withColumns(missing_cols).select(*map(column, ordered_cols))


def read_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV of trade records, inferring types only for columns outside the record schema.

    With inference alone, one malformed year would make the year column a string, and a day with
    only numeric quantities would make the quantity column numeric.
    """
    inferred_schema = read_raw(spark, path, multiline=multiline).schema
    fields = [
        RECORD_SCHEMA[f.name] if f.name in RECORD_COLUMNS else f
        for f in inferred_schema
    ]
    return read_raw(spark, path, StructType(fields), multiline)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip through ``read_raw``."""
    df.write.options(**CSV_OPTIONS).csv(str(path))


def infer_schema(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Return each column's 1-based position, name and data type, inferred from all rows."""
    inferred_dtypes = read_raw(spark, path, multiline=multiline).dtypes
    column_structs = [
        F.struct(F.lit(position), F.lit(name), F.lit(data_type))
        for position, (name, data_type) in enumerate(inferred_dtypes, start=1)
    ]
    schema_array = F.array(*column_structs).cast(
        "array<struct<column_position: int, column_name: string, data_type: string>>"
    )
    return spark.tvf.inline(schema_array)
