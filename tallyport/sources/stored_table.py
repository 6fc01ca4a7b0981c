"""Path-based tables in which any reader of the format sees exactly the current rows.

Spark's static overwrite clears a folder before writing, so a failed job would destroy the table.
Dynamic *partition* overwrite stages the new files and commits them once all are written. Lake
tables are therefore laid out as partitions of their layer::

    gold/lake_table=trade_summary/part-....parquet

Transactional formats such as Delta use a regular overwrite. In both cases, Spark handles removing
the replaced data. Concurrent writes to a table are not supported.
"""

import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.runtime import temporary_copy
from tallyport.sources.files import Folder

FILE_FORMATS = ("parquet", "orc", "avro", "json")
TABLE_KEY = "lake_table"

_RECEIPT = "_receipt.json"
# Files split only at row group boundaries, so the row group size is the minimum input per task.
_ROW_GROUP_BYTES = 8 << 20
_ROW_GROUP_OPTIONS = {"parquet": "parquet.block.size", "orc": "orc.stripe.size"}


class RowCountMismatch(RuntimeError):
    """Raised when the output row count does not match the input row count."""


def require_row_count(df: DataFrame, expected_count: int) -> None:
    """Raise ``RowCountMismatch`` unless ``df`` has exactly ``expected_count`` rows."""
    if (actual_count := df.count()) != expected_count:
        raise RowCountMismatch(f"Wrote {actual_count} rows, expected {expected_count}.")


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the entire layer at ``path``, so reruns are idempotent.

    Existing data is kept until ``df`` is fully computed, so ``df`` may read from it. Outside a
    lake, this requires an extra write to a temporary location.
    """
    folder = Folder(df.sparkSession, path)
    (parent, _, name), files_before = folder.path.rpartition("/"), folder.names()
    if fmt in FILE_FORMATS and (
        table_match := re.fullmatch(rf"{TABLE_KEY}=(\w+)", name, re.ASCII)
    ):
        _overwrite(_add_table_partition_key(df, table_match[1]), parent, fmt, TABLE_KEY)
        if folder.names() == files_before:
            _overwrite(_build_empty_df(df), folder.path, fmt)
    elif fmt in FILE_FORMATS and files_before:
        with temporary_copy(df) as staged_df:
            _overwrite(staged_df, folder.path, fmt)
    else:
        _overwrite(df, folder.path, fmt)
    invalidate_file_listings(df.sparkSession)


def read_layer(
    spark: SparkSession, path: str, fmt: str = "parquet", **options: Any
) -> DataFrame:
    """Read the layer at ``path``."""
    return spark.read.load(str(path), format=fmt, **options)


def invalidate_file_listings(spark: SparkSession) -> None:
    """Invalidate the session's cached file listings for catalog tables after an overwrite."""
    spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


class StoredTable:
    """A path-based table in any format supported by the cluster."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return any(self.folder.entries())

    def read(self, **options: Any) -> DataFrame:
        """Read the current rows. The DataFrame is valid only until they are overwritten."""
        if not self.folder.names():
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return read_layer(self.spark, self.path, self.fmt, **options)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, clear its commit metadata and read it back."""
        write_layer(df, self.path, self.fmt)
        if self.receipt():
            self.sign()
        return self.read(schema=df.schema) if self.fmt in FILE_FORMATS else self.read()

    def append(self, df: DataFrame) -> None:
        """Append ``df``, whose schema must match that of the table."""
        if self.exists() and (stored := self.read()).dtypes != df.dtypes:
            new_schema = df.schema.simpleString()
            raise ValueError(
                f"{self.path} holds {stored.schema.simpleString()}, not {new_schema}."
            )
        df.write.save(self.path, self.fmt, "append")

    def replace_partitions(
        self, df: DataFrame, key: str, values: Iterable[Any] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        Partitions listed in ``values`` (dates or numbers) are truncated if ``df`` has no rows for
        them. Truncation is supported only for plain file formats.
        """
        files_before = {
            name: self.folder.names(name) for name in (f"{key}={v}" for v in values)
        }
        _overwrite(df, self.path, self.fmt, key)
        for name, files in files_before.items():
            is_unchanged = self.fmt in FILE_FORMATS and self.folder.names(name) == files
            # An empty table gets one empty partition to preserve its schema.
            if is_unchanged and (files or not self.exists()):
                _overwrite(
                    _build_empty_df(df.drop(key)), f"{self.path}/{name}", self.fmt
                )

    def sign(self, **metadata: Any) -> None:
        """Write commit metadata to a sidecar file so a restarted job can detect completed work."""
        self.folder.write(_RECEIPT, json.dumps(metadata).encode())

    def receipt(self) -> dict[str, Any]:
        """Return the current commit metadata, or an empty dict if the job did not write any."""
        has_metadata = self.folder.has(_RECEIPT)
        return json.loads(has_metadata and self.folder.first_line(_RECEIPT) or "{}")


def _overwrite(df: DataFrame, path: str, fmt: str, *partition_keys: str) -> None:
    options = (
        {"partitionOverwriteMode": "dynamic"}
        if partition_keys
        else {"overwriteSchema": True}
    )
    if fmt in _ROW_GROUP_OPTIONS:
        options[_ROW_GROUP_OPTIONS[fmt]] = _ROW_GROUP_BYTES
    df.write.partitionBy(*partition_keys).save(path, fmt, "overwrite", **options)


def _add_table_partition_key(df: DataFrame, table: str) -> DataFrame:
    """Add the table name as a partition key that the optimizer recognizes as constant.

    Otherwise, every task buffers and sorts all its rows by the key before writing. Spark stops
    recognizing the constant if it is pushed down into the branches of a union, so ``observe`` is
    used as a pushdown barrier.
    """
    return df.observe(f"{TABLE_KEY}={table}", F.count("*")).withColumn(
        TABLE_KEY, F.lit(table)
    )


def _build_empty_df(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df``.

    Dynamic overwrite commits no partition for an empty result, so it must be written separately.
    """
    return df.sparkSession.createDataFrame([], df.schema).limit(0)
