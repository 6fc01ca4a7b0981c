"""Publish stored tables to the catalog for dashboards and SQL users."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.sources.files import unused_name
from tallyport.sources.stored_table import FILE_FORMATS, StoredTable


def publish_table(table: StoredTable, name: str) -> None:
    """Register ``table`` as the external catalog table ``name`` without copying data.

    The catalog table reflects later writes to the folder. An existing entry with a different
    schema or location stays in place until a staging table is ready, and is restored if the swap
    fails.
    """
    catalog = table.spark.catalog
    if not catalog.tableExists(name):
        _create(table, name)
        return
    if catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; replacing it could delete data."
        )
    catalog.refreshTable(name)
    current = table.spark.table(name)
    stored = table.read()
    if current.dtypes == stored.dtypes and set(current.inputFiles()) == set(
        stored.inputFiles()
    ):
        return

    database, dot, _ = name.rpartition(".")
    staging, backup = (
        database + dot + unused_name("tallyport_publishing") for _ in range(2)
    )
    _create(table, staging)
    _rename(table.spark, name, backup)
    try:
        _rename(table.spark, staging, name)
    except Exception:
        _rename(table.spark, backup, name)
        table.spark.sql(f"DROP TABLE {staging}")
        raise
    table.spark.sql(f"DROP TABLE {backup}")


def _create(table: StoredTable, name: str) -> None:
    catalog = table.spark.catalog
    is_file_format = table.fmt in FILE_FORMATS
    catalog.createTable(name, path=table.folder.uri(), source=table.fmt)
    if is_file_format and any(entry.is_folder for entry in table.folder.entries()):
        catalog.recoverPartitions(name)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": old, "new": new},
    )


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """Read a published table by catalog name. This is the source for all dashboard widgets."""
    return spark.table(name)


def generate_unique_table_name(prefix: str = "trade_summary") -> str:
    """Generate a unique catalog name so a one-off run does not affect existing tables."""
    return unused_name(prefix)
