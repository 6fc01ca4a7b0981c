"""Directory layout of the tables in a data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyport.runtime import new_scratch_path
from tallyport.sources.stored_table import TABLE_KEY, StoredTable

BRONZE_TABLE = "bronze/trade_records"
SILVER_TABLE = "silver/trade_records"
GOLD_TABLE = "gold/trade_summary"


@dataclass(frozen=True)
class Lake:
    """A root path or URI containing ``bronze``, ``silver``, ``gold`` and ``quarantine`` layers."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    @classmethod
    def temporary(cls, spark: SparkSession, fmt: str = "parquet") -> "Lake":
        """Create an empty lake in shared scratch storage that lasts until the application exits."""
        return cls(spark, new_scratch_path(spark, "lake"), fmt)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def table(self, name: str) -> StoredTable:
        """The table stored under ``name``, such as ``gold/kpi_by_country``."""
        layer, _, table_name = name.rpartition("/")
        return StoredTable(
            self.spark, self.path(f"{layer}/{TABLE_KEY}={table_name}"), self.fmt
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path(f"checkpoints/{job_name}")

    @property
    def bronze(self) -> StoredTable:
        """Raw records with ingestion metadata."""
        return self.table(BRONZE_TABLE)

    @property
    def silver(self) -> StoredTable:
        """Deduplicated, cleaned records with missing values imputed."""
        return self.table(SILVER_TABLE)

    @property
    def gold(self) -> StoredTable:
        """Aggregates with one row per country, year and product category."""
        return self.table(GOLD_TABLE)
