"""Bucketed tables that support joins and upserts without shuffling the stored rows.

Each Spark bucket is stored in its own partition, so an upsert rewrites only the affected buckets.
Rows with a null key go to a separate partition and are excluded from joins.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.skew import is_crowded
from tallyport.sources.catalog import quote_sql_string
from tallyport.sources.files import unused_name
from tallyport.sources.stored_table import StoredTable

_BUCKET_COLUMN = "bucket"
_NULL_KEY_BUCKET = -1
# Every upsert rewrites the affected buckets, so a high compression ratio saves I/O each time.
_CODEC = "zstd"


class BucketedTable:
    """A Parquet table bucketed by ``key``.

    ``buckets`` sets the bucket count when the table is created. It defaults to the session's
    shuffle partition count; aim for a few hundred megabytes per bucket.
    """

    def __init__(self, table: StoredTable, key: str, buckets: int | None = None):
        self.stored = StoredTable(table.spark, table.path, "parquet")
        self._spark = table.spark
        self._key = key
        self._buckets = buckets

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return "buckets" in self.stored.receipt()

    def read(self) -> DataFrame:
        """Read all rows with a non-bucketed scan, which Spark splits by size."""
        return self.stored.read(schema=self.stored.receipt().get("columns")).drop(
            _BUCKET_COLUMN
        )

    def replace(self, df: DataFrame, distinct: bool = False) -> None:
        """Overwrite the table with ``df``, deduplicating it if ``distinct`` is set."""
        num_buckets = self._buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        with self._catalog_name() as name:
            buckets = Buckets(self.stored, name, self._key, num_buckets)
            bucketed_df = (
                buckets.dealt_without_copies(df) if distinct else buckets.dealt(df)
            )
            bucketed_df.write.bucketBy(num_buckets, self._key).saveAsTable(
                name,
                "parquet",
                "overwrite",
                _BUCKET_COLUMN,
                path=self.stored.folder.uri(),
                partitionOverwriteMode="static",
                compression=_CODEC,
            )
        self.stored.sign(buckets=num_buckets, columns=df.schema.toNullable().toDDL())

    @contextmanager
    def opened(self) -> Iterator["Buckets"]:
        """Temporarily register the table in the catalog and yield its ``Buckets``.

        Spark reads bucketing metadata only from the catalog.
        """
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.stored.path}.")
        metadata = self.stored.receipt()
        with self._catalog_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({metadata['columns']}, {_BUCKET_COLUMN} int) USING parquet"
                f" OPTIONS (partitionOverwriteMode 'dynamic', compression '{_CODEC}')"
                f" PARTITIONED BY ({_BUCKET_COLUMN})"
                f" CLUSTERED BY ({self._key}) INTO {metadata['buckets']} BUCKETS"
                f" LOCATION {quote_sql_string(self.stored.folder.uri())}"
            )
            self._spark.catalog.recoverPartitions(name)
            yield Buckets(self.stored, name, self._key, metadata["buckets"])

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, keeping its files."""
        name = unused_name("tallyport_buckets")
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


class Buckets:
    """Bucket-aware operations on a ``BucketedTable`` registered in the catalog."""

    def __init__(self, table: StoredTable, name: str, key: str, count: int):
        self._stored = table
        self._name = name
        self._key = key
        self._count = count

    def rows(self) -> DataFrame:
        """Return the rows with a non-null key."""
        return (
            self._scan()
            .filter(F.col(_BUCKET_COLUMN) != _NULL_KEY_BUCKET)
            .drop(_BUCKET_COLUMN)
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so a join does not shuffle the table."""
        return df.repartition(self._count, self._key)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``."""
        return self.rows().join(
            self.aligned(keys_df.select(self._key)), self._key, "left_semi"
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign buckets and rebalance for writing: one task per bucket, or several if skewed."""
        return df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )

    def dealt_without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and distribute it by bucket, as ``dealt`` does.

        Duplicates share a bucket, so one shuffle does both. Rows with a skewed or null key would
        overload a single task, so they are deduplicated separately first.
        """
        key = F.col(self._key)
        is_skewed = key.isNull() | is_crowded(df, key)
        regular_df = drop_exact_duplicates(self.aligned(df.filter(~is_skewed)))
        skewed_df = self.dealt(drop_exact_duplicates(df.filter(is_skewed)))
        return regular_df.withColumn(_BUCKET_COLUMN, self._bucket()).unionByName(
            skewed_df
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.dealt(df).select(self._scan().columns).write.insertInto(self._name)

    def replace_keys(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace all stored rows matching the distinct keys in ``keys_df`` with ``updates_df``."""
        affected = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        files_before = {bucket: self._files(bucket) for bucket in affected}
        stored_df = self._scan().filter(F.col(_BUCKET_COLUMN).isin(affected))
        unchanged = stored_df.join(
            self.aligned(keys_df.select(self._key)), self._key, "left_anti"
        )
        merged = unchanged.unionByName(self.dealt(updates_df)).select(stored_df.columns)
        merged.write.insertInto(self._name, overwrite=True)

        # Dynamic overwrite skips partitions with no output rows, so truncate those explicitly.
        nulls = ", ".join(["NULL"] * len(updates_df.columns))
        for bucket in affected:
            if files_before[bucket] and self._files(bucket) == files_before[bucket]:
                partition = f"{self._name} PARTITION ({_BUCKET_COLUMN} = {bucket})"
                self._stored.spark.sql(
                    f"INSERT OVERWRITE {partition} SELECT {nulls} WHERE false"
                )

    def _scan(self) -> DataFrame:
        return self._stored.spark.table(self._name)

    def _files(self, bucket: int) -> list[str]:
        return self._stored.folder.names(f"{_BUCKET_COLUMN}={bucket}")

    def _bucket(self) -> Column:
        bucket = F.pmod(F.hash(self._key), F.lit(self._count))
        return F.when(F.col(self._key).isNull(), _NULL_KEY_BUCKET).otherwise(bucket)
