"""Upsert daily drops into a table of current records, so that corrections replace old rows."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.drops.corrections import (
    RECENCY_COLUMNS,
    dated,
    get_latest_records,
    filter_non_null_ids,
    unnumbered,
)
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.runtime import (
    limit_partition_size,
    run_concurrently,
    frees_scratch,
    materialize,
)
from tallyport.schema import CONTENT_COLUMNS, DELIVERY_SCHEMA, RECORD_COLUMNS
from tallyport.sources.bucketed_table import BucketedTable
from tallyport.sources.lake import Lake

RECORDS_TABLE = "silver/current_records"
MISSING_ID_TABLE = "quarantine/unnumbered"
EXTRACT_TABLE = "bronze/merged_extract"
MERGED_DROPS_TABLE = "bronze/merged_drops"
WITHDRAWN_FILES_TABLE = "quarantine/withdrawn_files"
WITHDRAWALS_TABLE = "quarantine/withdrawals"

_PAYLOAD_COLUMNS = (*CONTENT_COLUMNS, "source_file")


class RecordTable:
    """Current records, built by upserting the daily drops into the extract on ``record_id``.

    Merged rows are versioned by drop date and line number, and the latest version is kept. Merges
    are therefore idempotent and order-independent: a late-arriving drop never overwrites a newer
    row. The table is bucketed by id and is never shuffled. The bronze layer retains all merged
    input so that a drop can be rolled back.
    """

    def __init__(
        self, lake: Lake, schedule: DropSchedule = DAILY, buckets: int | None = None
    ):
        self._lake, self._schedule = lake, schedule
        self._records = BucketedTable(lake.table(RECORDS_TABLE), "record_id", buckets)

    def load_extract(self, extract: DataFrame) -> None:
        """Overwrite the table with the deduplicated extract and clear the merged drop history."""
        spark = self._lake.spark
        extract = extract.select(*RECORD_COLUMNS)
        empty_drops = self._drops(spark.createDataFrame([], DELIVERY_SCHEMA).limit(0))
        baseline = extract.withColumn("merge_action", F.lit("kept"))
        records = baseline.unionByName(
            empty_drops.drop("arrived_at"), allowMissingColumns=True
        )
        with limit_partition_size(extract):
            run_concurrently(
                spark,
                partial(self._records.replace, records, distinct=True),
                partial(self._lake.table(EXTRACT_TABLE).replace, extract),
                partial(self._lake.table(MERGED_DROPS_TABLE).replace, empty_drops),
            )

    @frees_scratch
    def merge(self, deliveries: DataFrame) -> None:
        """Upsert a batch of drops and quarantine rows with a null ``record_id``."""
        drops = self._not_withdrawn(self._drops(deliveries))
        changes = get_latest_records(filter_non_null_ids(drops), _PAYLOAD_COLUMNS)
        ids = filter_non_null_ids(drops).select("record_id").distinct()
        with self._records.opened() as records:
            current_versions = (
                records.matching(ids)
                .groupBy("record_id")
                .agg(
                    F.max(F.struct(*RECENCY_COLUMNS)).alias("held"),
                    F.max(F.col("merge_action") != "inserted").alias("in_extract"),
                )
            )
            is_newer = F.col("held").isNull() | (
                F.struct(*RECENCY_COLUMNS) > F.col("held")
            )
            # The join reuses the shuffle from get_latest_records.
            newer = changes.join(current_versions, "record_id", "left").filter(is_newer)
            upserts, _, _ = run_concurrently(
                self._lake.spark,
                partial(
                    materialize,
                    newer.select(
                        *changes.columns, _build_merge_action(F.col("in_extract"))
                    ),
                ),
                partial(
                    self._lake.table(MERGED_DROPS_TABLE).append,
                    filter_non_null_ids(drops),
                ),
                partial(self._quarantine, unnumbered(drops)),
            )
            records.replace_keys(upserts, upserts)

    @frees_scratch
    def withdraw(self, files: Collection[str]) -> DataFrame:
        """Roll back the changes from ``files`` and exclude those files from future merges.

        Returns the rollback action for each id whose current row came from one of the files:
        ``reverted`` to another drop, ``restored`` from the extract or ``deleted``. The report is
        also appended to the withdrawals table.
        """
        files_df = self._lake.spark.createDataFrame(zip(files), "source_file string")
        self._lake.table(WITHDRAWN_FILES_TABLE).append(
            self._not_withdrawn(files_df.coalesce(1))
        )
        affected = materialize(
            self._records.read()
            .filter(F.col("source_file").isin(list(files)))
            .select(
                "record_id",
                "merge_action",
                F.col("source_file").alias("withdrawn_file"),
            )
        )
        rollbacks = materialize(self._fallbacks(affected))
        report = rollbacks.select(
            *RECORD_COLUMNS, "drop_date", "withdrawn_file", "rollback_action"
        )
        self._lake.table(WITHDRAWALS_TABLE).append(report)
        replacements = rollbacks.filter(F.col("rollback_action") != "deleted")
        with self._records.opened() as records:
            records.replace_keys(
                affected, replacements.drop("withdrawn_file", "rollback_action")
            )
        return report

    def read(self) -> DataFrame:
        """Return current records, each ``kept`` from the extract, ``updated`` or ``inserted``."""
        return self._records.read().select(*RECORD_COLUMNS, "drop_date", "merge_action")

    def quarantined(self) -> DataFrame:
        """Return the drop rows quarantined for a null ``record_id``."""
        return self._lake.table(MISSING_ID_TABLE).read()

    def _drops(self, deliveries: DataFrame) -> DataFrame:
        return dated(deliveries.select(DELIVERY_SCHEMA.names), self._schedule)

    def _not_withdrawn(self, df: DataFrame) -> DataFrame:
        withdrawn = self._lake.table(WITHDRAWN_FILES_TABLE)
        if not withdrawn.exists():
            return df
        return df.join(withdrawn.read(), "source_file", "left_anti")

    def _quarantine(self, df: DataFrame) -> None:
        table = self._lake.table(MISSING_ID_TABLE)
        if table.exists():
            existing = table.read().join(
                df.select("source_file").distinct(), "source_file"
            )
            df = df.join(existing, ["source_file", "line_no"], "left_anti")
        table.append(df)

    def _fallbacks(self, affected: DataFrame) -> DataFrame:
        def with_rollback_action(df: DataFrame, action: str) -> DataFrame:
            return df.withColumn("rollback_action", F.lit(action))

        drops = self._not_withdrawn(self._lake.table(MERGED_DROPS_TABLE).read())
        latest = materialize(
            get_latest_records(
                drops.join(affected, "record_id", "left_semi"), _PAYLOAD_COLUMNS
            )
        )
        unmatched = affected.join(latest, "record_id", "left_anti")
        originals = self._lake.table(EXTRACT_TABLE).read().join(unmatched, "record_id")
        restored = drop_exact_duplicates(originals).withColumn(
            "merge_action", F.lit("kept")
        )
        deleted = unmatched.filter(F.col("merge_action") == "inserted")
        return (
            with_rollback_action(latest.join(affected, "record_id"), "reverted")
            .unionByName(
                with_rollback_action(restored, "restored"), allowMissingColumns=True
            )
            .unionByName(
                with_rollback_action(deleted, "deleted"), allowMissingColumns=True
            )
        )


def _build_merge_action(in_extract: Column) -> Column:
    return F.when(in_extract, "updated").otherwise("inserted").alias("merge_action")
