"""Run a streaming query over all available data with exactly-once writes.

On restart, Spark replays the in-flight micro-batch. The batch ID is therefore stored in the same
write as the batch's rows, and every writer is idempotent: a replay leaves its table unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.marts.summary import merge_subtotals
from tallyport.runtime import run_concurrently, session_settings
from tallyport.sources.stored_table import StoredTable

BATCH_ID = "batch_id"

# Takes a micro-batch and its batch ID, and writes the batch to a table.
BatchWriter = Callable[[DataFrame, int], Any]


def write_stream_to_tables(
    stream: DataFrame,
    checkpoint: str,
    writers: Mapping[StoredTable, BatchWriter],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass each new micro-batch of ``stream`` to every table's writer, and stop once caught up.

    ``settings`` are SQL settings that apply to this stream only. If no data has arrived yet, the
    tables are created empty.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for table in writers:
            _validate_checkpoint_continuity(table, stream_id, batch_id)
        writes = [partial(write, batch_df, batch_id) for write in writers.values()]
        run_concurrently(batch_df.sparkSession, *writes)
        for table in writers:
            table.sign(**table.receipt() | {"stream_id": stream_id})

    with session_settings(stream.sparkSession, settings or {}):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start(checkpointLocation=checkpoint)
        )
    query.awaitTermination()

    for table, write in writers.items():
        if not table.folder.names():
            write(stream.sparkSession.createDataFrame([], stream.schema), -1)


def _validate_checkpoint_continuity(
    table: StoredTable, stream_id: str, batch_id: int
) -> None:
    """Raise if the table or its checkpoint was lost. A new checkpoint has a different stream ID."""
    is_table_missing = batch_id > 0 and not table.folder.names()
    if is_table_missing or table.receipt().get("stream_id", stream_id) != stream_id:
        raise RuntimeError(
            f"{table.path} does not continue with batch {batch_id} of stream {stream_id}:"
            " a table and its checkpoint must be kept or reset together."
        )


def append(table: StoredTable) -> BatchWriter:
    """Return a writer that stores each micro-batch in its own partition."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(
            batch_df.withColumn(BATCH_ID, F.lit(batch_id)), BATCH_ID, [batch_id]
        )

    return write


def make_accumulating_writer(
    table: StoredTable,
    aggregate: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
) -> BatchWriter:
    """Return a writer that aggregates each batch and adds its sums and counts to the stored totals."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate(batch_df)
        if table.exists():
            existing_df = table.read()
            if not existing_df.filter(F.col(BATCH_ID) == batch_id).isEmpty():
                # Evaluate the replayed batch anyway, or the streaming state will not be updated.
                batch_df.write.format("noop").mode("append").save()
                return
            totals_df = merge_subtotals(
                totals_df, existing_df.drop(BATCH_ID), group_keys
            )
        table.replace(totals_df.withColumn(BATCH_ID, F.lit(batch_id)))

    return write
