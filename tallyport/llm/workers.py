"""Helpers for running vectorized code on Spark's Python workers in size-bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallyport
from tallyport.functions.columns import column
from tallyport.llm import ragged
from tallyport.runtime import new_scratch_path
from tallyport.sources.files import Folder, unused_name

# Vectorized code needs tens of bytes of working memory per byte of input.
SLICE_BYTES = 2 << 20

BatchFunction = Callable[[pa.Array], Sequence]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    package = Path(tallyport.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        folder = Folder(spark, new_scratch_path(spark, "code"))
        name = f"{unused_name('tallyport')}.zip"
        folder.write(name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri(name))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so workers can decode it."""
    return F.make_valid_utf8(column(col_name).cast("string"))


def annotate(
    df: DataFrame, source: Column, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to slices of ``source``.

    ``batch_fn`` returns one array per column. Only ``source`` is sent to the Python workers.
    Existing columns of ``df`` with the same names are overwritten.
    """
    annotated, name = _with_annotation_struct(df, source, batch_fn, schema)
    new_columns = {
        field: F.col(name)[field] for field in annotated.schema[name].dataType.names
    }
    return annotated.withColumns(new_columns).drop(name)


def filter_by_annotation(
    df: DataFrame,
    source: Column,
    batch_fn: BatchFunction,
    schema: str,
    condition: Callable[[Column], Column],
) -> DataFrame:
    """Filter rows by ``condition`` on a struct of the ``annotate`` columns, without adding them."""
    annotated, name = _with_annotation_struct(df, source, batch_fn, schema)
    return annotated.where(condition(F.col(name))).drop(name)


def _with_annotation_struct(
    df: DataFrame, source: Column, batch_fn: BatchFunction, schema: str
) -> tuple[DataFrame, str]:
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def annotation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in bounded_slices(batch):
                arrays = [
                    pa.array(col, field.type)
                    for col, field in zip(batch_fn(values), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    name = unused_name("result")
    # Mark the UDF nondeterministic; otherwise a filter on its result makes Spark evaluate it twice.
    return df.withColumn(name, annotation.asNondeterministic()(source)), name


def task_count(spark: SparkSession, num_parts: int) -> int:
    """Return the task count for round-robin assignment of ``num_parts`` equal-sized work units.

    The default hash partitioning of ``groupBy`` would give some tasks several and others none.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        num_parts, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split texts or id lists into slices that exceed ``limit`` bytes by at most one value."""
    is_list = pa.types.is_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values)
    byte_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (
        4 if is_list else 1
    )
    starts = ragged.run_starts(ragged.offsets(byte_sizes)[:-1] // limit)
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
