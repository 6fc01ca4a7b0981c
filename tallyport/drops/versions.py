"""Transaction version history as a type 2 slowly changing dimension (SCD2).

Each id's rows are ordered by drop date and line number. A row starts a new version if it is the
first or differs from the previous row. A version is valid until the next version's drop date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyport.drops.corrections import RECENCY_COLUMNS
from tallyport.runtime import materialize
from tallyport.schema import CONTENT_COLUMNS


def build_version_history(drops: DataFrame, max_window_rows: int = 50_000) -> DataFrame:
    """Return one row per record id and version from materialized ``drops`` with a ``drop_date``.

    Hot keys (ids with more than ``max_window_rows`` rows) are processed in chunks of that many
    lines, so no single task has to sort all of a key's rows. Chunking does not change the result.
    """
    rows = drops.select(
        "record_id", *RECENCY_COLUMNS, F.struct(*CONTENT_COLUMNS).alias("content")
    )
    counts = rows.groupBy("record_id").count().filter(F.col("count") > max_window_rows)
    hot_keys = materialize(counts.select("record_id"))
    versions = _build_versions_single_window(
        rows.join(hot_keys, "record_id", "left_anti")
    )
    if not hot_keys.isEmpty():
        hot_rows = rows.join(hot_keys, "record_id", "left_semi")
        versions = versions.unionByName(
            _build_versions_chunked(hot_rows, max_window_rows)
        )
    return versions.select(
        "record_id",
        F.col("version_no").cast("int"),
        "content.*",
        F.col("drop_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _differs_from_previous(window: WindowSpec) -> Column:
    return ~F.col("content").eqNullSafe(F.lag("content").over(window))


def _build_versions_single_window(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("record_id").orderBy(*RECENCY_COLUMNS)
    version_starts = rows.withColumn("opens", _differs_from_previous(window)).filter(
        "opens"
    )
    return version_starts.select(
        "record_id",
        "drop_date",
        "content",
        F.row_number().over(window).alias("version_no"),
        F.lead("drop_date").over(window).alias("valid_to"),
    )


def _build_versions_chunked(rows: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Number runs of identical rows within each file chunk, then merge across chunk boundaries."""
    chunk_keys = ["record_id", "drop_date", "stretch"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("line_no")
    runs = materialize(
        rows.withColumn("stretch", F.expr(f"line_no DIV {lines_per_chunk}"))
        .withColumn("opens", _differs_from_previous(chunk_window))
        .filter("opens")
        .select(
            *chunk_keys, "content", F.row_number().over(chunk_window).alias("run_no")
        )
    )

    # A chunk's first run is not a new version if it continues the previous chunk's last run.
    id_window = Window.partitionBy("record_id").orderBy("drop_date", "stretch")
    lookahead_window = (
        Window.partitionBy("record_id")
        .orderBy(F.desc("drop_date"), F.desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_versions = F.col("run_count") - F.col("continued")
    chunk_boundaries = (
        runs.groupBy(*chunk_keys)
        .agg(
            F.count("*").alias("run_count"),
            F.min_by("content", "run_no").alias("first"),
            F.max_by("content", "run_no").alias("last"),
        )
        .withColumn(
            "continued",
            F.col("first").eqNullSafe(F.lag("last").over(id_window)).cast("int"),
        )
        .select(
            *chunk_keys,
            "run_count",
            "continued",
            (F.sum(new_versions).over(id_window) - F.col("run_count")).alias("offset"),
            F.min(F.when(new_versions > 0, F.col("drop_date")))
            .over(lookahead_window)
            .alias("next_date"),
        )
    )
    run_no = F.col("run_no")
    valid_to = F.when(run_no < F.col("run_count"), F.col("drop_date")).otherwise(
        F.col("next_date")
    )
    return (
        runs.join(chunk_boundaries, chunk_keys)
        .filter(run_no > F.col("continued"))
        .select(
            "record_id",
            "drop_date",
            "content",
            (F.col("offset") + run_no).alias("version_no"),
            valid_to.alias("valid_to"),
        )
    )
