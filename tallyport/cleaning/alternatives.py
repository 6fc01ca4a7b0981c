"""Stricter and more fine-grained alternatives to the standard cleaning pipeline."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import repair_records
from tallyport.functions.checks import is_future_year, is_missing
from tallyport.functions.numbers import known
from tallyport.functions.repairs import parse_number
from tallyport.operators.duplicates import (
    deduplicate_with_counts,
    drop_exact_duplicates,
)
from tallyport.operators.joins import null_safe_join
from tallyport.operators.medians import column_medians, group_medians
from tallyport.runtime import (
    run_concurrently,
    frees_scratch,
    materialize,
    temporary_copy,
)
from tallyport.schema import LAST_YEAR
from tallyport.sources.lake import Lake
from tallyport.sources.stored_table import require_row_count

UNUSABLE_TABLE = "quarantine/unusable_records"


def dedupe_repaired(raw: DataFrame) -> DataFrame:
    """Deduplicate after repair, merging rows that differ only in repairable errors.

    ``raw_rows`` counts the input rows merged into each output row. ``raw_variants`` counts the
    distinct ones, which is how many times the record appears after standard cleaning.
    """
    return (
        repair_records(deduplicate_with_counts(raw))
        .groupBy(*raw.columns)
        .agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("raw_variants"))
    )


@frees_scratch
def fill_from_peers(raw: DataFrame) -> DataFrame:
    """Impute missing amounts with the exact median of the most specific group that has data.

    Uses the median by country and category, falling back to the category median and then the
    global median. ``fill_level`` records the source of each amount.
    """
    columns = ["record_id", "country", "year", "product_category"]
    repaired = materialize(
        repair_records(drop_exact_duplicates(raw).select(*columns, "export_value_usd"))
    )
    keys_by_level = {
        "country_category": ["country", "product_category"],
        "category": ["product_category"],
    }
    global_medians, *level_medians = run_concurrently(
        raw.sparkSession,
        partial(column_medians, repaired, ["export_value_usd"]),
        *[
            partial(group_medians, repaired, keys, "export_value_usd", level)
            for level, keys in keys_by_level.items()
        ],
    )

    missing = repaired.filter(is_missing("export_value_usd"))
    for keys, medians in zip(keys_by_level.values(), level_medians):
        missing = null_safe_join(missing, medians, keys, "left")
    missing = missing.withColumn(
        "table", F.lit(global_medians["export_value_usd"]).cast("double")
    )
    levels = [*keys_by_level, "table"]
    fill_level = F.coalesce(
        *[F.when(F.col(level).isNotNull(), level) for level in levels]
    )
    imputed = missing.select(
        *columns,
        F.coalesce(*levels).alias("export_value_usd"),
        F.coalesce(fill_level, F.lit("none")).alias("fill_level"),
    )
    reported = repaired.filter(known("export_value_usd").isNotNull())
    return reported.withColumn("fill_level", F.lit("reported")).unionByName(imputed)


def quarantine_reasons(max_year: int = LAST_YEAR) -> Column:
    """Return a raw record's comma-separated validation failures, or null if it is valid."""

    def is_blank(name: str) -> Column:
        return F.col(name).isNull() | (F.trim(name) == "")

    checks = {
        "no_country": is_blank("country"),
        "bad_year": F.col("year").isNull() | is_future_year(max_year=max_year),
        "no_category": is_blank("product_category"),
        "no_value": is_missing("export_value_usd"),
        "no_quantity": parse_number("quantity").isNull(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    return F.nullif(reasons, F.lit(""))


def build_strict_silver(
    raw: DataFrame, lake: Lake, max_year: int = LAST_YEAR
) -> DataFrame:
    """Overwrite silver with valid records, without imputation, and quarantine the rest unmodified.

    Returns the repaired rows of both tables with their ``status`` and ``reasons``.
    """
    deduplicated = drop_exact_duplicates(raw)
    is_valid = F.col("reasons").isNull()
    with temporary_copy(
        deduplicated.withColumn("reasons", quarantine_reasons(max_year))
    ) as validated:
        quarantined, distinct_count = run_concurrently(
            lake.spark,
            lambda: lake.table(UNUSABLE_TABLE).replace(validated.filter(~is_valid)),
            validated.count,
        )
        accepted = lake.silver.replace(
            repair_records(validated.filter(is_valid).drop("reasons"))
        )
    require_row_count(accepted, distinct_count - quarantined.count())
    combined = accepted.withColumn("status", F.lit("accepted")).unionByName(
        repair_records(quarantined).withColumn("status", F.lit("quarantined")),
        allowMissingColumns=True,
    )
    return combined.select(*raw.columns, "status", "reasons")
