"""The standard cleaning pipeline for trade records.

Order matters: deduplicate, repair, impute, standardize. Duplicates are dropped first so they do not
bias the fill values; rows that only become identical in later steps are all kept. Medians are
computed on repaired numbers, but the category mode is computed on the raw labels.

Each step after deduplication applies only to the columns present in the DataFrame, so a job can
prune unused columns once the rows are distinct.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.numbers import positive
from tallyport.functions.repairs import (
    normalize_country,
    normalize_label,
    parse_number,
    repair_sign,
)
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.imputation import compute_mode, fill_constant
from tallyport.operators.medians import column_medians
from tallyport.runtime import limit_partition_size, run_concurrently, materialize
from tallyport.schema import DEFAULT_RANK_ERROR, NUMERIC_COLUMNS

# Maps each column name to its imputation value.
FillValues = Mapping[str, Any]


def _apply_column_rules(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    return df.withColumns(
        {name: rules[name](F.col(name)) for name in df.columns if name in rules}
    )


def repair_numbers(records: DataFrame) -> DataFrame:
    """Parse quantities, take the absolute value of amounts, and cast all three measures to double.

    Negative quantities and growth rates are preserved.
    """
    rules = {
        "quantity": parse_number,
        "export_value_usd": lambda amount: repair_sign(amount.try_cast("double")),
        "growth_rate_pct": lambda growth: growth.try_cast("double"),
    }
    return _apply_column_rules(records, rules)


def standardize_text(records: DataFrame) -> DataFrame:
    """Normalize country names, defaulting to ``Unknown`` if missing, and trim categories."""
    return _apply_column_rules(
        records, {"country": normalize_country, "product_category": normalize_label}
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Apply all row-level repairs without imputing numeric values or categories."""
    return standardize_text(repair_numbers(records))


def with_unit_value(records: DataFrame) -> DataFrame:
    """Repair raw records and add ``unit_value`` where amount and quantity are both positive."""
    unit_value = positive("export_value_usd") / positive("quantity")
    return repair_records(records).withColumn("unit_value", unit_value)


def fit_fills(
    repaired: DataFrame, rank_error: float = DEFAULT_RANK_ERROR
) -> FillValues:
    """Compute numeric column medians and the category mode from materialized, repaired rows."""
    numeric_cols = [name for name in NUMERIC_COLUMNS if name in repaired.columns]
    categorical_cols = [
        name for name in ("product_category",) if name in repaired.columns
    ]
    medians, modes = run_concurrently(
        repaired.sparkSession,
        lambda: column_medians(repaired, numeric_cols, rank_error),
        lambda: {name: compute_mode(repaired, name) for name in categorical_cols},
    )
    return medians | modes


def finish_cleaning(repaired: DataFrame, fills: FillValues) -> DataFrame:
    """Impute missing values and standardize text in the output of ``repair_numbers``."""
    return standardize_text(fill_constant(repaired, fills))


def materialize_distinct_repaired(
    raw: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Deduplicate raw rows, select ``columns``, repair numeric values and materialize the result.

    Fitting and imputation both read the result. Materializing it avoids repeating the
    deduplication, the only cleaning step that shuffles the full dataset.
    """
    with limit_partition_size(raw):
        return materialize(repair_numbers(drop_exact_duplicates(raw).select(*columns)))


def clean_records(
    raw: DataFrame,
    columns: Sequence[str] = ("*",),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Clean raw records and return the selected ``columns``; ``rank_error=0`` uses exact medians.

    Deduplication compares all columns of ``raw``, regardless of which are selected.
    """
    repaired = materialize_distinct_repaired(raw, columns)
    return finish_cleaning(repaired, fit_fills(repaired, rank_error))
