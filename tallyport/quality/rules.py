"""Data quality rule violations by record, country and quantity format."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.checks import (
    has_token,
    is_future_year,
    is_negative,
    record_rules,
)
from tallyport.functions.numbers import sum_or_zero
from tallyport.functions.repairs import normalize_country, parse_number
from tallyport.operators.duplicates import deduplicate_with_counts
from tallyport.schema import GOLD_KEYS, LAST_YEAR, NUMERIC_COLUMNS


def flag_violations(raw: DataFrame, max_year: int = LAST_YEAR) -> DataFrame:
    """Return rows that violate a rule, unchanged, with a flag per rule for the sender to act on."""
    flags = {
        "is_negative_value": is_negative(),
        "is_future_year": is_future_year(max_year=max_year),
        "is_bad_quantity": has_token(),
    }
    return raw.filter(reduce(operator.or_, flags.values())).withColumns(flags)


def score_countries(raw: DataFrame, max_year: int = LAST_YEAR) -> DataFrame:
    """Count duplicates, spelling variants, rule violations and incomplete rows per country.

    A row is incomplete if a column required for reporting is null. ``clean_share`` is the
    fraction of rows that are complete and pass every rule.
    """
    is_incomplete = reduce(operator.or_, map(F.isnull, (*GOLD_KEYS, *NUMERIC_COLUMNS)))
    violations = {**record_rules(max_year), "incomplete_rows": is_incomplete}
    conditions = {
        **violations,
        "clean_rows": ~reduce(operator.or_, violations.values()),
    }
    copies = F.col("copies")
    counts_by_spelling = (
        deduplicate_with_counts(raw)
        .groupBy("country")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(copies - 1).alias("duplicate_rows"),
            *[
                sum_or_zero(F.when(cond, copies)).alias(name)
                for name, cond in conditions.items()
            ],
        )
    )
    return counts_by_spelling.groupBy(normalize_country().alias("country")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("duplicate_rows").alias("duplicate_rows"),
        F.count("country").alias("spelling_count"),
        *[F.sum(name).alias(name) for name in violations],
        (F.sum("clean_rows") / F.sum("row_count")).alias("clean_share"),
    )


def profile_quantity_formats(raw: DataFrame) -> DataFrame:
    """Count the total, flagged and parseable rows for each quantity pattern.

    Each digit sequence is masked as ``9``, so ``1,200 units`` has the pattern ``9,9 units``.
    Values are pre-aggregated so that the regexes run once per distinct value instead of per row.
    """
    row_count = F.col("count")
    pattern = F.regexp_replace("quantity", "[0-9]+", "9").alias("pattern")
    is_parseable = parse_number("quantity").isNotNull()
    return (
        raw.groupBy("quantity")
        .count()
        .groupBy(pattern)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(has_token(), row_count)).alias("flagged_count"),
            sum_or_zero(F.when(is_parseable, row_count)).alias("readable_count"),
            F.min("quantity").alias("example"),
        )
    )
