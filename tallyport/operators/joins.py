"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.columns import column


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with ``groupBy`` equality semantics: null equals null and NaN equals NaN."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
