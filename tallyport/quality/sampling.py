"""Stratified sampling of raw records for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.repairs import normalize_country
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.operators.ranking import get_top_n_per_group


def sample_per_country(raw: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample ``size`` distinct rows per country, so that low-volume countries are represented.

    The rows with the smallest seeded hashes are selected, so the sample depends only on row
    contents, not on ordering, partitioning or duplicate counts.
    """
    columns = [column(name) for name in raw.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    deduplicated = drop_exact_duplicates(raw).withColumn("stratum", normalize_country())
    sample = get_top_n_per_group(
        deduplicated, ["stratum"], [row_hash, *columns], size, "sample_no"
    )
    counts = deduplicated.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    return sample.join(counts, "stratum").select(
        "stratum", "sample_no", "stratum_rows", *columns
    )
