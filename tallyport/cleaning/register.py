"""Match reported countries against the register of official names.

The joins omit broadcast hints: Spark broadcasts the register if its measured size is small enough,
and otherwise shuffles it and splits the skewed partitions of the largest exporters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.repairs import spelling
from tallyport.operators.fuzzy import fuzzy_join
from tallyport.runtime import materialize


def build_country_lookup(register: DataFrame) -> DataFrame:
    """Deduplicate the register on the ``spelling`` join key, keeping the name that sorts first."""
    entry = F.min(F.struct("country_name", "region", "income_group")).alias("entry")
    by_spelling = register.groupBy(spelling("country_name").alias("spelling")).agg(
        entry
    )
    return by_spelling.select("spelling", "entry.*")


def enrich_countries(records: DataFrame, register: DataFrame) -> DataFrame:
    """Add each record's official country name, region and income group, and flag region conflicts.

    Matching ignores case and surrounding spaces. Unmatched records are kept with their original
    region.
    """
    lookup = materialize(build_country_lookup(register)).withColumnRenamed(
        "region", "official_region"
    )
    joined = records.withColumn("spelling", spelling("country")).join(
        lookup, "spelling", "left"
    )
    has_region_conflict = F.col("region") != F.col("official_region")
    return joined.select(
        "record_id",
        "year",
        "country",
        "country_name",
        F.coalesce("official_region", "region").alias("region"),
        "income_group",
        F.coalesce(has_region_conflict, F.lit(False)).alias("region_conflict"),
    )


def fuzzy_match_countries(
    records: DataFrame, register: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the closest official name within ``max_edits`` for each spelling not in the register.

    ``candidate_count`` is the number of names tied at the minimum edit distance. Values above 1
    indicate an ambiguous match that needs manual review.
    """
    official_names = register.select(
        spelling("country_name").alias("official"), "country_name"
    )
    unmatched = (
        records.filter(F.col("country").isNotNull())
        .groupBy(spelling("country").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .join(official_names, F.col("spelling") == F.col("official"), "left_anti")
        .transform(materialize)
    )
    best_matches = (
        fuzzy_join(
            unmatched.select("spelling"),
            "spelling",
            official_names,
            "official",
            max_edits,
        )
        .groupBy("spelling", "edit_distance")
        .agg(
            F.min("country_name").alias("country_name"),
            F.count("*").alias("candidate_count"),
        )
        .groupBy("spelling")
        .agg(
            F.min(F.struct("edit_distance", "country_name", "candidate_count")).alias(
                "best"
            )
        )
    )
    return unmatched.join(best_matches, "spelling", "left").select(
        "spelling",
        "row_count",
        "best.country_name",
        "best.edit_distance",
        F.coalesce("best.candidate_count", F.lit(0)).alias("candidate_count"),
    )


def canonicalize_country_names(records: DataFrame, register: DataFrame) -> DataFrame:
    """Replace ``country`` in materialized records with its official name on a confident match.

    A misspelling is corrected if it has a unique closest match and the edit distance is at most a
    third of its length. Unmatched and ambiguous names are unchanged.
    """
    is_confident = (F.col("candidate_count") == 1) & (
        3 * F.col("edit_distance") <= F.length("spelling")
    )
    official_names = build_country_lookup(register).select("spelling", "country_name")
    corrections = (
        fuzzy_match_countries(records, register)
        .filter(is_confident)
        .select(official_names.columns)
    )
    lookup = materialize(official_names.unionByName(corrections))
    joined = records.join(lookup, spelling("country") == F.col("spelling"), "left")
    return joined.withColumn("country", F.coalesce("country_name", "country")).select(
        records.columns
    )
