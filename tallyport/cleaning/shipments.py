"""Entity resolution for shipments: cluster related record ids and build master records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.cleaning.records import repair_numbers
from tallyport.drops.corrections import filter_non_null_ids, unnumbered
from tallyport.functions.numbers import known
from tallyport.functions.repairs import (
    normalize_label,
    normalize_name,
    parse_number,
    repair_sign,
    spelling,
)
from tallyport.operators.components import connected_components
from tallyport.operators.duplicates import drop_exact_duplicates
from tallyport.runtime import run_concurrently, frees_scratch, materialize
from tallyport.schema import CONTENT_COLUMNS, RECORD_COLUMNS
from tallyport.sources.lake import Lake

MASTER_RECORDS_TABLE = "silver/shipments"
SHIPMENT_IDS_TABLE = "silver/shipment_ids"


@frees_scratch
def cluster_resubmissions(raw: DataFrame) -> DataFrame:
    """Cluster record ids that are transitively linked by resubmissions and corrections.

    Two ids are linked if any of their rows match on country, year, category, amount and quantity
    after repair; missing values never match. Each id gets an edge only to the lowest id in its
    match group, which yields the same connected components as linking all pairs. Returns the ids
    in clusters of two or more, with each cluster's lowest id and size.
    """
    match_keys = {
        "country": spelling("country"),
        "year": F.col("year"),
        "product_category": normalize_label("product_category"),
        "export_value_usd": repair_sign("export_value_usd"),
        "quantity": parse_number("quantity"),
    }
    shipments = raw.withColumns(match_keys).select("record_id", *match_keys)
    duplicate_groups = (
        shipments.groupBy(*match_keys)
        .agg(F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    edges = shipments.join(
        materialize(duplicate_groups).dropna(), list(match_keys)
    ).select(F.col("first_id").alias("left"), F.col("record_id").alias("right"))
    return connected_components(edges).select(
        F.col("node").alias("record_id"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


@frees_scratch
def consolidate_shipments(raw: DataFrame, lake: Lake) -> DataFrame:
    """Write and return one master record per shipment, and write the ``shipment_id`` mapping.

    A shipment is a cluster of resubmissions, all rows of an unclustered id, or a row with a null
    id. Its master record takes the lowest id and, for every other column, the mode of the repaired
    rows, so values missing from one version are filled from others. Ties resolve to the smallest
    value.
    """
    repaired, clusters = run_concurrently(
        lake.spark,
        lambda: materialize(
            _repair_and_normalize_nulls(
                drop_exact_duplicates(raw.select(*RECORD_COLUMNS))
            )
        ),
        lambda: materialize(cluster_resubmissions(raw).drop("cluster_size")),
    )
    versions = (
        filter_non_null_ids(repaired)
        .join(clusters, "record_id", "left")
        .withColumn("shipment_id", F.coalesce("cluster_id", "record_id"))
    )
    version_counts = versions.groupBy("shipment_id").agg(
        F.count("*").alias("version_count"),
        F.count_distinct("record_id").alias("id_count"),
    )
    id_mapping = versions.select("record_id", "shipment_id").distinct()
    multi_version, _ = run_concurrently(
        lake.spark,
        partial(materialize, version_counts.filter(F.col("version_count") > 1)),
        partial(lake.table(SHIPMENT_IDS_TABLE).replace, id_mapping),
    )

    # Most shipments have a single version and can skip the mode aggregation.
    modes = _compute_column_modes(
        versions.join(multi_version, "shipment_id", "left_semi")
    )
    merged = modes.join(multi_version, "shipment_id").withColumnRenamed(
        "shipment_id", "record_id"
    )
    single_version = versions.join(multi_version, "shipment_id", "left_anti").select(
        repaired.columns
    )
    count_cols = {
        "version_count": F.lit(1),
        "id_count": F.col("record_id").isNotNull().cast("int"),
    }
    master_records = merged.unionByName(
        single_version.union(unnumbered(repaired)).withColumns(count_cols)
    )
    return lake.table(MASTER_RECORDS_TABLE).replace(master_records)


def _repair_and_normalize_nulls(raw: DataFrame) -> DataFrame:
    """Repair records without imputation, converting NaN and empty strings to null."""
    text_cols = {
        "country": normalize_name("country"),
        "region": F.col("region"),
        "product_category": normalize_label("product_category"),
        "description": F.col("description"),
    }
    return repair_numbers(raw).withColumns(
        {name: F.nullif(col, F.lit("")) for name, col in text_cols.items()}
        | {name: known(name) for name in ("export_value_usd", "growth_rate_pct")}
    )


def _compute_column_modes(versions: DataFrame) -> DataFrame:
    """Compute the mode of each content column per shipment.

    Counts are pre-aggregated by column and value, so no task holds all versions of a shipment.
    """
    grouping_sets = [["shipment_id", name] for name in CONTENT_COLUMNS]
    value_counts = versions.groupingSets(
        grouping_sets, "shipment_id", *CONTENT_COLUMNS
    ).count()
    mode_exprs = [
        F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col("count"), name)))[
            name
        ].alias(name)
        for name in CONTENT_COLUMNS
    ]
    return value_counts.groupBy("shipment_id").agg(*mode_exprs)
