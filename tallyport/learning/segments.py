"""K-means segmentation of countries by their export category shares."""

import math
from functools import partial
from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyport.functions.numbers import known
from tallyport.operators.running_totals import with_running_total
from tallyport.runtime import run_concurrently, frees_scratch, materialize

# Effectively unlimited, since k-means always converges.
_MAX_ITERATIONS = 2**31 - 1
_CONCURRENT_RUNS = 3
_MAX_RUNS = 21
# Initialization samples each partition, so partitioning and rounding must depend only on the data.
_SHARES_PER_PARTITION = 250_000
_DIGITS = 12


@frees_scratch
def segment_exporters(
    baskets: DataFrame, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the segment and centroid distance of each country from ``build_export_baskets``.

    K-means runs to convergence, so each centroid is the mean of its segment and each country is
    assigned to its nearest centroid. No segment is empty, provided there are at least ``segments``
    distinct share vectors.
    """
    shares = _index_category_shares(baskets)
    entries = F.sort_array(F.collect_list(F.struct("category_no", "share")))
    share_vectors = materialize(
        shares.groupBy("country_name").agg(entries.alias("mix"))
    )
    share_count, max_category_index = shares.agg(
        F.count("*"), F.max("category_no")
    ).first()
    features = _sparse_vector(F.col("mix"), (max_category_index or 0) + 1)
    points = (
        share_vectors.groupBy("mix")
        .agg(F.count("*").alias("countries"))
        .repartition(max(1, math.ceil(share_count / _SHARES_PER_PARTITION)), "mix")
        .sortWithinPartitions("mix")
        .select("countries", features.alias("features"))
        .cache()
    )
    try:
        num_clusters = min(segments, points.count())
        model = (
            _fit_best_kmeans(points, num_clusters, seed) if num_clusters > 1 else None
        )
    finally:
        points.unpersist()

    if model is None:
        clustered = share_vectors.withColumn("segment_id", F.lit(0))
    else:
        clustered = model.transform(share_vectors.withColumn("features", features))
    assignments = materialize(clustered.select("country_name", "segment_id"))
    return materialize(_compute_centroid_distances(shares, assignments))


def _index_category_shares(baskets: DataFrame) -> DataFrame:
    share = F.round(known("share"), _DIGITS).alias("share")
    shares = materialize(
        baskets.select("country_name", "product_category", share).fillna(0.0)
    )
    categories = shares.select("product_category", F.lit(1).alias("one")).distinct()
    category_indices = with_running_total(
        categories, [], "product_category", "one"
    ).select(
        "product_category",
        (F.col("running_total") - 1).cast("int").alias("category_no"),
    )
    return materialize(
        shares.join(category_indices, "product_category").drop("product_category")
    )


def _sparse_vector(shares: Column, size: int) -> Column:
    """Build a sparse vector via JSON, the only built-in way to create one from arrays."""
    metadata = F.lit(0).alias("type"), F.lit(size).alias("size")
    entries = shares["category_no"].alias("indices"), shares["share"].alias("values")
    vector = F.struct(*metadata, *entries).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each country's Euclidean distance to its centroid; missing shares count as zero."""
    rows = shares.join(assignments, "country_name")
    centroid_share = F.col("usual")
    centroids = (
        rows.join(assignments.groupBy("segment_id").count(), "segment_id")
        .groupBy("segment_id", "category_no")
        .agg((F.sum("share") / F.max("count")).alias("usual"))
    )
    centroid_totals = centroids.groupBy("segment_id").agg(
        F.sum(centroid_share**2).alias("squares"), F.count("*").alias("categories")
    )
    missing_squares = F.when(
        F.count("*") < F.max("categories"), F.max("squares") - F.sum(centroid_share**2)
    )
    squared_distance = F.sum((F.col("share") - centroid_share) ** 2) + F.greatest(
        missing_squares, F.lit(0.0)
    )
    return (
        rows.join(centroids, ["segment_id", "category_no"])
        .join(centroid_totals, "segment_id")
        .groupBy("country_name", "segment_id")
        .agg(F.round(F.sqrt(squared_distance), _DIGITS).alias("centre_distance"))
    )


def _fit_best_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters.

    A single run can get stuck in a local optimum with two clusters merged or one empty.
    """

    def fit_model(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments,
            seed=seed + seed_offset,
            maxIter=_MAX_ITERATIONS,
            tol=1e-9,
            weightCol="countries",
            predictionCol="segment_id",
        )
        return kmeans.fit(points)

    for seed_offsets in batched(range(_MAX_RUNS), _CONCURRENT_RUNS):
        models = run_concurrently(
            points.sparkSession,
            *[partial(fit_model, offset) for offset in seed_offsets],
        )
        for model in sorted(
            models, key=lambda model: round(model.summary.trainingCost, _DIGITS)
        ):
            if sum(size > 0 for size in model.summary.clusterSizes) == segments:
                return model
    raise RuntimeError(f"No run of k-means filled all {segments} segments.")
