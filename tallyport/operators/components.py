"""Connected components by randomized contraction.

The algorithm is from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each node is labelled with the lowest-ranked node among itself and its neighbours, and
nodes with the same label are merged. New pseudo-random ranks in each pass shrink any graph by a
constant factor, so a chain of n nodes takes about log n passes, each on a smaller graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.runtime import frees_scratch, materialize


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of undirected ``edges`` (``left``, ``right``), ignoring self-loops.

    Returns ``node``, ``component`` (the smallest node in the component) and ``component_size``.
    """
    label_mappings = []
    active_edges_df = _normalize_edges(edges)
    while not label_mappings or not active_edges_df.isEmpty():
        label_mappings.append(
            materialize(_select_representatives(active_edges_df, len(label_mappings)))
        )
        active_edges_df = _normalize_edges(
            _relabel_edges(active_edges_df, label_mappings[-1])
        )

    labels_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        roots_df = labels_df.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        labels_df = mapping_df.join(roots_df, "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labels_df.join(materialize(components_df), "leader").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(canonical_df.distinct())


def _rank(node_col: str, step: int) -> Column:
    """Rank nodes by value in the first pass and by hash in later passes.

    Ranking by value contracts a star graph centred on its smallest node in a single pass.
    """
    return F.xxhash64(F.lit(step), node_col) if step else F.col(node_col)


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    lower_endpoint = F.when(_rank("left", step) < _rank("right", step), F.col("left"))
    candidates_df = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        lower_endpoint.otherwise(F.col("right")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", _rank("offer", step)).alias("leader")
    )


def _relabel_edges(edges: DataFrame, representatives_df: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        joined_df = edges.join(
            representatives_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
