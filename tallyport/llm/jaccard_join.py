"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Exact duplicates share one set, and sets with too many unshared shingles are pruned up front. The
rest are grouped by size and prefix, and only the groups' prefixes are indexed. This inverted index
determines which sets to compare. They are compared in bounded-size tiles, where ``prefix_groups``
filters the pairs of groups and verifies their members; candidate pairs are never shuffled.

Every prefix shingle has an *anchor*, the most representative group containing it. A group's
``home`` is its top-ranked anchor, so near-duplicates tend to share it. Clustering takes two passes.
The first joins the sets around each anchor, in random tiles if there are many, which connects even
a huge group of near-duplicates with linear work. The second makes the result exact by comparing all
sets that pass the filters and are not yet connected.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.llm.prefix_groups import Tile, reach
from tallyport.llm.shingles import build_ranked_sets
from tallyport.llm.workers import sanitize_utf8
from tallyport.operators.components import connected_components
from tallyport.runtime import frees_scratch, materialize, session_settings
from tallyport.sources.files import unused_name

SHINGLE_WORDS = 5
THRESHOLD = 0.75
CELL_SHINGLES = 1 << 18

# Per-set overhead added to the shingle count, which bounds the number of small sets in a cell.
_SET_WEIGHT = 256
# Components this large get dedicated cells, separate from unrelated sets sharing their anchor.
_LARGE_COMPONENT = 64
# The shuffles that rank the shingles are as large as the corpus, and no later step reads them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TILE_COLUMNS = "tile", "set_id", "size", "shared", "prefix_length", "component", "side"
_PAIR_SCHEMA = "left long, right long"


class JaccardJoin:
    """A similarity self-join of ``docs``; the constructor ranks the shingles of every full text.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text's set holds its n-grams of
    ``shingle_words`` words, or the whole text if that is shorter; shingles are identified by 64-bit
    hashes. Two documents are linked if their similarity is greater than or equal to ``threshold``.
    Null and wordless texts have empty sets and no links. Ids may be null or duplicated, other
    columns are ignored, and empty input gives empty results. A task holds about twice
    ``cell_shingles`` shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        cell_shingles: int = CELL_SHINGLES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._cell_shingles = cell_shingles
        text = F.coalesce(sanitize_utf8(text_col), F.lit(""))
        self._docs = docs
        self._id = column(id_col).alias("doc_id")
        self._digest = F.unhex(F.sha2(text, 256)).alias("digest")

        byte_length = F.octet_length(text).alias("bytes")
        self._members = materialize(docs.select(self._id, self._digest, byte_length))
        text_bytes = self._members.agg(F.sum("bytes")).first()[0] or 0
        texts = docs.select(self._digest, text.alias("text"))
        with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self._sets = materialize(
                build_ranked_sets(texts, text_bytes, shingle_words, self._threshold)
            )

    @frees_scratch
    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (min id in cluster) per row."""
        members = self._classified_members()
        min_ids = materialize(
            members.groupBy("component").agg(F.min("doc_id").alias("first"))
        )
        component_id = F.when(F.col("size") > 0, F.col("first")).otherwise(
            F.col("doc_id")
        )
        return members.join(min_ids, "component").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    @frees_scratch
    def representatives(self) -> DataFrame:
        """Deduplicate the input, returning the row with the smallest id in each cluster unchanged.

        Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
        """
        members = self._classified_members()
        key = unused_name("key")
        keyed = members.withColumn(key, _row_key(F.col("doc_id"), F.col("digest")))
        empty_set_key = F.when(F.col("size") == 0, F.col(key))
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
        canonical = keyed.groupBy("component", empty_set_key).agg(
            F.min_by(key, order).alias(key)
        )
        docs = self._docs.withColumn(
            key, _row_key(self._id, self._digest)
        ).dropDuplicates([key])
        return docs.join(canonical, key, "left_semi").drop(key)

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and the ``set_id`` it shares with its exact duplicates."""
        return self._members.join(self._sets, "digest").select("doc_id", "set_id")

    @frees_scratch
    def links(self) -> DataFrame:
        """Return all links between distinct texts: set ids ``left``, ``right`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate group; ``classes`` avoids that.
        """
        candidates = self._candidates().withColumn("family", F.col("home"))
        threshold = self._threshold
        return self._remaining_tiles(candidates).applyInArrow(
            lambda table: Tile(table, threshold).links(),
            f"{_PAIR_SCHEMA}, similarity double",
        )

    def _classified_members(self) -> DataFrame:
        candidates = self._candidates()
        first_pass = materialize(self._components(self._anchor_tiles(candidates)))
        is_large = F.col("component_size") >= _LARGE_COMPONENT
        block_key = F.when(is_large, F.col("component")).otherwise(F.col("home"))
        labelled = materialize(
            _relabel_components(candidates, first_pass).withColumn("family", block_key)
        )
        second_pass = self._components(self._remaining_tiles(labelled))

        sets = self._sets.select("digest", "size", F.col("set_id").alias("component"))
        sets = _relabel_components(
            _relabel_components(sets, first_pass), materialize(second_pass)
        )
        return materialize(
            self._members.join(sets, "digest").drop("bytes", "component_size")
        )

    def _candidates(self) -> DataFrame:
        """Return the sets that may have a match, with their ``group`` and two of its anchors."""
        min_overlap = F.ceil(
            F.col("size") * self._threshold.numerator / self._threshold.denominator
        )
        sets = (
            self._sets.filter(F.size("shared") > 0)
            .withColumn(
                "prefix_length", (F.size("shared") - min_overlap + 1).cast("int")
            )
            .withColumn("group", F.xxhash64("size", _prefix()))
        )
        postings = self._postings(sets)
        # Groups with fewer unshared shingles are more representative; the group hash breaks ties.
        n_unshared = F.least(F.col("size") - F.col("shared_count"), F.lit(2**15 - 1))
        rank = F.shiftleft(n_unshared, 48) + F.shiftrightunsigned("group", 16)
        shingle_stats = postings.groupBy("shingle").agg(
            *_size_bound_aggregates(),
            F.min(rank).alias("anchor"),
            F.sum("members").alias("sets"),
        )
        shared_shingles = materialize(shingle_stats.filter(F.col("sets") > 1))
        filtered_postings = postings.join(shared_shingles, "shingle").filter(
            _passes_size_filter()
        )
        anchors = filtered_postings.groupBy("group").agg(
            F.min("anchor").alias("home"),
            F.min_by("anchor", F.xxhash64("anchor", "group")).alias("second_anchor"),
        )
        candidates = sets.join(materialize(anchors), "group").drop("digest")
        return materialize(candidates.withColumn("component", F.col("set_id")))

    def _postings(self, sets: DataFrame, *extra_keys: str) -> DataFrame:
        """Group the sets and explode each group's prefix into one row per ``shingle``."""
        shared_count = F.size("shared").alias("shared_count")
        groups = sets.groupBy(
            "group", "size", _prefix().alias("prefix"), shared_count, *extra_keys
        ).agg(F.count("*").alias("members"))
        postings = groups.select(
            "*", F.posexplode("prefix").alias("position", "shingle")
        )
        remaining = (F.col("shared_count") - F.col("position")).cast("long")
        max_match_size = reach(F.col("size"), remaining, self._threshold)
        return postings.withColumn("reach", max_match_size).drop("prefix")

    def _anchor_tiles(self, candidates: DataFrame) -> GroupedData:
        """Assign each set to a random cell of each of its two anchors, which connects the cells."""
        anchors = F.posexplode(F.array("home", "second_anchor")).alias(
            "visit", "family"
        )
        assignments = candidates.select("*", anchors, F.lit(0).alias("side"))
        joined = assignments.join(self._cell_counts(assignments), "family", "left")
        is_new_anchor = (F.col("visit") == 0) | (F.col("family") != F.col("home"))
        tile = F.array("family", _cell("set_id", "visit"))
        tiled = joined.filter(is_new_anchor | (F.col("cells") > 1)).withColumn(
            "tile", tile
        )
        return tiled.select(*_TILE_COLUMNS).groupBy("tile")

    def _remaining_tiles(self, sets: DataFrame) -> GroupedData:
        """Build a tile per cell pair, holding the sets of each that may have a match in the other.

        The index is pre-aggregated by the blocking key ``family``, so a set joins to one row per
        block containing its shingle rather than one per set. Blocks that lie entirely within the
        set's component are skipped.
        """
        postings = self._postings(sets, "component", "family")
        block_index = postings.groupBy("shingle", F.col("family").alias("partner")).agg(
            *_size_bound_aggregates(),
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
        )
        spans_components = F.least("lowest", "component") < F.greatest(
            "highest", "component"
        )
        candidates = postings.join(materialize(block_index), "shingle").filter(
            _passes_size_filter() & spans_components
        )
        join_keys = ["group", "component", "family"]
        candidates = materialize(candidates.select(*join_keys, "partner").distinct())

        cells = self._cell_counts(sets)
        last_cell = F.coalesce("partner_cells", F.lit(1)) - 1
        probes = candidates.join(
            cells.toDF("partner", "partner_cells"), "partner", "left"
        ).select(
            *join_keys,
            "partner",
            F.explode(F.sequence(F.lit(0), last_cell)).alias("partner_cell"),
        )
        source = F.array("family", _cell("set_id"))
        target = F.array("partner", "partner_cell")
        tile = F.concat(F.least(source, target), F.greatest(source, target))
        side = F.when(source < target, 1).when(source > target, 2).otherwise(0)
        joined = sets.join(cells, "family", "left").join(probes, join_keys)
        tiled = joined.withColumns({"tile": tile, "side": side})
        return tiled.select(*_TILE_COLUMNS).groupBy("tile")

    def _cell_counts(self, sets: DataFrame) -> DataFrame:
        """Return the number of ``cells`` for each ``family`` that needs more than one."""
        n_cells = F.ceil(F.sum(F.size("shared") + _SET_WEIGHT) / self._cell_shingles)
        counts = sets.groupBy("family").agg(
            F.least(n_cells, F.count("*")).alias("cells")
        )
        return materialize(counts.filter(F.col("cells") > 1))

    def _components(self, tiles: GroupedData) -> DataFrame:
        threshold = self._threshold
        edges = tiles.applyInArrow(
            lambda table: Tile(table, threshold).merges(), _PAIR_SCHEMA
        )
        return connected_components(edges)


def _prefix() -> Column:
    return F.slice("shared", 1, F.col("prefix_length"))


def _size_bound_aggregates() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("widest_reach")]


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("widest_reach")) & (
        F.col("least_size") <= F.col("reach")
    )


def _cell(*hash_cols: str) -> Column:
    return F.pmod(F.xxhash64(*hash_cols), F.coalesce("cells", F.lit(1)))


def _relabel_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    mapping = components.withColumnsRenamed(
        {"component": "merged", "node": "component"}
    )
    joined = sets.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.concat(digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
