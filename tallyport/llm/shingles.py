"""Build the shingle sets of a corpus, each sorted by ascending document frequency.

Counting with one row per shingle would shuffle many times the corpus size. Instead, distinct texts
are hash-partitioned into blocks, and the hash space is split into the same number of buckets. Each
block pre-aggregates its shingle counts and emits one packed row per bucket. Each bucket sums the
counts and returns to each block the shingles that occur more than once. A shingle is therefore
shuffled as four bytes, once per block, regardless of its frequency.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyport.llm import ragged
from tallyport.llm.words import extend_hashes, split_words
from tallyport.llm.workers import bounded_slices, ship_library, task_count

_BLOCK_BYTES = 8 << 20
_TALLIES = "block int, bucket int, slots binary, counts binary"
_SETS = "digest binary, set_id long, size long, shared array<long>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and the set sizes.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, and a text
    with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero padding stops shingles from crossing text boundaries and completes those of short texts.
    starts = ragged.offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ragged.concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, padded[shift : shift + len(hashes)])

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes.view(np.int64)[ragged.concat_ranges(starts[:-1], counts)]
    offsets = ragged.offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1], is_first[offsets] = hashes[1:] != hashes[:-1], True
    return hashes[is_first[:-1]], ragged.row_sums(is_first[:-1], counts)


def build_ranked_sets(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return a ``set_id`` and shingle set ``size`` for each distinct ``digest`` and ``text``.

    ``shared`` lists the shingles that may also occur in other texts, sorted by frequency and then
    by hash. It is empty if they make up less than ``threshold`` of the set, because the set then
    cannot reach that similarity with any other. ``text_bytes`` is the total size of the texts,
    used to choose the number of blocks.
    """
    spark = texts.sparkSession
    ship_library(spark)
    num_blocks = max(
        math.ceil(text_bytes / _BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    num_tasks = task_count(spark, num_blocks)
    num_blocks = num_tasks * math.ceil(num_blocks / num_tasks)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    block_id = F.pmod(F.hash("digest"), F.lit(num_blocks))
    pre_deduped = texts.mapInArrow(_deduplicate_batches, texts.schema).withColumn(
        "block", block_id
    )
    # Spark drops remaining duplicates while sorting, so a block only loads distinct texts.
    deduped = pre_deduped.repartitionById(num_tasks, "block").dropDuplicates(
        ["block", "digest"]
    )
    grouped = deduped.groupBy("block")
    block_counts = grouped.applyInArrow(
        lambda block: _tally(block, width, num_blocks), _TALLIES
    )
    totals = repartition_and_group(block_counts, "bucket").applyInArrow(
        _aggregate_counts, _TALLIES
    )
    return grouped.cogroup(repartition_and_group(totals, "block")).applyInArrow(
        lambda block, counts: _rank(block, counts, width, num_blocks, threshold), _SETS
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle so heavily repeated texts do not skew a block."""
    return map(_deduplicate_by_digest, batches)


def _deduplicate_by_digest[Rows: (pa.Table, pa.RecordBatch)](texts: Rows) -> Rows:
    return texts.take(
        pc.index_in(texts["digest"].unique().sort(), value_set=texts["digest"])
    )


def _bucket_slot_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a packed (bucket, 32-bit slot) key. Collisions only inflate frequencies."""
    return (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF


def _tally(block: pa.Table, width: int, buckets: int) -> pa.Table:
    slices = bounded_slices(_deduplicate_by_digest(block)["text"].combine_chunks())
    keys = np.concatenate(
        [_bucket_slot_keys(shingle_sets(texts, width)[0], buckets) for texts in slices]
    )
    keys, counts = np.unique(keys, return_counts=True)
    bucket, lengths = np.unique((keys >> 32).astype(np.int32), return_counts=True)
    group_keys = pa.table(
        {"block": pa.repeat(block["block"][0], len(bucket)), "bucket": bucket}
    )
    return _pack_counts(group_keys, keys, counts, lengths)


def _aggregate_counts(tallies: pa.Table) -> pa.Table:
    slots, counts, lengths = _unpack_counts(tallies)
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=np.iinfo(np.uint32).max)[inverse]
    is_shared = totals > 1
    lengths = ragged.row_sums(is_shared, lengths)
    packed = _pack_counts(
        tallies.select(["block", "bucket"]),
        slots[is_shared],
        totals[is_shared],
        lengths,
    )
    return packed.filter(lengths > 0)


def _rank(
    block: pa.Table,
    global_counts: pa.Table,
    width: int,
    buckets: int,
    threshold: Fraction,
) -> pa.Table:
    block = _deduplicate_by_digest(block)
    global_counts = global_counts.sort_by("bucket")
    slots, totals, lengths = _unpack_counts(global_counts)
    bucket = np.repeat(global_counts["bucket"].to_numpy().astype(np.int64), lengths)
    shared_keys = np.append(bucket << 32 | slots, buckets << 32)

    all_sizes, all_shared = [], []
    for texts in bounded_slices(block["text"].combine_chunks()):
        hashes, sizes = shingle_sets(texts, width)
        keys = _bucket_slot_keys(hashes, buckets)
        text_idx = ragged.row_indices(sizes)
        positions = np.searchsorted(shared_keys, keys)
        is_candidate = shared_keys[positions] == keys
        counts = ragged.row_sums(is_candidate, sizes)
        counts[counts * threshold.denominator < sizes * threshold.numerator] = 0
        is_candidate &= counts[text_idx] > 0
        order = np.lexsort((totals[positions[is_candidate]], text_idx[is_candidate]))
        all_sizes.append(sizes)
        all_shared.append(ragged.to_lists(hashes[is_candidate][order], counts))

    set_ids = block["block"][0].as_py() << 32 | np.arange(len(block))
    columns = (
        block["digest"],
        set_ids,
        np.concatenate(all_sizes),
        pa.concat_arrays(all_shared),
    )
    return pa.table(columns, ["digest", "set_id", "size", "shared"])


def _pack_counts(
    table: pa.Table, slots: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    for name, values in ("slots", slots), ("counts", counts):
        table = table.append_column(
            name, ragged.to_binary(values.astype("<u4"), 4 * lengths)
        )
    return table


def _unpack_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (slots, sizes), (counts, _) = map(
        ragged.from_binary, (tallies["slots"], tallies["counts"])
    )
    return slots.view("<u4"), counts.view("<u4"), sizes // 4
