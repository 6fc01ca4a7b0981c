"""Per-tile set similarity join with grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

All sets sort their shingles in the same order, rarest first. Two sets can reach Jaccard similarity
t only if their prefixes overlap, where a prefix is all but the last ceil(t * size) - 1 shingles.
Sets with the same size and prefix get the same result from every filter, so they are filtered as a
group, and only groups that pass are expanded into their members and verified.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyport.llm import ragged


def reach[T: (np.ndarray, Column)](size: T, max_overlap: T, threshold: Fraction) -> T:
    """Return the maximum size of a similar set that shares at most ``max_overlap`` shingles.

    Applied to both sets at a shared shingle, this bound implements the length and position filters.
    """
    return (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
        - size
    )


class Tile:
    """In-memory similarity join over the sets in one tile.

    Input rows have ``set_id``, ``size``, ``shared``, ``prefix_length``, ``component`` and ``side``.
    Two sets are not compared if both have side 1 or both have side 2.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        rows = rows.take(np.unique(rows["set_id"].to_numpy(), return_index=True)[1])
        self._threshold = threshold
        self._ids = rows["set_id"].to_numpy()
        self._sizes = rows["size"].to_numpy()
        self._components = rows["component"].to_numpy()
        self._sides = rows["side"].to_numpy()
        self._prefix_lengths = rows["prefix_length"].to_numpy()
        hashes, self._counts = ragged.from_lists(rows["shared"])
        unique_hashes, self._shingles = np.unique(hashes, return_inverse=True)
        self._firsts = ragged.offsets(self._counts)
        self._marks = np.zeros(len(unique_hashes), bool)

    def links(self) -> pa.Table:
        """Return all similar pairs as ``left`` and ``right`` set ids with their ``similarity``."""
        matches = [(self._ids[:0], self._ids[:0], np.zeros(0))]
        for row, candidates in self._candidates():
            candidates, similarities = self._verify(row, candidates)
            ids = self._ids[row], self._ids[candidates]
            matches.append((np.minimum(*ids), np.maximum(*ids), similarities))
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["left", "right", "similarity"]
        )

    def merges(self) -> pa.Table:
        """Return ``left`` and ``right`` component pairs with the same connectivity as ``links``.

        Already connected sets are skipped, so a cluster of near-duplicates needs about one
        verification per member.
        """
        labels = self._components.copy()
        for row, candidates in self._candidates():
            batch_size = 4
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                matches, _ = self._verify(row, candidates[:batch_size])
                if len(matches):
                    labels_to_merge = labels[[row, *matches]]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
        pairs = np.column_stack([labels, self._components])[labels != self._components]
        return pa.table(list(np.unique(pairs, axis=0).T), ["left", "right"])

    def groups(self) -> list[list[int]]:
        """Group row indices by set size and prefix."""
        groups = defaultdict(list)
        for row, (start, length) in enumerate(zip(self._firsts, self._prefix_lengths)):
            groups[
                self._sizes[row], self._shingles[start : start + length].tobytes()
            ].append(row)
        return list(groups.values())

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the members of its candidate groups that precede it."""
        groups = self.groups()
        members = np.concatenate(groups)
        counts = np.array([len(group) for group in groups])
        offsets = ragged.offsets(counts)
        for group, candidate_groups in enumerate(
            self._partner_groups(members[offsets[:-1]])
        ):
            positions = ragged.concat_ranges(
                offsets[candidate_groups], counts[candidate_groups]
            )
            for position in range(offsets[group], offsets[group + 1]):
                row = members[position]
                candidates = members[positions[positions < position]]
                yield row, candidates[self._sides[candidates] & self._sides[row] == 0]

    def _partner_groups(self, representatives: np.ndarray) -> Iterator[np.ndarray]:
        """For each group, yield the groups up to and including itself that pass the filters.

        ``representatives`` holds one row index per group.
        """
        lengths = self._prefix_lengths[representatives]
        group = ragged.row_indices(lengths)
        position = ragged.concat_ranges(0, lengths)
        row = representatives[group]
        shingle = self._shingles[self._firsts[row] + position]
        size = self._sizes[row]
        max_size = reach(size, self._counts[row] - position, self._threshold)

        inverted_index = np.argsort(shingle, kind="stable")
        index_positions = np.argsort(inverted_index)
        posting_ranks = ragged.run_ranks(shingle[inverted_index])[index_positions]
        for start, end in pairwise(ragged.offsets(lengths)):
            hit_counts = posting_ranks[start:end] + 1
            probes = start + ragged.row_indices(hit_counts)
            hits = inverted_index[
                ragged.concat_ranges(
                    index_positions[start:end] + 1 - hit_counts, hit_counts
                )
            ]
            passes_filters = (size[hits] <= max_size[probes]) & (
                size[start] <= max_size[hits]
            )
            yield np.flatnonzero(np.bincount(group[hits[passes_filters]]))

    def _verify(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_shingles = self._shingles[self._firsts[row] : self._firsts[row + 1]]
        counts = self._counts[candidates]
        self._marks[row_shingles] = True
        candidate_shingles = self._shingles[
            ragged.concat_ranges(self._firsts[candidates], counts)
        ]
        intersection = ragged.row_sums(self._marks[candidate_shingles], counts)
        self._marks[row_shingles] = False
        union = self._sizes[row] + self._sizes[candidates] - intersection
        is_similar = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        return candidates[is_similar], (intersection / union)[is_similar]
