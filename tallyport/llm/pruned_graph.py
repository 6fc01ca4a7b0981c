"""Per-shard nearest-neighbour graph with robust pruning (Subramanya et al., NeurIPS 2019).

Points are inserted in batches. A greedy search of the current graph finds candidate neighbours for
each new point, and pruning keeps those that lie in different directions. The selected neighbours
get reverse edges and are pruned again if they have too many. Every step is vectorized per batch.

Row i of ``edges`` is the adjacency list of point i, padded with -1.
"""

import numpy as np

from tallyport.llm import ragged

# Searches start from the first points, so the input should be in random order.
ENTRY_POINTS = 32

_BATCH_SIZE = 256
# A candidate is packed into one sortable integer: squared distance, point id and an expanded flag.
_NO_CANDIDATE = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph in which every point is reachable and has at most ``degree`` + 1 out-edges."""
    # Spare capacity lets reverse edges accumulate, so a point isn't pruned again for each one.
    edges = np.full((len(points), degree + degree // 2 + 1), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE), len(points)),
        )
        _, candidates = beam_search(
            points[:num_inserted], edges, points[new_ids], beam_width
        )
        edges[new_ids, :degree] = robust_prune(
            points, new_ids, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_ids, degree, alpha)
        num_inserted += len(new_ids)

    overfull_ids = np.flatnonzero(edges[:, degree] >= 0)
    edges[overfull_ids, :degree] = robust_prune(
        points, overfull_ids, edges[overfull_ids], degree, alpha
    )
    return _ensure_connectivity(points, edges[:, :degree])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``width`` nearest points found, nearest first, and all expanded points.

    Each search repeatedly expands the nearest unexpanded point in its beam until none remain.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    beams = np.full((len(queries), width), _NO_CANDIDATE)
    expanded = []
    active = np.arange(len(queries))
    frontier = np.tile(np.arange(min(ENTRY_POINTS, len(points))), (len(queries), 1))
    while len(active):
        row, col = np.nonzero(~seen[active[:, None], frontier])
        query_ids = active[row]
        point_ids = frontier[row, col].astype(np.int64)
        seen[query_ids, point_ids] = True
        sq_dists = _squared_norms(
            points.take(point_ids, axis=0) - queries.take(query_ids, axis=0)
        )
        candidates = np.full(frontier.shape, _NO_CANDIDATE)
        candidates[row, col] = (
            sq_dists.view(np.int32).astype(np.int64) << 32 | point_ids << 1
        )
        beams[active] = merged = np.sort(
            np.hstack([beams[active], candidates]), axis=1
        )[:, :width]

        nearest_unexpanded = (merged & 1).argmin(axis=1)
        has_unexpanded = (beams[active, nearest_unexpanded] & 1) == 0
        active = active[has_unexpanded]
        nearest_unexpanded = nearest_unexpanded[has_unexpanded]
        beams[active, nearest_unexpanded] |= 1
        expanded.append(np.full(len(queries), -1))
        expanded[-1][active] = _unpack_point_ids(beams[active, nearest_unexpanded])
        frontier = edges[expanded[-1][active]]
    return _unpack_point_ids(beams), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` of each source's distinct ``candidates``, nearest first.

    Empty slots are -1. The first pass skips a candidate if it is closer to a selected neighbour
    than to the source. The second pass fills the remaining slots, skipping a candidate only if a
    selected neighbour is ``alpha`` times closer. This order prevents the many nearby points of a
    dense cluster from displacing the edges that leave the cluster.
    """
    neighbours = np.full((len(sources), degree), -1, np.int32)
    for start in range(0, len(sources), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        sorted_candidates, is_selected = _prune_batch(
            points, sources[batch], candidates[batch], degree, alpha
        )
        row, col = np.nonzero(is_selected)
        neighbours[start + row, ragged.run_ranks(row)] = sorted_candidates[row, col]
    return neighbours


def _prune_batch(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(sources))[:, None]
    deltas = points[candidates] - points[sources, None]
    sq_dists = _squared_norms(deltas)
    order = np.argsort(sq_dists, axis=1)
    candidates = candidates[rows, order]
    deltas = deltas[rows, order]
    sq_dists = sq_dists[rows, order]
    dot_products = deltas @ deltas.swapaxes(1, 2)

    is_selected = np.zeros(candidates.shape, bool)
    sq_dists_to_selected = np.where(candidates >= 0, np.inf, -1).astype(np.float32)
    free_slots = np.full(len(sources), degree)
    for factor in (1.0, alpha**2):
        while True:
            eligible = factor * sq_dists_to_selected > sq_dists
            row = np.flatnonzero(eligible.any(axis=1) & (free_slots > 0))
            if not len(row):
                break
            nearest = eligible[row].argmax(axis=1)
            sq_dists_to_nearest = (
                sq_dists[row]
                + sq_dists[row, nearest, None]
                - 2 * dot_products[row, nearest]
            )
            sq_dists_to_selected[row] = np.minimum(
                sq_dists_to_selected[row], sq_dists_to_nearest
            )
            is_selected[row, nearest], sq_dists_to_selected[row, nearest] = True, -1
            free_slots[row] -= 1
    return candidates, is_selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_ids: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    row, col = np.nonzero(edges[new_ids] >= 0)
    order = np.argsort(edges[new_ids[row], col], kind="stable")
    source = new_ids[row[order]]
    target = edges[new_ids[row], col][order]
    unique_targets, target_idx = np.unique(target, return_inverse=True)
    slot = (edges[unique_targets] >= 0).sum(axis=1)[target_idx] + ragged.run_ranks(
        target
    )

    capacity = edges.shape[1]
    extended = np.full(
        (len(unique_targets), max(slot.max(), capacity) + 1), -1, np.int32
    )
    extended[:, :capacity] = edges[unique_targets]
    extended[target_idx, slot] = source
    is_overfull = extended[:, capacity] >= 0
    extended[is_overfull, :degree] = robust_prune(
        points, unique_targets[is_overfull], extended[is_overfull], degree, alpha
    )
    extended[is_overfull, degree:] = -1
    edges[unique_targets] = extended[:, :capacity]


def _ensure_connectivity(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return ``edges`` with an extra column that reconnects points left unreachable by pruning."""
    edges = np.pad(edges, ((0, 0), (0, 1)), constant_values=-1)
    reached = np.zeros(len(points), bool)
    frontier = np.arange(min(ENTRY_POINTS, len(points)))
    while True:
        while len(frontier):
            reached[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[(neighbours >= 0) & ~reached[neighbours]]
        if reached.all():
            return edges
        frontier = np.flatnonzero(~reached)[:1]
        sources = np.flatnonzero(reached & (edges[:, -1] < 0))
        edges[
            sources[_squared_norms(points[sources] - points[frontier]).argmin()], -1
        ] = frontier[0]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...c,...c->...", vectors, vectors)


def _unpack_point_ids(candidates: np.ndarray) -> np.ndarray:
    return np.where(candidates == _NO_CANDIDATE, -1, (candidates & 0xFFFFFFFF) >> 1)
