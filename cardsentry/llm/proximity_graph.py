"""Proximity graph for one vector index shard: robust pruning (Subramanya et al., 2019), beam search.

A graph is a matrix with one row of out-neighbours per node, padded with -1. All operations are
vectorized over batches of points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
POINTS_PER_STEP = 256
EXPANSIONS_PER_SORT = 4

# A beam entry is packed into an int64 that sorts by cost: cost bits, node id, and 1 if unexpanded.
EMPTY_ENTRY = np.iinfo(np.int64).max - 1
NODE_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction settings.

    Each node's candidates come from a search of width ``beam_width`` and are pruned to ``degree``
    edges. A candidate is dropped if a selected neighbour is ``relaxation`` times closer to it than
    the node is.
    """

    degree: int = 32
    beam_width: int = 64
    relaxation: float = 1.2

    @property
    def max_degree(self) -> int:
        """Maximum out-degree, including reverse edges to later nodes, before a node is pruned again."""
        return self.degree + self.degree // 2


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build a Euclidean proximity graph, inserting points in order in batches of increasing size."""
    edges = np.full((len(points), 3 * config.degree), NO_NODE, np.int32)
    graph = edges[:, : config.max_degree]
    half_sq_norms = np.square(points).sum(axis=1) / 2
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(
                num_inserted + min(num_inserted // 8 + 1, POINTS_PER_STEP), len(points)
            ),
        )
        candidates = beam_search(
            points[:num_inserted],
            graph,
            points[new_nodes],
            config.beam_width,
            half_sq_norms,
        )
        edges[new_nodes, : config.degree] = robust_prune(
            points, new_nodes, candidates, config
        )
        nodes_to_prune = _add_reverse_edges(edges, new_nodes, config)
        for start in range(0, len(nodes_to_prune), POINTS_PER_STEP):
            nodes = nodes_to_prune[start : start + POINTS_PER_STEP]
            largest_degree = (edges[nodes] != NO_NODE).sum(axis=1).max()
            edges[nodes, : config.degree] = robust_prune(
                points, nodes, edges[nodes, :largest_degree], config
            )
            edges[nodes, config.degree :] = NO_NODE
        num_inserted += len(new_nodes)
    return graph


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    width: int,
    offsets: np.ndarray | None = None,
) -> np.ndarray:
    """Return the ``width`` lowest-cost nodes found per query, sorted by cost, or all nodes if fewer.

    A node's cost is its offset (zero by default) minus its inner product with the query. The beam is
    initialized with the first nodes, and the search ends when every node in it has been expanded.
    """

    def encode_entries(nodes: np.ndarray, neg_queries: np.ndarray) -> np.ndarray:
        costs = (points.take(nodes, axis=0) @ neg_queries)[:, :, 0]
        bits = (costs if offsets is None else costs + offsets.take(nodes)).view(
            np.int32
        )
        sortable_bits = bits ^ ((bits >> 31) & NODE_MASK)
        return sortable_bits.astype(np.int64) << 32 | (nodes << 1 | 1)

    width = min(width, len(points))
    active = np.arange(len(queries))
    neg_queries = -queries[:, :, None]
    beams = np.sort(encode_entries(np.arange(width)[None], neg_queries))
    # Each query has one visited flag per node, plus a leading flag for NO_NODE.
    visited = np.zeros((len(active), 1 + len(points)), bool)
    visited[:, : 1 + width] = True
    visited = visited.ravel()
    flag_offsets = active[:, None] * (1 + len(points)) + 1
    while len(active):
        active_beams = beams[active]
        rows = np.arange(len(active))
        candidates = []
        is_new = []
        is_unexpanded = (active_beams & 1).astype(bool)
        for _ in range(EXPANSIONS_PER_SORT):
            best = is_unexpanded.argmax(axis=1)
            is_unexpanded[rows, best] = False
            active_beams[rows, best] = expanded = active_beams[rows, best] & ~1
            neighbours = graph[expanded >> 1 & NODE_MASK]
            flag_indices = flag_offsets[active] + neighbours
            candidates.append(neighbours)
            is_new.append(~visited.take(flag_indices))
            visited[flag_indices] = True
        # Most neighbours have already been visited, so compute inner products only for new ones.
        new_nodes = _compact_rows(np.hstack(candidates), np.hstack(is_new))
        merged = np.hstack(
            [
                active_beams,
                np.where(
                    new_nodes == NO_NODE,
                    EMPTY_ENTRY,
                    encode_entries(new_nodes, neg_queries[active]),
                ),
            ]
        )
        merged.sort()
        beams[active] = merged[:, :width]
        active = active[np.bitwise_or.reduce(merged[:, :width], axis=1) & 1 == 1]
    return beams >> 1 & NODE_MASK


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates occluded by a selected one.

    A strict pass runs first so that edges within a dense cluster cannot displace the edges leading
    out of it. The relaxed pass fills the remaining slots.
    """
    deltas = points.take(candidates, axis=0)
    deltas -= points[nodes, None]
    half_sq_dists = np.vecdot(deltas, deltas) / 2
    order = np.where(candidates == NO_NODE, np.inf, half_sq_dists).argsort(axis=1)
    by_distance = np.arange(len(nodes))[:, None], order
    candidates, deltas, half_sq_dists = (
        x[by_distance] for x in (candidates, deltas, half_sq_dists)
    )
    # For deltas a and b, a does not occlude b if |a - b| > |b| / r, i.e. ab - aa / 2 < (1 - 1 / rr) * bb / 2.
    occlusion_scores = deltas @ deltas.swapaxes(1, 2)
    occlusion_scores -= half_sq_dists[:, :, None]

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), config.degree)
    for relaxation in (1.0, config.relaxation):
        not_occluded = occlusion_scores < (1 - relaxation**-2) * half_sq_dists[:, None]
        is_eligible = (candidates != NO_NODE) & ~selected
        for rank in range(candidates.shape[1]):
            accepted = is_eligible[:, rank] & (free_slots > 0)
            free_slots -= accepted
            selected[:, rank] |= accepted
            is_eligible &= not_occluded[:, rank] | ~selected[:, rank, None]
    return _compact_rows(candidates, selected, config.degree)


def _compact_rows(
    nodes: np.ndarray, mask: np.ndarray, width: int | None = None
) -> np.ndarray:
    """Left-align the nodes selected by ``mask``, padding to ``width`` (default: the longest row)."""
    counts = np.count_nonzero(mask, axis=1, keepdims=True)
    is_filled = np.arange(width or counts.max()) < counts
    compacted = np.full(is_filled.shape, NO_NODE, np.int32)
    compacted[is_filled] = nodes.take(np.flatnonzero(mask))
    return compacted


def _add_reverse_edges(
    edges: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Add reverse edges to ``new_nodes`` in place and return the nodes that now exceed ``max_degree``."""
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    targets = edges[new_nodes[rows], columns]
    # If a neighbour runs out of slots, prioritize the new nodes that rank it nearest.
    order = np.lexsort((columns, targets))
    sources = new_nodes[rows[order]]
    targets = targets[order]
    unique_targets, first_indices, counts = np.unique(
        targets, return_index=True, return_counts=True
    )
    degrees = (edges[unique_targets] != NO_NODE).sum(axis=1)
    slots = np.arange(len(targets)) + np.repeat(degrees - first_indices, counts)
    in_bounds = slots < edges.shape[1]
    edges[targets[in_bounds], slots[in_bounds]] = sources[in_bounds]
    return unique_targets[degrees + counts > config.max_degree]
