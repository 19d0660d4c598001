"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit sphere with one
extra coordinate. Their distance to a normalized query is then sqrt(2 - 2 * product / scale), so the nearest
neighbours have the highest inner products.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import lengths_to_offsets, concat_ranges
from shelfspark.operators.matrices import to_list_array, row_norms

# Leaf entries have no child or radius. A routing entry points to a child page, and its radius covers that subtree.
ENTRY_SCHEMA = "page long, vec_id long, vector array<long>, child long, radius double, parent_distance double"
NO_SCORE = np.iinfo(np.int64).min + 1

_LEAF_ENTRIES, _HALVINGS_PER_PAGE = 128, 4
_NO_CHILD = -1
# Tolerance that exceeds the rounding error of a distance. It can only widen the search.
_MARGIN = 1e-6


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, right-padding shorter lists with zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    flat_idx = concat_ranges(
        np.arange(len(vectors)) * width, pc.list_value_length(vectors).to_numpy()
    )
    matrix.ravel()[flat_idx] = pc.list_flatten(vectors).to_numpy()
    return matrix


def bulk_load(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Build a balanced tree rooted at page 0 and return its entries."""
    scaled = vectors / max(row_norms(vectors.astype(float)).max(), 1)
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    pages, entries = [(None, np.arange(len(ids)))], []
    for page_id, (parent, members) in enumerate(pages):
        entry_rows, children, radii = (
            members,
            np.full(len(members), _NO_CHILD),
            np.zeros(len(members)),
        )
        if len(members) > _LEAF_ENTRIES:
            groups = _bisect_points(points, members, _HALVINGS_PER_PAGE)
            entry_rows = np.array(
                [
                    group[np.argmax(points[group] @ points[group].sum(axis=0))]
                    for group in groups
                ]
            )
            radii = np.array(
                [
                    row_norms(points[group] - points[row]).max()
                    for row, group in zip(entry_rows, groups)
                ]
            )
            children = len(pages) + np.arange(len(groups))
            pages += zip(entry_rows, groups)
        parent_dist = (
            np.zeros(len(entry_rows))
            if parent is None
            else row_norms(points[entry_rows] - points[parent])
        )
        entries.append(
            (
                np.full(len(entry_rows), page_id),
                entry_rows,
                children,
                radii,
                parent_dist,
            )
        )
    page, row, child, radius, parent_dist = map(np.concatenate, zip(*entries))
    columns = [page, ids[row], to_list_array(vectors[row]), child, radius, parent_dist]
    return pa.table(
        columns, names=[field.split()[0] for field in ENTRY_SCHEMA.split(", ")]
    )


def _bisect_points(
    points: np.ndarray, members: np.ndarray, max_depth: int
) -> list[np.ndarray]:
    """Recursively split ``members`` at the median of their projections onto the line between two distant pivots."""
    if not max_depth or len(members) <= _LEAF_ENTRIES:
        return [members]
    member_points = points[members]
    pivot_a = member_points[np.argmin(member_points @ member_points[0])]
    pivot_b = member_points[np.argmin(member_points @ pivot_a)]
    halves = np.array_split(
        members[np.argsort(member_points @ (pivot_a - pivot_b), kind="stable")], 2
    )
    return [
        group
        for half in halves
        for group in _bisect_points(points, half, max_depth - 1)
    ]


class TopKSearch:
    """Finds the top ``k`` ``ids`` and ``scores`` in one tree for a batch of queries, breaking ties by smaller id.

    Each query excludes its own id and may skip results below its minimum score. ``computed`` is the number of inner
    products evaluated.
    """

    def __init__(
        self,
        entries: pa.Table,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        entries = entries.sort_by("page")
        self._pages = lengths_to_offsets(np.bincount(entries["page"].to_numpy()))
        self._vectors = to_padded_matrix(entries["vector"], queries.shape[1])
        self._vec_ids, self._children, self._radii, self._parent_distances = (
            entries[name].to_numpy()
            for name in ("vec_id", "child", "radius", "parent_distance")
        )
        self._query_ids = query_ids
        self._queries = queries
        self._floors = min_scores.copy()
        max_norm = max(row_norms(self._vectors.astype(float)).max(), 1)
        self._scales = np.maximum(row_norms(queries.astype(float)), 1) * max_norm
        if self._scales.max() < 2**52:
            # Multiplying doubles is much faster, and is exact in this range.
            self._queries, self._vectors = queries.astype(float), self._vectors.astype(
                float
            )

        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._queue, self._serial = [], count()
        self._visit(0, np.arange(len(queries)), np.zeros(len(queries)))
        while self._queue:
            *_, entry, query_idx, distances = heapq.heappop(self._queue)
            in_range = distances - self._radii[entry] <= self._reach(query_idx)
            if in_range.any():
                self._visit(
                    self._children[entry], query_idx[in_range], distances[in_range]
                )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (scores.T / self._scales[query_idx]).T, 0))

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        return self._distances(query_idx, self._floors[query_idx]) + _MARGIN

    def _visit(self, page: int, query_idx: np.ndarray, parent_dist: np.ndarray) -> None:
        """Score a page, first pruning entries and queries with the triangle inequality on the stored distances."""
        entries = np.arange(*self._pages[page : page + 2])
        lower_bounds = (
            np.abs(parent_dist[:, None] - self._parent_distances[entries])
            - self._radii[entries]
        )
        in_range = lower_bounds <= self._reach(query_idx)[:, None]
        query_idx = query_idx[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        if len(entries):
            scores = (self._queries[query_idx] @ self._vectors[entries].T).astype(
                np.int64
            )
            self.computed += scores.size
            (
                self._keep_best
                if self._children[entries[0]] == _NO_CHILD
                else self._enqueue
            )(query_idx, entries, scores)

    def _enqueue(
        self, query_idx: np.ndarray, entries: np.ndarray, scores: np.ndarray
    ) -> None:
        """Enqueue child pages by lower-bound distance, prioritizing each query's nearest child over all others."""
        distances = self._distances(query_idx, scores)
        deferred_mask = distances > distances.min(axis=1, keepdims=True)
        for entry, distance, is_deferred in zip(entries, distances.T, deferred_mask.T):
            for deferred in np.unique(is_deferred):
                mask = is_deferred == deferred
                bound = distance[mask].mean() - self._radii[entry]
                heapq.heappush(
                    self._queue,
                    (
                        deferred,
                        bound,
                        next(self._serial),
                        entry,
                        query_idx[mask],
                        distance[mask],
                    ),
                )

    def _keep_best(
        self, query_idx: np.ndarray, entries: np.ndarray, scores: np.ndarray
    ) -> None:
        ids = self._vec_ids[entries]
        scores[
            (scores < self._floors[query_idx, None])
            | (self._query_ids[query_idx, None] == ids)
        ] = NO_SCORE
        row, column = np.nonzero(scores != NO_SCORE)
        updated = query_idx[np.unique(row)]
        k = self.scores.shape[1]
        candidate_query_idx = np.concatenate([np.repeat(updated, k), query_idx[row]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[column]])
        order = np.lexsort((ids, -scores, candidate_query_idx))
        top_k = order[
            np.searchsorted(candidate_query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self._floors[updated] = np.maximum(
            self._floors[updated], self.scores[updated, -1]
        )
