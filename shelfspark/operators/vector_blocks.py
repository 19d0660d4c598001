"""Per-task vector search: score a batch of queries against blocks of items, with bounding-box pruning.

A block holds nearby items. Its bounding box gives an upper bound on a query's dot product with any of them, so a query
skips every block that cannot beat its current k-th best score. The same bound is used to route queries to shards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfspark.operators.matrices import to_matrix, normalize_rows, row_norms

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 512
# Weight of the norm relative to a single coordinate when splitting blocks, as low-norm vectors rarely reach the top k.
_NORM_WEIGHT = 20
_MIN_SCORE_THRESHOLD = -1e37
_QUERIES_AT_ONCE = 4096
_CANDIDATES_AT_ONCE = 200_000

# Pairs of (item group index, sorted row indices of the queries that must probe that group).
BlockProbes = Iterator[tuple[int, np.ndarray]]


class QueryBatch:
    """A batch of queries normalised to unit length. ``bars`` holds each query's minimum score threshold."""

    def __init__(self, batch: pa.RecordBatch):
        self.vectors = to_matrix(batch["vector"])
        self.directions = normalize_rows(self.vectors).astype(np.float32)
        self.is_zero = ~self.vectors.any(axis=1)
        thresholds = batch["floor"].to_numpy() / np.where(
            self.is_zero, 1, row_norms(self.vectors)
        )
        self.bars = np.maximum(thresholds, _MIN_SCORE_THRESHOLD).astype(np.float32)
        self.slack = batch["slack"].to_numpy()
        self.depths = batch["depth"].to_numpy()

    def worthwhile(self, rows: np.ndarray) -> np.ndarray:
        """Return the slack-adjusted thresholds that a group's upper bound must reach for these queries to probe it."""
        thresholds = self.bars[rows]
        return np.where(thresholds > 0, thresholds / (1 - self.slack[rows]), thresholds)


class BoundingBoxes:
    """Pruning statistics for groups of items: minimum, maximum and mean coordinates, maximum norm and item count.

    Groups that consist of duplicates of a single vector must be ordered by item id.
    """

    def __init__(
        self,
        mins: np.ndarray,
        maxs: np.ndarray,
        means: np.ndarray,
        max_norms: np.ndarray,
        sizes: np.ndarray,
    ):
        self.lows = mins
        self.highs = maxs
        self.longest = max_norms
        self.tips = (normalize_rows(means) * max_norms[:, None]).T.astype(np.float32)
        # Tolerance for rounding error in the float32 scores and in the bounds.
        self.margins = max_norms * (mins.shape[1] + 4) * 2.0**-22
        self.earlier_copies = np.zeros(len(sizes), dtype=np.int64)
        duplicate_counts: dict[bytes, int] = {}
        for group in np.flatnonzero((mins == maxs).all(axis=1)):
            vector_key = mins[group].tobytes()
            self.earlier_copies[group] = duplicate_counts.get(vector_key, 0)
            duplicate_counts[vector_key] = self.earlier_copies[group] + sizes[group]

    def first_visits(self, queries: QueryBatch) -> BlockProbes:
        """Yield the initial probes, assigning each non-zero query to the group with the highest estimated score."""
        active_rows, initial_groups = self._homes(queries)
        for group in np.unique(initial_groups):
            yield group, active_rows[initial_groups == group]

    def further_visits(self, queries: QueryBatch) -> BlockProbes:
        """Yield probes of the other groups that can reach a non-zero query's threshold, which may rise between yields."""
        active_rows, initial_groups = self._homes(queries)
        remaining_bounds = np.maximum.accumulate((self.longest + self.margins)[::-1])[
            ::-1
        ]
        for group, upper_bound in enumerate(remaining_bounds):
            can_improve = upper_bound >= queries.worthwhile(active_rows)
            active_rows = active_rows[can_improve]
            initial_groups = initial_groups[can_improve]
            if not len(active_rows):
                return
            rows = self._visitors(group, queries, active_rows[initial_groups != group])
            if len(rows):
                yield group, rows

    def _homes(self, queries: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        nonzero_rows = np.flatnonzero(~queries.is_zero)
        chunks = np.array_split(
            queries.directions[nonzero_rows], 1 + len(self.longest) // 1000
        )
        return nonzero_rows, np.concatenate(
            [(chunk @ self.tips).argmax(axis=1) for chunk in chunks]
        )

    def _visitors(
        self, group: int, queries: QueryBatch, rows: np.ndarray
    ) -> np.ndarray:
        """Return the query ``rows`` whose results the group could improve.

        For a unit vector q and any x with norm at most L, q.x <= L - |Lq - x|^2 / 2L, and |Lq - x| is at least the
        distance from Lq to the box. Only the first ``depth`` duplicates of a vector can affect a query's result.
        """
        max_norm = self.longest[group]
        scaled_queries = queries.directions[rows] * max_norm
        residuals = scaled_queries - np.minimum(
            np.maximum(scaled_queries, self.lows[group]), self.highs[group]
        )
        upper_bounds = max_norm - np.einsum("ij,ij->i", residuals, residuals) / (
            2 * max_norm or 1
        )
        can_improve = upper_bounds + self.margins[group] >= queries.worthwhile(rows)
        return rows[can_improve & (queries.depths[rows] > self.earlier_copies[group])]


class ScoredPairs(NamedTuple):
    """Parallel arrays of query row indices, item row indices and scores."""

    rows: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class TopKSelector:
    """Selects each query's top ``k`` items by filtering on approximate float32 scores, then rescoring exactly."""

    def __init__(
        self,
        queries: QueryBatch,
        item_vectors: np.ndarray,
        duplicate_ranks: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._item_vectors = item_vectors
        self._earlier_copies = duplicate_ranks
        self._k = k
        # Lower bounds on each query's top k scores. The smallest is the query's threshold.
        self._assured = np.repeat(queries.bars[:, None], k, axis=1)
        self._candidates: list[ScoredPairs] = []
        self._waiting = 0

    def offer(
        self,
        rows: np.ndarray,
        items: np.ndarray,
        scores: np.ndarray,
        margin: np.float32,
    ) -> None:
        """Update thresholds and candidates from a ``rows`` x ``items`` score matrix accurate to within ``margin``."""
        thresholds, k = self._queries.bars, self._k
        can_improve = scores.max(axis=1) >= thresholds[rows] - margin
        rows = rows[can_improve]
        scores = scores[can_improve]
        self._assured[rows] = np.partition(
            np.hstack([self._assured[rows], scores - margin]), -k, axis=1
        )[:, -k:]
        thresholds[rows] = self._assured[rows, 0]

        is_candidate = scores >= thresholds[rows, None] - margin
        if self._earlier_copies[items].max() >= k:
            is_candidate &= (
                self._earlier_copies[items] < self._queries.depths[rows, None]
            )
        row_idx, col_idx = np.divmod(np.flatnonzero(is_candidate), len(items))
        self.keep(
            ScoredPairs(
                rows[row_idx], items[col_idx], scores[row_idx, col_idx] + margin
            )
        )

    def keep(self, candidates: ScoredPairs) -> None:
        """Buffer candidates with their score upper bounds, compacting when full so that ties cannot exhaust memory."""
        self._candidates.append(candidates)
        self._waiting += len(candidates.rows)
        if self._waiting > _CANDIDATES_AT_ONCE:
            rows, items, _ = self.best()
            self._candidates, self._waiting = [
                ScoredPairs(rows, items, np.full(len(rows), np.inf))
            ], 0

    def best(self) -> ScoredPairs:
        """Return each query's top ``k`` candidates in rank order, with exact scores."""
        rows, items, upper_bounds = map(np.concatenate, zip(*self._candidates))
        is_candidate = upper_bounds >= self._queries.bars[rows]
        rows = rows[is_candidate]
        items = items[is_candidate]
        # Sum left to right so that identical vectors get identical scores, which a matrix product does not guarantee.
        scores = np.zeros(len(rows))
        for products in (self._queries.vectors[rows] * self._item_vectors[items]).T:
            scores += products
        order = np.lexsort((items, -scores, rows))
        top_k = order[_positions_within_group(rows[order]) < self._k]
        return ScoredPairs(rows[top_k], items[top_k], scores[top_k])


class ItemBlocks:
    """An in-memory block index over a table of items with a ``vector`` column. Ties go to the lowest id."""

    def __init__(self, items: pa.Table, id_col: str):
        items = items.sort_by(id_col).combine_chunks()
        self.details = items.drop_columns("vector")
        self.ids = items[id_col].to_numpy()
        self.vectors = to_matrix(items["vector"])
        self.earlier_copies = _earlier_copies(self.vectors)

        norms = row_norms(self.vectors)
        blocks = _split_into_blocks(
            np.column_stack([self.vectors, _NORM_WEIGHT * norms]), np.arange(len(norms))
        )
        self.blocks = sorted(blocks, key=lambda block: -norms[block].max())
        self.block_of, self.place_of = np.empty((2, len(self.ids)), dtype=np.int32)
        for block_idx, block in enumerate(self.blocks):
            self.block_of[block], self.place_of[block] = block_idx, np.arange(
                len(block)
            )

        block_vectors = [self.vectors[block] for block in self.blocks]
        stats = [
            (vecs.min(0), vecs.max(0), vecs.mean(0), row_norms(vecs).max(), len(vecs))
            for vecs in block_vectors
        ]
        self.boxes = BoundingBoxes(*map(np.array, zip(*stats)))
        self.matrices = [
            np.ascontiguousarray(vecs.T, np.float32) for vecs in block_vectors
        ]

    def answer(
        self, queries: pa.RecordBatch, passthrough_cols: Sequence[str], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per query and top-k item: ``passthrough_cols``, rank, item columns and score."""
        for start in range(0, queries.num_rows, _QUERIES_AT_ONCE):
            batch = queries.slice(start, _QUERIES_AT_ONCE)
            top_k = self._search(
                QueryBatch(batch), self._ruled_out(batch["excluded"]), k
            )
            columns = {name: batch[name].take(top_k.rows) for name in passthrough_cols}
            columns["rank"] = pa.array(
                _positions_within_group(top_k.rows) + 1, pa.int32()
            )
            columns |= {
                name: self.details[name].chunk(0).take(top_k.items)
                for name in self.details.column_names
            }
            yield pa.record_batch({**columns, "score": top_k.scores})

    def _search(
        self, queries: QueryBatch, exclusions: ScoredPairs, k: int
    ) -> ScoredPairs:
        selector = TopKSelector(queries, self.vectors, self.earlier_copies, k)
        selector.keep(self._for_zero_queries(queries, exclusions))
        offsets = np.searchsorted(
            self.block_of[exclusions.items], np.arange(len(self.blocks) + 1)
        )
        for block, rows in chain(
            self.boxes.first_visits(queries), self.boxes.further_visits(queries)
        ):
            scores = queries.directions[rows] @ self.matrices[block]
            self._overrule(
                scores,
                rows,
                ScoredPairs(
                    *(col[offsets[block] : offsets[block + 1]] for col in exclusions)
                ),
            )
            selector.offer(
                rows, self.blocks[block], scores, np.float32(self.boxes.margins[block])
            )
        return selector.best()

    def _ruled_out(self, excluded: pa.ListArray) -> ScoredPairs:
        """Return the excluded pairs sorted by item block, scored -inf so that they fall below every threshold."""
        ids = pc.list_flatten(excluded).to_numpy(zero_copy_only=False)
        items = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        matched = np.flatnonzero(self.ids[items] == ids)
        by_block = matched[np.argsort(self.block_of[items[matched]])]
        rows = pc.list_parent_indices(excluded).to_numpy().astype(np.int64)
        return ScoredPairs(
            rows[by_block], items[by_block], np.full(len(matched), -np.inf)
        )

    def _overrule(
        self, scores: np.ndarray, rows: np.ndarray, overrides: ScoredPairs
    ) -> None:
        """Apply ``overrides`` in place to one block's score matrix. The query ``rows`` must be sorted."""
        row_idx = np.minimum(np.searchsorted(rows, overrides.rows), len(rows) - 1)
        is_present = rows[row_idx] == overrides.rows
        scores[row_idx[is_present], self.place_of[overrides.items[is_present]]] = (
            overrides.scores[is_present]
        )

    def _for_zero_queries(
        self, queries: QueryBatch, exclusions: ScoredPairs
    ) -> ScoredPairs:
        """Return the non-excluded items with the lowest ids as candidates for zero vectors, for which all items tie."""
        num_items = len(self.ids)
        rows = np.repeat(
            np.flatnonzero(queries.is_zero),
            np.minimum(queries.depths[queries.is_zero], num_items),
        )
        items = _positions_within_group(rows)
        is_allowed = ~np.isin(
            rows * num_items + items, exclusions.rows * num_items + exclusions.items
        )
        return ScoredPairs(
            rows[is_allowed], items[is_allowed], np.full(is_allowed.sum(), np.inf)
        )


def _split_into_blocks(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Split ``indices`` at the midpoint of the highest-variance dimension until all blocks fit. The sort is stable."""
    count = len(indices)
    if count <= BLOCK_SIZE:
        yield indices
        return
    values = points[
        indices, points[indices[:: count // BLOCK_SIZE]].var(axis=0).argmax()
    ]
    split_idx = np.clip(
        (2 * values < values.min() + values.max()).sum(), count // 4, count - count // 4
    )
    for child_indices in np.split(
        indices[np.argsort(values, kind="stable")], [split_idx]
    ):
        yield from _split_into_blocks(points, child_indices)


def _earlier_copies(vectors: np.ndarray) -> np.ndarray:
    """Return the number of preceding duplicates of each row."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return _positions_within_group(group_ids[order])[np.argsort(order)]


def _positions_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in ``sorted_keys``."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
