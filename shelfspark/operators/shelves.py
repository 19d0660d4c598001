"""Per-task top-k search for the content recommender: rank a subset of books for a subset of readers by total score.

Books are grouped into blocks of similar genres and popularity. A block is pruned for a reader only if the upper bound
on its scores is below that reader's current k-th best score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfspark.operators.matrices import to_matrix, row_norms

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READER_BATCH_SIZE = 512
_MATCH_BATCH_SIZE = 100_000
# Allows for floating-point error in the matrix products and score bounds.
_TOLERANCE = 1e-9
_LABEL_COLUMNS = ("genres", "author_ids", "title")


class LabelIndex(NamedTuple):
    """Inverted index of books or picks, with one (row index, label code) entry per label, sorted by code."""

    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, code_lists: pa.ChunkedArray) -> LabelIndex:
        """Build an index from a column of label code lists."""
        codes = pc.list_flatten(code_lists).to_numpy()
        order = np.argsort(codes, kind="stable")
        return cls(
            pc.list_parent_indices(code_lists).to_numpy().astype(np.int64)[order],
            codes[order],
        )

    def matches(
        self, other: LabelIndex
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join with ``other`` on label code, yielding sorted row pairs and the number of labels each pair shares.

        Common labels match nearly all rows many times over, so this index's rows are processed in batches.
        """
        starts, ends = (
            np.searchsorted(other.codes, self.codes, side) for side in ("left", "right")
        )
        batch_ids = (
            np.cumsum(np.bincount(self.rows, ends - starts)) // _MATCH_BATCH_SIZE
        )[self.rows]
        stride = other.rows.max(initial=0) + 1
        for batch_id in np.unique(batch_ids[ends > starts]):
            entry_idx = np.flatnonzero(batch_ids == batch_id)
            sizes = ends[entry_idx] - starts[entry_idx]
            match_idx = np.repeat(
                ends[entry_idx] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            pair_keys = (
                np.repeat(self.rows[entry_idx], sizes) * stride + other.rows[match_idx]
            )
            unique_keys, shared_counts = np.unique(pair_keys, return_counts=True)
            yield *np.divmod(unique_keys, stride), shared_counts


class ReaderBatch:
    """A batch of readers with their picks and running top ``count`` books. Ties go to the lowest book index."""

    def __init__(self, profiles: pa.RecordBatch, picks: pa.Table, count: int):
        self.vectors = to_matrix(profiles["vector"])
        self.owners = (
            pc.list_parent_indices(profiles["picks"]).to_numpy().astype(np.int64)
        )
        self.shares = (
            picks["liking"].to_numpy() / profiles["weight"].to_numpy()[self.owners]
        )
        self.genres, self.authors, self.titles = (
            LabelIndex.of(picks[name]) for name in _LABEL_COLUMNS
        )
        self.scores = np.full((len(profiles), count), -np.inf)
        self.books = np.full((len(profiles), count), -1)

    def picked_by(self, reader_mask: np.ndarray, labels: LabelIndex) -> LabelIndex:
        """Filter the picks' ``labels`` to the readers selected by ``reader_mask``."""
        label_mask = reader_mask[self.owners[labels.rows]]
        return LabelIndex(labels.rows[label_mask], labels.codes[label_mask])

    def keep(
        self, reader_idx: np.ndarray, books: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (reader, book) pairs into each reader's running top-k."""
        affected = np.unique(reader_idx)
        count = self.books.shape[1]
        reader_idx = np.append(reader_idx, np.repeat(affected, count))
        books = np.append(books, self.books[affected])
        scores = np.append(scores, self.scores[affected])
        order = np.lexsort((books, -scores, reader_idx))
        top_idx = order[
            np.searchsorted(reader_idx[order], affected)[:, None] + np.arange(count)
        ]
        self.books[affected], self.scores[affected] = books[top_idx], scores[top_idx]


class BookBlock:
    """A block of the books at ``indices`` and their ``vectors``. Books with the same ``kind`` share a genre set."""

    def __init__(
        self,
        books: pa.Table,
        vectors: np.ndarray,
        indices: np.ndarray,
        genre_weight: float,
        author_weight: float,
    ):
        books = books.take(indices)
        self._numbers = indices
        self._genre_weight = genre_weight
        self._author_weight = author_weight
        self._vectors = vectors
        self._longest, popularity = (
            row_norms(self._vectors[:, :-1]).max(),
            self._vectors[:, -1],
        )
        self._fame_range = np.array([popularity.min(), popularity.max()])
        _, first_idx, self._kinds = np.unique(
            books["kind"].to_numpy(), return_index=True, return_inverse=True
        )
        self._genres = LabelIndex.of(books["genres"].take(first_idx))
        self._genre_counts = np.bincount(self._genres.rows, minlength=len(first_idx))
        self._authors = LabelIndex.of(books["author_ids"])
        self._titles = LabelIndex.of(books["title"])

    def ceilings(self, readers: ReaderBatch) -> np.ndarray:
        """Return, for each reader, an upper bound on the score of any book in this block."""
        text_bound = row_norms(readers.vectors[:, :-1]) * self._longest
        popularity_bound = (readers.vectors[:, -1:] * self._fame_range).max(axis=1)
        pick_idx = np.unique(
            readers.authors.rows[np.isin(readers.authors.codes, self._authors.codes)]
        )
        author_scores = np.maximum(self._author_weight * readers.shares[pick_idx], 0)
        author_bound = np.bincount(
            readers.owners[pick_idx], author_scores, len(popularity_bound)
        )
        return (
            text_bound
            + popularity_bound
            + self._genre_scores(readers, readers.genres).max(axis=1)
            + author_bound
            + _TOLERANCE
        )

    def offer(self, readers: ReaderBatch, reader_mask: np.ndarray) -> None:
        """Score this block's books for the readers selected by ``reader_mask`` and update their top-k."""
        reader_idx = np.flatnonzero(reader_mask)
        reader_to_row = np.cumsum(reader_mask) - 1
        count = readers.books.shape[1]
        if not len(reader_idx):
            return

        genres = readers.picked_by(reader_mask, readers.genres)
        label_scores = self._genre_scores(readers, genres)[reader_idx].take(
            self._kinds, axis=1
        )
        for pick_idx, book_idx, _ in readers.picked_by(
            reader_mask, readers.authors
        ).matches(self._authors):
            np.add.at(
                label_scores,
                (reader_to_row[readers.owners[pick_idx]], book_idx),
                self._author_weight * readers.shares[pick_idx],
            )
        for pick_idx, book_idx, _ in readers.picked_by(
            reader_mask, readers.titles
        ).matches(self._titles):
            label_scores[reader_to_row[readers.owners[pick_idx]], book_idx] = -np.inf
        approx_scores = readers.vectors[reader_idx] @ self._vectors.T
        approx_scores += label_scores

        cutoffs = readers.scores[reader_idx, -1]
        if len(self._numbers) > count:
            unfilled = np.isinf(cutoffs)
            cutoffs[unfilled] = np.partition(approx_scores[unfilled], -count, axis=1)[
                :, -count
            ]
        row_idx, book_idx = np.divmod(
            np.flatnonzero(approx_scores > cutoffs[:, None] - _TOLERANCE),
            len(self._numbers),
        )
        # Sum in a fixed order so identical books get identical scores, which a matrix product doesn't guarantee.
        reader_idx = reader_idx[row_idx]
        scores = label_scores[row_idx, book_idx]
        for reader_component, book_component in zip(readers.vectors.T, self._vectors.T):
            scores += reader_component[reader_idx] * book_component[book_idx]
        readers.keep(reader_idx, self._numbers[book_idx], scores)

    def _genre_scores(self, readers: ReaderBatch, genres: LabelIndex) -> np.ndarray:
        """Compute the score contribution of the picks' ``genres`` for each reader and genre set."""
        scores = np.zeros((len(readers.vectors), len(self._genre_counts)))
        genre_counts = np.bincount(genres.rows)
        for pick_idx, genre_set_idx, shared_counts in genres.matches(self._genres):
            cosines = shared_counts / np.sqrt(
                genre_counts[pick_idx] * self._genre_counts[genre_set_idx]
            )
            np.add.at(
                scores,
                (readers.owners[pick_idx], genre_set_idx),
                self._genre_weight * readers.shares[pick_idx] * cosines,
            )
        return scores


class CatalogueIndex:
    """A search index of books, numbered in id order and split into blocks, with dictionary-encoded labels."""

    def __init__(
        self,
        batches: Iterable[pa.RecordBatch],
        block_size: int,
        genre_weight: float,
        author_weight: float,
    ):
        books, vectors = _copy_books_and_vectors(batches)
        id_order = pc.sort_indices(books["book_id"]).to_numpy()
        self._details = (
            books.select(["book_id", "title", "author_ids"])
            .take(id_order)
            .combine_chunks()
            .to_batches()[0]
        )
        self._labels = {
            name: pc.unique(_get_label_lists(books, name).values)
            for name in _LABEL_COLUMNS
        }
        books = self._coded(books.select(["kind", "fame", *_LABEL_COLUMNS])).take(
            id_order
        )
        order = (
            pc.sort_indices(books, [("kind", "ascending"), ("fame", "descending")])
            .to_numpy()
            .astype(np.int64)
        )
        splits = np.split(order, range(block_size, len(order), block_size))
        self._shelves = [
            BookBlock(books, vectors[id_order[idx]], idx, genre_weight, author_weight)
            for idx in splits
        ]

    def best_books(
        self, profiles: pa.RecordBatch, count: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each reader's top books as (profile_id, book_id, title, author_ids, score), excluding picked titles."""
        picks = self._coded(
            pa.Table.from_struct_array(pc.list_flatten(profiles["picks"]))
        )
        pick_offset = 0
        for start in range(0, len(profiles), _READER_BATCH_SIZE):
            batch = profiles.slice(start, _READER_BATCH_SIZE)
            readers = ReaderBatch(
                batch,
                picks.slice(pick_offset, len(pc.list_flatten(batch["picks"]))),
                count,
            )
            pick_offset += len(readers.owners)
            upper_bounds = np.stack(
                [block.ceilings(readers) for block in self._shelves]
            )
            seed_blocks = upper_bounds.argmax(axis=0)
            for block_idx, block in enumerate(self._shelves):
                block.offer(readers, seed_blocks == block_idx)
            for block_idx, block in enumerate(self._shelves):
                block.offer(
                    readers,
                    (seed_blocks != block_idx)
                    & (upper_bounds[block_idx] >= readers.scores[:, -1]),
                )
            filled = readers.books >= 0
            recs = self._details.take(readers.books[filled])
            recs = recs.add_column(
                0, "profile_id", batch["profile_id"].take(np.nonzero(filled)[0])
            )
            yield recs.append_column("score", pa.array(readers.scores[filled]))

    def _coded(self, table: pa.Table) -> pa.Table:
        """Encode the labels of books or picks as lists of integer codes, using -1 for labels not in this index."""
        for name, vocabulary in self._labels.items():
            labels = _get_label_lists(table, name)
            codes = pa.ListArray.from_arrays(
                labels.offsets, pc.index_in(labels.values, vocabulary).fill_null(-1)
            )
            table = table.drop_columns(name).append_column(name, codes)
        return table


def best_books(
    batches: Iterable[pa.RecordBatch],
    count: int,
    block_size: int,
    genre_weight: float,
    author_weight: float,
) -> Iterator[pa.RecordBatch]:
    """Yield top books from batches sorted by ``tile`` and ``is_reader``, holding only one tile's books in memory."""
    for _, tile in groupby(
        _split_batches_by_group(batches), lambda batch: batch["tile"][0].as_py()
    ):
        catalogue = None
        for is_reader, group in groupby(
            tile, lambda batch: batch["is_reader"][0].as_py()
        ):
            if not is_reader:
                catalogue = CatalogueIndex(
                    group, block_size, genre_weight, author_weight
                )
                # Arrow would otherwise retain the memory of the temporary copies made while building the index.
                pa.default_memory_pool().release_unused()
            elif catalogue:
                yield from (
                    recs
                    for profiles in group
                    for recs in catalogue.best_books(profiles, count)
                )


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``tile`` or ``is_reader`` changes."""
    for batch in batches:
        keys = 2 * batch["tile"].to_numpy() + batch["is_reader"].to_numpy(
            zero_copy_only=False
        )
        _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _copy_books_and_vectors(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray]:
    """Copy the columns the index needs. A batch's columns share one buffer, so any view would retain all of it."""
    books, vectors = [], []
    for batch in batches:
        books.append(
            batch.select(["book_id", "kind", "fame", *_LABEL_COLUMNS]).take(
                np.arange(len(batch))
            )
        )
        vectors.append(to_matrix(batch["vector"]))
    return pa.Table.from_batches(books), np.concatenate(vectors)


def _get_label_lists(table: pa.Table, name: str) -> pa.ListArray:
    labels = pa.concat_arrays(table[name].chunks)
    return (
        pa.ListArray.from_arrays(np.arange(len(labels) + 1, dtype=np.int32), labels)
        if name == "title"
        else labels
    )
