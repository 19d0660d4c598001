"""Test that a content recommender task holds a subset of books in memory but streams readers and recommendations."""

import tracemalloc

import pyarrow as pa
import pytest

from shelfspark.operators.shelves import best_books


def make_batch(tile, is_reader, rows):
    return pa.RecordBatch.from_pylist(
        [{"tile": tile, "is_reader": is_reader, **row} for row in rows]
    )


def books(tile, *book_ids):
    features = {
        "author_ids": ["a"],
        "genres": ["g"],
        "kind": "g",
        "fame": 0.0,
        "vector": [1.0, 0.0],
    }
    return make_batch(
        tile,
        False,
        [{"book_id": book_id, "title": book_id, **features} for book_id in book_ids],
    )


def reader(tile, profile_id, title):
    picks = [
        {
            "title": title,
            "author_ids": ["unlisted"],
            "genres": ["g", "h", "i", "j"],
            "liking": 1.0,
        }
    ]
    return make_batch(
        tile,
        True,
        [
            {
                "profile_id": profile_id,
                "weight": 1.0,
                "picks": picks,
                "vector": [1.0, 1.0],
            }
        ],
    )


def test_recommendations_are_yielded_before_later_readers_are_consumed():
    batches = iter([books(0, "x", "y"), *(reader(0, i, "x") for i in range(100))])
    first_batch = next(best_books(batches, 1, 10, 1.0, 1.0))
    assert first_batch.select(["profile_id", "book_id", "score"]).to_pylist() == [
        dict(profile_id=0, book_id="y", score=1.5)
    ]
    assert len(list(batches)) == 99


def test_readers_are_scored_only_against_books_in_same_tile():
    batches = [
        books(0, "z"),
        books(0, "y", "x"),
        reader(0, 1, "x"),
        reader(1, 2, "x"),
        books(2, "a"),
    ]
    result = pa.Table.from_batches(
        best_books([*batches, books(3, "w"), reader(3, 3, "x")], 2, 1, 1.0, 1.0)
    )
    assert result.select(["profile_id", "book_id"]).to_pydict() == {
        "profile_id": [1, 1, 3],
        "book_id": ["y", "z", "w"],
    }


@pytest.mark.parametrize(
    ("labels", "score"), [("genres", 1 + (30 / 31) ** 0.5), ("author_ids", 2.0)]
)
def test_peak_memory_is_bounded_with_many_shared_labels(labels, score):
    shared_labels = [f"label {i}" for i in range(30)]
    book_data = books(0, *map(str, range(1000))).to_pylist()
    book_data = make_batch(
        0,
        False,
        [
            {**row, "kind": row["title"], labels: [*shared_labels, row["title"]]}
            for row in book_data
        ],
    )
    pick = {
        "title": "0",
        "author_ids": ["unlisted"],
        "genres": ["unlisted"],
        "liking": 1.0,
        labels: shared_labels,
    }
    profiles = [
        {"profile_id": i, "weight": 1.0, "picks": [pick], "vector": [1.0, 1.0]}
        for i in range(200)
    ]
    tracemalloc.start()
    try:
        result = pa.Table.from_batches(
            best_books([book_data, make_batch(0, True, profiles)], 2, 2000, 1.0, 1.0)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["book_id"].to_pylist() == ["1", "10"] * 200
    assert result["score"].to_pylist() == pytest.approx([score] * 400)
    assert peak_bytes < 64 << 20


def test_book_batches_are_released_as_they_are_consumed():
    allocated_bytes = []

    def generate_batches():
        for i in range(20):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield books(0, str(i)).append_column("unused", pa.array([bytes(1 << 20)]))
        yield reader(0, 1, "0")

    assert len(next(best_books(generate_batches(), 20, 10, 1.0, 1.0))) == 19
    assert max(allocated_bytes) - allocated_bytes[0] < 5 << 20
