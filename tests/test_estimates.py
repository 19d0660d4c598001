"""Tests comparing approximate queries with exact results."""

from collections import Counter

import numpy as np
import pytest

from shelfspark.plans.books import approx_distinct_readers
from shelfspark.plans.reviews import approx_heavy_hitters
from shelfspark.plans.serving import approx_recommendations
from tests.support import (
    run_spec_query,
    load_valid_ratings,
    make_review,
    to_sorted_rows,
    load_saved_vectors,
    write_inputs,
)

DATA_DIR_FIXTURES = ["crowded_dir", "odd_dir", "empty_dir"]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables with far more distinct ids than sketch counters, and with many blocks of book vectors."""
    rng = np.random.default_rng(0)
    data_dir = tmp_path_factory.mktemp("crowded")
    for _ in range(4):
        users = np.where(
            rng.random(30_000) < 0.2,
            rng.zipf(1.3, 30_000),
            rng.integers(0, 10**6, 30_000),
        )
        books = rng.zipf(1.2, 30_000) % 50_000
        write_inputs(
            data_dir,
            raw_reviews=[
                make_review(str(user), str(book), "4")
                for user, book in zip(users, books)
            ],
        )

    def make_factors(kind, count):
        vectors = rng.gamma(0.6, size=(count, 20))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) ** 0.9
        return [
            {f"{kind}_index": i, f"{kind}_id": str(i), "features": vector}
            for i, vector in enumerate(vectors)
        ]

    catalog = [
        {"book_id": str(i), "title": "T", "publication_year": str(2026 - i % 9)}
        for i in range(2000)
    ]
    return write_inputs(
        data_dir,
        raw_books=catalog,
        served_books=make_factors("book", 20_000),
        served_users=make_factors("user", 2500),
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_distinct_readers_are_within_three_percent(request, spark, folder):
    folder = request.getfixturevalue(folder)
    exact_sql = """SELECT publication_year, count(DISTINCT user_id) FROM ratings JOIN books USING (book_id)
               WHERE publication_year BETWEEN 1800 AND 2025 GROUP BY ROLLUP (publication_year)"""
    assert dict(
        to_sorted_rows(approx_distinct_readers(spark, folder))
    ) == pytest.approx(dict(run_spec_query(folder, exact_sql)), rel=0.03)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_reports_all_heavy_hitters_and_no_infrequent_ids(request, spark, folder):
    folder = request.getfixturevalue(folder)
    ratings = load_valid_ratings(folder)
    total = len(ratings)
    exact_counts = Counter(
        key for user, book, _ in ratings for key in (("user", user), ("book", book))
    )
    heavy_hitters = {
        (row.kind, row.id): row for row in approx_heavy_hitters(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert exact_counts[key] >= 0.004 * total and row.total_count == total
        assert abs(row.approx_count - exact_counts[key]) <= 0.001 * total


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_recommendations_reach_90_percent_recall_at_10(request, spark, folder):
    folder = request.getfixturevalue(folder)
    users, books = load_saved_vectors(spark, folder)
    book_matrix = np.array(list(books.values()))
    top_10_cutoffs = {
        user: np.partition(book_matrix @ vector, -10)[-10]
        for user, vector in users.items()
    }
    rows = sorted(to_sorted_rows(approx_recommendations(spark, folder)))
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(users) for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3])) and len(
        {row[::2] for row in rows}
    ) == len(rows)
    assert np.allclose(
        [row[3] for row in rows],
        [users[user] @ books[book] for user, _, book, _ in rows],
    )
    assert sum(
        score >= top_10_cutoffs[user] - 1e-9 for user, *_, score in rows
    ) >= 0.9 * len(rows)
